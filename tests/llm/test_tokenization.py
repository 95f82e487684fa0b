"""Parity tests for the rebuilt tokenizer against the `sentencepiece` library."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceNormalizer
from sentencepiece import sentencepiece_model_pb2 as schema

from dipsift.literal import create_literal_df
from dipsift.llm import tokenization
from dipsift.llm.piece_model import parse_model, rebuild_tokenizer
from dipsift.llm.tokenization import decode, load_tokenizer, tokenize
from tests.llm.made_up import (
    assert_extras_pass_through,
    make_documents,
    make_lines,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

Piece = schema.ModelProto.SentencePiece

FRAGMENTS = [*"  \n\t▁abéÁﬁ梦🦉", "  ", " " * 15, "ab", "the"]
FRAGMENTS += ["1", "<s>", "<0x41>", "\0"]


def random_texts(rng):
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]


def make_unigram_model(extra_pieces=(), **normalizer_options) -> schema.ModelProto:
    """Build a small unigram model with scores chosen so that segmentations never tie."""
    vocab = [
        "▁",
        "a",
        "b",
        "▁a",
        "ab",
        "▁the",
        "t",
        "h",
        "e",
        "he",
        "ba",
        *extra_pieces,
    ]
    pieces = [
        Piece(piece="<unk>", type=Piece.UNKNOWN),
        Piece(piece="<s>", type=Piece.CONTROL),
        *(Piece(piece=f"<0x{byte:02X}>", type=Piece.BYTE) for byte in range(256)),
        *(
            Piece(piece=token, score=-((3 + index) ** 0.37))
            for index, token in enumerate(vocab)
        ),
    ]
    trainer_spec = schema.TrainerSpec(
        model_type=schema.TrainerSpec.UNIGRAM, byte_fallback=True
    )
    normalizer_spec = schema.NormalizerSpec(**normalizer_options)
    return schema.ModelProto(
        pieces=pieces, trainer_spec=trainer_spec, normalizer_spec=normalizer_spec
    )


def save_and_load_tokenizer(model, model_dir):
    (model_dir / "pieces.model").write_bytes(model.SerializeToString())
    return load_tokenizer(str(model_dir / "pieces.model"))


def assert_parity(spark, tokenizer, texts):
    encoded = tokenize(make_documents(spark, enumerate(texts)), tokenizer, verify=False)
    decoded_col = decode(col("token_ids"), tokenizer).alias("restored")
    actual = sorted(encoded.select("doc_id", "token_ids", decoded_col).collect())
    expected = tokenizer.original.encode(texts)
    assert [row.token_ids for row in actual] == expected
    assert [
        encoding.ids for encoding in tokenizer.backend.encode_batch(texts)
    ] == expected
    assert [row.restored for row in actual] == list(
        map(tokenizer.original.decode, expected)
    )
    assert [row.restored for row in actual] == tokenizer.backend.decode_batch(expected)


@pytest.fixture
def tokenizer():
    return load_tokenizer()


def test_bpe_model_matches_sentencepiece_under_word_cache_eviction(
    spark, rng, tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenization, "_SLICE_BYTES", 500)
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 8000)
    assert tokenizer.by_words
    assert_parity(
        spark, tokenizer, random_texts(rng) + [f"a{' ' * n}b" for n in range(70)]
    )


@pytest.mark.parametrize(
    "options, by_words",
    [
        ({}, True),
        ({"remove_extra_whitespaces": False}, True),
        ({"add_dummy_prefix": False, "remove_extra_whitespaces": False}, False),
        ({"extra_pieces": ["a▁b"]}, False),
    ],
)
def test_unigram_model_matches_sentencepiece(spark, rng, tmp_path, options, by_words):
    tokenizer = save_and_load_tokenizer(make_unigram_model(**options), tmp_path)
    assert tokenizer.by_words == by_words
    assert_parity(spark, tokenizer, random_texts(rng))


def test_rebuilds_normalizer_from_precompiled_charsmap(spark, rng, tmp_path):
    serialized_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    charsmap = schema.NormalizerSpec.FromString(serialized_spec).precompiled_charsmap
    tokenizer = save_and_load_tokenizer(
        make_unigram_model(precompiled_charsmap=charsmap), tmp_path
    )
    assert tokenizer.backend.normalizer.normalize_str("\tﬁ ") == "▁fi"
    assert_parity(spark, tokenizer, random_texts(rng))


def test_tokenizer_mismatch_fails_job(spark, tokenizer):
    mismatched = replace(
        tokenizer, rebuilt=rebuild_tokenizer(make_unigram_model()).to_str()
    )
    with pytest.raises(Exception, match="disagrees with SentencePiece"):
        tokenize(make_documents(spark, [(1, "the")]), mismatched).collect()


def test_rejects_unsupported_model_options():
    model = make_unigram_model()
    model.trainer_spec.treat_whitespace_as_suffix = True
    with pytest.raises(ValueError, match="markers after words"):
        parse_model(model.SerializeToString())


def test_edge_case_rows_round_trip(spark, rng, tokenizer):
    long_text = "\n".join(make_lines(rng, 30_000))
    rows = [
        (None, None),
        (1, ""),
        (2, " "),
        (2, " "),
        (3, long_text),
        (4, "x" * 100_000),
    ]
    encoded = tokenize(with_clashing_columns(make_documents(spark, rows)), tokenizer)
    assert_extras_pass_through(encoded.drop("token_ids"), replaced=["token_ids"])
    matches_input = decode(col("token_ids"), tokenizer) == coalesce("text", lit(""))
    assert_rows_equal(
        encoded.select("doc_id", col("n_tokens") > 0, matches_input),
        [(doc_id, bool(text), True) for doc_id, text in rows],
    )
    assert "Exchange" not in get_physical_plan(encoded)
    assert tokenize(make_documents(spark, []), tokenizer).collect() == []


def test_handles_invalid_utf8_and_invalid_token_ids(spark, tokenizer):
    # Deliberately corrupt input: an invalid UTF-8 byte and token IDs the encoder never produces.
    (word_id,), invalid_byte_id = load_tokenizer().original.encode("a"), 3 + 0xFF
    encoded = tokenize(spark.sql("SELECT string(X'61FF') AS text"), tokenizer).select(
        "token_ids"
    )
    rows = [
        (None,),
        ([],),
        ([1, word_id, None, -5, 10**6, 2],),
        ([word_id, invalid_byte_id],),
    ]
    token_ids_df = encoded.union(create_literal_df(spark, rows, "token_ids array<int>"))
    decoded = token_ids_df.select(decode(col("token_ids"), tokenizer))
    assert_rows_equal(decoded, [("a�",), ("",), ("",), ("a",), ("a�",)])
