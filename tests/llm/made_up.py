"""Synthetic documents: prose and junk text built from invented syllables, and clashing column names."""

import random

from dipsift.literal import create_literal_df

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = {
    "north": "sk va hj ør ek ul kn år".split(),
    "south": "ma ri lo ce ta ño pa zi".split(),
    "east": "ко ва ни жу ль ст ря бы".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "_fields _key _task _spans _rate _copies _source _digest _component _doc_id _text_hash "
    "key size count vertex node spans label KEPT score shard slot token_ids copy_no language a.b"
).split()


def words(rng: random.Random, n_words: int, language: str = "south") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def make_lines(rng: random.Random, n_lines: int, language: str = "south") -> list[str]:
    sentences = (
        " ".join(words(rng, rng.randint(6, 14), language)) for _ in range(n_lines)
    )
    return [f"{sentence.capitalize()}." for sentence in sentences]


def make_prose(rng: random.Random, language: str = "south") -> str:
    return "\n".join(make_lines(rng, rng.randint(2, 12), language))


def make_junk_text(rng: random.Random) -> str:
    tokens = words(rng, rng.randint(10, 60))
    all_caps = "!! ".join(tokens).upper()
    repetitive = " ".join(sorted(tokens[:5] * 12))
    return rng.choice([" | ".join(tokens), "### ".join(tokens), all_caps, repetitive])


def make_documents(spark, rows, n_partitions: int = 3):
    """Create a documents DataFrame from rows of doc_id and text, and optionally lang and source."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    return create_literal_df(spark, padded_rows, COLUMNS).coalesce(n_partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def assert_extras_pass_through(result_df, replaced=()):
    passthrough_cols = [name for name in CLASHING_COLUMNS if name not in replaced]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {row[name] for row in result_df.collect() for name in passthrough_cols} == {
        "extra"
    }
