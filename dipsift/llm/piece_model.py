"""Convert a SentencePiece model to a Hugging Face `tokenizers` tokenizer."""

from sentencepiece import sentencepiece_model_pb2 as schema
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# SentencePiece escapes spaces with this character.
SPACE_MARKER = "▁"

_Piece = schema.ModelProto.SentencePiece


def parse_model(serialized: bytes) -> schema.ModelProto:
    """Parse the model protobuf, raising ValueError for options `tokenizers` cannot reproduce."""
    model = schema.ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    piece_types = {piece.type for piece in model.pieces}
    unsupported = {
        "word or character pieces": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "markers after words": trainer.treat_whitespace_as_suffix,
        "unmarked spaces": not model.normalizer_spec.escape_whitespaces,
        "user-defined or unused pieces": piece_types
        & {_Piece.USER_DEFINED, _Piece.UNUSED},
        "a denormaliser": model.denormalizer_spec.precompiled_charsmap,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"models with {' or '.join(reasons)} are not supported")
    return model


def rebuild_tokenizer(model: schema.ModelProto) -> Tokenizer:
    """Build a tokenizer with the model's normalizer, space marker, scores and byte fallback."""
    is_unigram = model.trainer_spec.model_type == schema.TrainerSpec.UNIGRAM
    tokenizer = Tokenizer(
        _build_unigram_model(model) if is_unigram else _build_bpe_model(model)
    )
    tokenizer.normalizer = _build_normalizer(model.normalizer_spec)
    tokenizer.pre_tokenizer = _build_pre_tokenizer(model)
    decode_steps = [
        decoders.Replace(SPACE_MARKER, " "),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    strip_prefix = decoders.Replace(Regex(added_spaces(model)), "")
    tokenizer.decoder = decoders.Sequence([*decode_steps, strip_prefix])
    return tokenizer


def encodes_words_independently(model: schema.ModelProto) -> bool:
    """Return whether space-separated words get the same token IDs when encoded individually."""
    spec = model.normalizer_spec
    may_repeat_spaces = spec.precompiled_charsmap and not spec.remove_extra_whitespaces
    spans_words = any(
        SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER) for piece in model.pieces
    )
    return spec.add_dummy_prefix and not may_repeat_spaces and not spans_words


def marks_each_word_once(model: schema.ModelProto) -> bool:
    """Return whether the space marker appears on each word's first piece and nowhere else.

    Assumes words are separated by single spaces.
    """
    has_marker = any(piece.piece == SPACE_MARKER for piece in model.pieces)
    normalizes_chars = model.normalizer_spec.precompiled_charsmap
    return encodes_words_independently(model) and has_marker and not normalizes_chars


def surfaces(model: schema.ModelProto) -> list[bytes]:
    """Return the decoded bytes for each token ID. Control tokens such as EOS are empty."""
    special_surfaces = {
        _Piece.CONTROL: "",
        _Piece.UNKNOWN: model.trainer_spec.unk_surface,
    }
    return [
        (
            bytes.fromhex(piece.piece[3:5])
            if piece.type == _Piece.BYTE
            else special_surfaces.get(piece.type, piece.piece)
            .replace(SPACE_MARKER, " ")
            .encode()
        )
        for piece in model.pieces
    ]


def added_spaces(model: schema.ModelProto) -> str:
    """Return a regex matching the leading spaces to strip when decoding."""
    spec = model.normalizer_spec
    return (
        r"\A +"
        if spec.remove_extra_whitespaces
        else r"\A" + " " * spec.add_dummy_prefix
    )


def _build_normalizer(spec: schema.NormalizerSpec) -> normalizers.Normalizer:
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        trailing = rf"(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]++\z"
        leading_or_repeated = r"\A +|(?<= ) +"
        for pattern in (trailing, leading_or_repeated):
            steps.append(normalizers.Replace(Regex(pattern), ""))
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence(steps)


def _build_unigram_model(model: schema.ModelProto) -> models.Model:
    """Build a unigram model that does not match special tokens in the input text.

    `tokenizers` would match literals such as <s> or <0x41> like any other piece. To prevent this,
    byte tokens are scored lower than their spelled-out form, and other special tokens include a
    space, which never occurs in normalized text.
    """
    trainer = model.trainer_spec
    penalty_score = 100 * min(-1.0, *(piece.score for piece in model.pieces))

    def to_vocab_entry(piece: _Piece) -> tuple[str, float]:
        special_tokens = {
            _Piece.UNKNOWN: trainer.unk_surface,
            _Piece.CONTROL: f"{piece.piece} ",
        }
        score = penalty_score if piece.type == _Piece.BYTE else piece.score
        return special_tokens.get(piece.type, piece.piece), score

    return models.Unigram(
        list(map(to_vocab_entry, model.pieces)), trainer.unk_id, trainer.byte_fallback
    )


def _build_pre_tokenizer(model: schema.ModelProto) -> pre_tokenizers.PreTokenizer:
    """Build a pre-tokenizer that replaces spaces with the space marker.

    It also splits byte token literals that cannot be spelled out with the vocabulary.
    """
    steps = [
        pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
    ]
    oov_chars = set("<0x123456789ABCDEF>").difference(
        piece.piece for piece in model.pieces
    )
    if oov_chars and model.trainer_spec.byte_fallback:
        steps.append(
            pre_tokenizers.Split(Regex(f"[{''.join(sorted(oov_chars))}]"), "isolated")
        )
    return pre_tokenizers.Sequence(steps)


def _build_bpe_model(model: schema.ModelProto) -> models.Model:
    """Build a BPE model, deriving the merge rules from the vocabulary.

    SentencePiece does not store merges. Two pieces merge if their concatenation is also a piece,
    highest score first.
    """
    scores = {
        piece.piece: piece.score
        for piece in model.pieces
        if piece.type == _Piece.NORMAL
    }
    merges = [
        (piece[:split_idx], piece[split_idx:])
        for piece in scores
        for split_idx in range(1, len(piece))
        if piece[:split_idx] in scores and piece[split_idx:] in scores
    ]
    # Runs of spaces tie on score, and SentencePiece then merges the leftmost pair. Ranking longer
    # left parts first has the same effect: the first piece of a run grows before a second starts.
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {piece.piece: token_id for token_id, piece in enumerate(model.pieces)},
        merges,
        cache_capacity=0,
        unk_token=model.pieces[model.trainer_spec.unk_id].piece,
        fuse_unk=True,
        byte_fallback=model.trainer_spec.byte_fallback,
    )
