"""Compare the relational encoder and the decoder with the SentencePiece library."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from civitally.llm.corpus import PIECE_MODEL, tokenizer_file
from civitally.llm.piece_model import load_model
from civitally.llm.pieces import decode_pieces, encode_pieces
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def write_edited_model(output_dir, edit):
    model_bytes = Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    edit(proto)
    (output_dir / "edited.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "edited.model")


def as_unigram(proto):
    """Convert to unigram: synthetic scores that sum exactly, no byte fallback, collapsed spaces."""
    rng = random.Random(1)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = False
    proto.normalizer_spec.remove_extra_whitespaces = True
    del proto.pieces[3:259]
    for piece in proto.pieces[3:]:
        piece.score = -rng.randrange(4, 60)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model(request, tmp_path_factory):
    if request.param == "bpe":
        return tokenizer_file(PIECE_MODEL)
    return write_edited_model(tmp_path_factory.mktemp("model"), as_unigram)


def test_encoding_and_decoding_match_sentencepiece(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    rng = random.Random(2)
    pieces = [
        processor.id_to_piece(n).replace("▁", " ") for n in range(259, len(processor))
    ]
    texts = [
        "".join(rng.choices(pieces[:limit], k=40)) for limit in (300, 3000, None) * 60
    ]
    texts += ["".join(c * rng.randrange(1, 40) for c in rng.choices(" -=*a\r", k=60))]
    texts += [
        " x".join(" " * n for n in range(70)),
        "ab" * 50_000,
        f"{prose(3, 500)} " * 100,
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
    ]
    encoded_df = encode_pieces(documents(spark, rows), model, broadcast_bytes=20_000)
    actual = encoded_df.select(
        "text", "ids", decode_pieces("ids", model), "word"
    ).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded, passthrough in actual:
        expected = None if text is None else processor.encode(text)
        assert (ids, passthrough) == (expected, "other")
        assert decoded == (None if text is None else processor.decode(expected))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    rng = random.Random(3)
    candidate_ids = [0, 1, 2, processor.piece_to_id("▁")] * 30 + list(range(400))
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(2000)]
    df = spark.createDataFrame(
        enumerate([*id_lists, [-1, 10**6, None]]), "n int, ids array<int>"
    )
    actual = [
        text
        for _, text in collect_sorted_rows(df.select("n", decode_pieces("ids", model)))
    ]
    assert actual == [processor.decode(ids) for ids in [*id_lists, [0, 0, 0]]]


def test_rejects_model_with_user_defined_symbols(tmp_path):
    def add_symbol(proto):
        proto.pieces.add(piece="<tag>", type=proto.SentencePiece.USER_DEFINED)

    with pytest.raises(ValueError, match="not a plain"):
        load_model(write_edited_model(tmp_path, add_symbol))
