import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm import jobs
from tallyhouse.llm.sentence_pieces import (
    SPACE,
    decode_documents,
    encode_documents,
    load_codec,
)
from tests.llm.support import make_edge_case_rows, documents, read_rows
from tests.support import assert_same_rows, create_df, collect_tuples


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def codec(model_path):
    return load_codec(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def write_model(
    path, algorithm, scores, special_token_type=ModelProto.SentencePiece.CONTROL
):
    """Write a synthetic SentencePiece model without byte fallback and return its path."""
    model = ModelProto()
    model.trainer_spec.model_type = algorithm
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    model.pieces.add(piece="<s>", type=special_token_type)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    path.write_bytes(model.SerializeToString())
    return str(path)


FRAGMENTS = st.sampled_from(
    [" ", "   ", SPACE, "\n", "\r", "=", "-", "a", "the", "ing", "é", "梦"]
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(FRAGMENTS, max_size=60).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_sentencepiece_and_round_trip(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace(SPACE, " ") for text in texts]


def test_repeated_characters_and_concatenated_pieces_match_sentencepiece(
    codec, library
):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    texts = [char * n + "x" for char in " =-*a." for n in range(70)] + [
        "ab" * 3000,
        *pieces,
    ]
    texts += ["".join(rng.choices(pieces, k=4)) for _ in range(5000)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("algorithm", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(5))
def test_random_models_match_sentencepiece(tmp_path, algorithm, seed):
    rng = random.Random(seed)
    subwords = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    pieces = [*"abc", SPACE, *subwords, *[SPACE + piece for piece in subwords[:15]]]
    sample_score = rng.uniform if algorithm == TrainerSpec.UNIGRAM else rng.randint
    path = write_model(
        tmp_path / "model", algorithm, {piece: -sample_score(1, 9) for piece in pieces}
    )
    texts = [
        "".join(rng.choices("abc  xé", [5, 5, 5, 1, 1, 1, 1], k=30)) for _ in range(300)
    ]
    reference = SentencePieceProcessor(model_file=path)
    encoded = load_codec(path).encode(pa.array(texts))
    for actual, expected in zip(encoded.to_pylist(), reference.encode(texts)):
        assert reference.decode(actual) == reference.decode(expected)
        # Ignore order for unigram models, where permutations of the same pieces tie on score.
        assert (
            sorted(actual) == sorted(expected)
            if algorithm == TrainerSpec.UNIGRAM
            else actual == expected
        )


def test_unsupported_models_are_rejected(tmp_path):
    user_defined = ModelProto.SentencePiece.USER_DEFINED
    with pytest.raises(ValueError, match="User-defined"):
        load_codec(
            write_model(tmp_path / "a", TrainerSpec.BPE, {"a": -1}, user_defined)
        )
    with pytest.raises(ValueError, match="span words"):
        load_codec(write_model(tmp_path / "b", TrainerSpec.UNIGRAM, {f"a{SPACE}a": -1}))


def test_edge_case_documents_round_trip(spark, codec, library):
    rows = make_edge_case_rows()
    decoded = decode_documents(encode_documents(documents(spark, rows), codec), codec)
    expected = [
        (doc_id, text or "", library.encode(text or ""), "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(decoded.select("doc_id", "text", "token_ids", "row"), expected)


def test_decode_handles_nulls_control_tokens_and_incomplete_utf8(spark, codec, library):
    word_id = library.piece_to_id(f"{SPACE}word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [(None,), ([],), ([1, word_id, None, 2],), ([lead_byte_id],)]
    decoded = decode_documents(create_df(spark, rows, "token_ids array<int>"), codec)
    assert collect_tuples(decoded.select("text")) == [("",), ("",), ("word",), ("�",)]


def test_empty_table(spark, codec):
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).collect()
        == []
    )


def test_job_matches_sentencepiece_on_sample_data(spark, sample_shop, library):
    rows = read_rows(sample_shop, "documents", "doc_id", "text")
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in rows
    ]
    assert_same_rows(jobs.tokenised_documents(spark, sample_shop), expected)
