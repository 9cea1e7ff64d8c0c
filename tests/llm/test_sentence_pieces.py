from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfcast.llm.piece_lattice import PieceLattice, boundary_states, max_plus
from shelfcast.llm.queries import sentence_piece_ids
from shelfcast.llm.sentence_pieces import decode_pieces, encode_pieces, strip_normalizer
from shelfcast.llm.tokenizer_files import SENTENCEPIECE_FILE, read_tokenizer
from tests.llm.corpora import multiset, documents, edge_case_documents, read_table_rows

FRAGMENTS = [
    " ",
    " " * 9,
    "-" * 7,
    "a",
    "in",
    "the",
    "ation",
    "under",
    "stand",
    "\n",
    "é",
    "漢",
    "🙂",
    "▁",
    "<s>",
    "1",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module", params=["byte-pair", "unigram"])
def solvers(request):
    """Return a SentencePiece processor and lattice for one model. Unigram reuses the BPE pieces with random scores."""
    model = ModelProto.FromString(read_tokenizer(SENTENCEPIECE_FILE))
    if request.param == "unigram":
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece, score in zip(
            model.pieces,
            np.random.default_rng(0).integers(2_000, 9_000, 32_000),
            strict=True,
        ):
            piece.score = -score / 1_024
    model_bytes = model.SerializeToString()
    return SentencePieceProcessor(model_proto=model_bytes), PieceLattice(
        strip_normalizer(model_bytes)
    )


def test_max_plus_tree_reduction_finds_optimal_path():
    rng = np.random.default_rng(4)
    sizes = [1, 3, 4, 2, 3, 4, 2, 1]
    matrices = [
        rng.integers(0, 1_000, shape).astype(float) for shape in pairwise(sizes)
    ]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, pairwise(states), strict=True)
        )

    first, second, third = matrices[1:4]
    assert (
        max_plus(max_plus(first, second), third)
        == max_plus(first, max_plus(second, third))
    ).all()
    assert score_path(boundary_states(matrices)) == max(
        map(score_path, product(*map(range, sizes)))
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.text(max_size=40)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
    st.integers(1, 24),
)
def test_chunked_encoding_matches_sentencepiece_for_any_chunk_size(
    solvers, text, chunk_chars
):
    processor, lattice = solvers
    chunks = lattice.cut(processor.normalize(text), chunk_chars)
    states = pairwise(
        boundary_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    )
    ids = [
        token_id
        for chunk, endpoints in zip(chunks, states, strict=True)
        for token_id in lattice.backtrace(chunk, *endpoints)
    ]
    assert ids == processor.encode(text)


def test_chunk_boundary_inside_repeated_run_respects_run_offset(spark, library):
    rows = [
        (shift, "word " * shift + "-" * 700 + " " * 300 + "ab" * 200)
        for shift in range(4)
    ]
    encoded_df = encode_pieces(documents(spark, rows), chunk_chars=150).select(
        "doc_id", "ids"
    )
    assert multiset(encoded_df) == multiset(
        (doc_id, library.encode(text)) for doc_id, text in rows
    )


def test_edge_case_rows_encode_and_decode_exactly(spark, library):
    rows = [*edge_case_documents(), (1, "misunderstandings " * 40)]
    encoded_df = encode_pieces(documents(spark, rows), chunk_chars=101)
    result = encoded_df.select("doc_id", "ids", decode_pieces(spark, F.col("ids")))
    assert multiset(result) == multiset(
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    )


def test_invalid_token_ids_decode_to_null(spark, library):
    rows = [
        (None, None),
        ([], ""),
        ([5, None], None),
        ([-1], None),
        ([32_000], None),
        (library.encode("a b"), "a b"),
    ]
    df = spark.createDataFrame(rows, "ids array<int>, text string").coalesce(1)
    assert multiset(df.select("ids", decode_pieces(spark, F.col("ids")))) == multiset(
        rows
    )


def test_standard_table_round_trips(spark, library, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [(doc_id, library.encode(text)) for doc_id, text in rows]
    assert multiset(sentence_piece_ids(spark, medium_dir)) == multiset(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(documents(spark, [])).count() == 0
