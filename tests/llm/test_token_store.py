import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import byte_bpe, direct_codes
from shelfcast.llm.byte_bpe import CachedEncoder
from shelfcast.llm.direct_codes import DirectCodes
from shelfcast.llm.queries import stored_token_ids
from shelfcast.llm.token_store import read_tokens, lookup_tokens, write_tokens
from shelfcast.llm.tokenizer_files import BYTE_BPE_FILE, read_tokenizer
from tests.llm.corpora import (
    multiset,
    corpus_order,
    documents,
    edge_case_documents,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "a",
    "'s",
    "é",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_buffer(read_tokenizer(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def encoder():
    return CachedEncoder(read_tokenizer(BYTE_BPE_FILE))


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def expected_documents(tokenizer, rows):
    sorted_rows = sorted(rows, key=corpus_order)
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for _, text in sorted_rows
    ]
    rows_with_offsets = zip(
        sorted_rows, accumulate(map(len, ids), initial=0), ids, strict=False
    )
    return [
        (doc_id, start, len(tokens), tokens.tobytes())
        for (doc_id, _), start, tokens in rows_with_offsets
    ]


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 20_001])
@pytest.mark.parametrize("widths", [direct_codes.CHUNK_WIDTHS, (8,) * 4, (4,) * 8])
def test_direct_codes_round_trip_with_sequential_and_random_access(count, widths):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    codes = DirectCodes(direct_codes.encode(values, widths))
    positions = rng.permutation(count)
    assert codes.to_array().tolist() == values.tolist()
    assert codes.take(positions).tolist() == values[positions].tolist()


def test_binary_layout_matches_documented_format():
    header = b"DAC1" + np.array([3, 8, 3, 4, 2, 4, 1], "<u4").tobytes()
    sections = [
        header,
        b"\x05\x23\xcd",
        b"\x06",
        bytes(4),
        b"\xb1",
        b"\x02",
        bytes(4),
        b"\x0a",
    ]
    assert direct_codes.encode(np.array([5, 0x123, 0xABCD])) == b"".join(
        part.ljust(64, b"\0") for part in sections
    )


def test_rejects_truncated_codes_and_out_of_range_positions():
    encoded = direct_codes.encode(np.arange(1_000))
    with pytest.raises(ValueError, match="header describes"):
        DirectCodes(encoded[:-64])
    with pytest.raises(IndexError):
        DirectCodes(encoded).take([1_000])


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_word_splitting_preserves_token_ids(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


@pytest.mark.parametrize("file", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_full_cache_preserves_token_ids_for_each_tokenizer_type(monkeypatch, file):
    monkeypatch.setattr(byte_bpe, "MAX_CACHED_WORDS", 50)
    encoder = CachedEncoder(read_tokenizer(file))
    tokenizer = Tokenizer.from_buffer(read_tokenizer(file))
    for seed in range(10):
        assert_same_ids(encoder, tokenizer, [generate_text(seed, 60), None])


def test_stores_edge_case_rows_in_order_and_supports_random_access(
    spark, tokenizer, tmp_path, spark_settings
):
    spark_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rows = (
        [(seed * 37 % 101, generate_text(seed, seed)) for seed in range(60)]
        + [(50, "a flood")] * 40
        + edge_case_documents()
    )
    write_tokens(documents(spark, rows), str(tmp_path))

    expected = expected_documents(tokenizer, rows)
    assert multiset(read_tokens(spark, str(tmp_path))) == multiset(expected)
    token_ids = np.frombuffer(b"".join(ids for *_, ids in expected), "<u4").tolist()
    positions = spark.range(-3, len(token_ids) + 9, 3).toDF("position")
    assert multiset(lookup_tokens(positions, str(tmp_path))) == multiset(
        list(enumerate(token_ids))[::3]
    )


def test_query_checksums_match_reference_tokenizer(spark, tokenizer, small_dir):
    expected = expected_documents(
        tokenizer, read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert multiset(stored_token_ids(spark, small_dir)) == multiset(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).count() == 0
