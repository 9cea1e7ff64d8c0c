"""SentencePiece encoding and decoding, using a distributed max-plus scan for long documents.

Long documents are split into chunks, and each chunk's transfer matrix is computed in parallel. A document's
matrices are multiplied to find the best path's state at every chunk boundary, and each chunk is then backtraced
independently. Documents that fit in a single chunk are encoded directly, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shelfcast.llm.batches import (
    to_list_array,
    map_batches,
    map_column,
    map_rows,
    lengths_to_offsets,
    broadcast_model,
    runs,
    to_utf8_bytes,
)
from shelfcast.llm.piece_lattice import Chunk, PieceLattice, boundary_states
from shelfcast.llm.tables import DOC_KEY, with_doc_key, materialize_result
from shelfcast.llm.tokenizer_files import SENTENCEPIECE_FILE, read_tokenizer

CHUNK_CHARS = 16_384
_CHUNK_KEY = [*DOC_KEY, "chunk_no"]
_CHUNKS_SCHEMA = "doc long, variant long, chunk_no int, text string, begin int, end int"


def encode_pieces(
    documents: DataFrame,
    model_file: str = SENTENCEPIECE_FILE,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, ``text_hash`` (XXH64 of the text) and the piece ``ids``.

    The ids match the SentencePiece library's output regardless of ``chunk_chars``. The model must have byte
    fallback enabled. Null text is treated as empty and produces no ids. Every input row produces an output row,
    including duplicate rows and rows with a null or duplicate ``doc_id``. Other columns are ignored.
    """
    model = read_tokenizer(model_file)
    get_processor = broadcast_model(documents.sparkSession, model, _load_processor)

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        ids = get_processor().encode_as_numpy(
            to_utf8_bytes(batch["text"]).tolist(), num_threads=1
        )
        return (
            batch["doc_id"],
            batch["variant"],
            to_list_array(np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))),
        )

    keyed_docs = with_doc_key(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ).drop("row")
    is_long = F.octet_length("text") > chunk_chars
    short_encoded = map_batches(
        keyed_docs.filter(~is_long),
        encode_batch,
        "doc_id long, text_hash long, ids array<int>",
    )
    long_docs = keyed_docs.filter(is_long)
    long_encoded = _scan(long_docs.select(*DOC_KEY, "text"), model, chunk_chars)
    return short_encoded.union(
        long_docs.select("doc_id", *DOC_KEY)
        .join(long_encoded, DOC_KEY)
        .select("doc_id", "variant", "ids")
    )


def decode_pieces(
    spark: SparkSession, ids: Column, model_file: str = SENTENCEPIECE_FILE
) -> Column:
    """Decode a column of piece id arrays to text.

    Returns null if the array is null or contains a null or out-of-vocabulary id. Decoding reverses encoding except
    for the model's normalization: U+2581, its whitespace marker, always decodes to a space.
    """
    get_processor = broadcast_model(spark, read_tokenizer(model_file), _load_processor)

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        model = get_processor()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        invalid_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
        invalid_mask[
            np.searchsorted(
                offsets,
                np.flatnonzero((flat_ids < 0) | (flat_ids >= len(model))),
                "right",
            )
            - 1
        ] = True
        sequences = zip(runs(flat_ids, offsets), invalid_mask, strict=True)
        return pa.array(
            [
                None if is_invalid else model.decode(row_ids.tolist())
                for row_ids, is_invalid in sequences
            ],
            pa.string(),
        )

    return map_column(spark, ids, decode_batch, "string")


def check_round_trip(
    encoded: DataFrame, model_file: str = SENTENCEPIECE_FILE
) -> DataFrame:
    """Check whether the output of ``encode_pieces`` decodes back to the original text.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and a boolean ``round_trip`` column.
    """
    hash_matches = F.xxhash64(
        decode_pieces(encoded.sparkSession, F.col("ids"), model_file)
    ) == F.col("text_hash")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        hash_matches.alias("round_trip"),
    )


def _scan(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """Encode each distinct document to ``ids`` with a chunked max-plus scan.

    The amount of data aggregated per document is bounded by that document's length.
    """
    get_processor = broadcast_model(texts.sparkSession, model, _load_processor)
    get_lattice = broadcast_model(
        texts.sparkSession, strip_normalizer(model), PieceLattice
    )

    def split_into_chunks(doc: int, variant: int, text: str) -> Iterator[tuple]:
        for chunk_no, chunk in enumerate(
            get_lattice().cut(get_processor().normalize(text), chunk_chars)
        ):
            yield doc, variant, chunk_no, *chunk

    def add_matrix(
        doc: int, variant: int, chunk_no: int, *chunk: str | int
    ) -> Iterator[tuple]:
        yield doc, variant, chunk_no, *chunk, get_lattice().transfer_matrix(
            Chunk(*chunk)
        ).tolist()

    def resolve_states(doc: int, variant: int, matrices: list) -> Iterator[tuple]:
        for chunk_no, states in enumerate(
            pairwise(boundary_states([np.array(matrix) for matrix in matrices]))
        ):
            yield doc, variant, chunk_no, states

    def backtrace_chunk(
        doc: int, variant: int, chunk_no: int, states: list[int], *chunk: str | int
    ) -> Iterator[tuple]:
        yield doc, variant, chunk_no, np.array(
            get_lattice().backtrace(Chunk(*chunk), *states), np.int32
        )

    def collect_in_chunk_order(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("chunk_no", column)))[column]

    # The shuffle that deduplicates chunks from duplicate rows also distributes each document across the cluster.
    unique_chunks = map_rows(texts, split_into_chunks, _CHUNKS_SCHEMA).dropDuplicates(
        _CHUNK_KEY
    )
    chunks = materialize_result(
        map_rows(
            unique_chunks, add_matrix, f"{_CHUNKS_SCHEMA}, matrix array<array<double>>"
        ),
        "piece-chunks",
    )
    matrices_by_doc = chunks.groupBy(DOC_KEY).agg(
        collect_in_chunk_order("matrix").alias("matrices")
    )
    chunk_states = map_rows(
        matrices_by_doc,
        resolve_states,
        "doc long, variant long, chunk_no int, states array<int>",
    )
    chunks_with_states = chunks.join(chunk_states, _CHUNK_KEY).select(
        *_CHUNK_KEY, "states", *Chunk._fields
    )
    encoded_chunks = map_rows(
        chunks_with_states,
        backtrace_chunk,
        "doc long, variant long, chunk_no int, ids array<int>",
    )
    return encoded_chunks.groupBy(DOC_KEY).agg(
        F.flatten(collect_in_chunk_order("ids")).alias("ids")
    )


def strip_normalizer(model: bytes) -> bytes:
    """Return the model with normalization disabled, so it can encode pre-normalized text starting mid-document."""
    model_proto = ModelProto.FromString(model)
    if not model_proto.trainer_spec.byte_fallback:
        raise ValueError(
            "The model needs byte fallback; without it, unknown characters could not be decoded."
        )
    model_proto.normalizer_spec.precompiled_charsmap = b""
    model_proto.normalizer_spec.add_dummy_prefix = False
    model_proto.normalizer_spec.remove_extra_whitespaces = False
    return model_proto.SerializeToString()


def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)
