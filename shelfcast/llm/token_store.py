"""Store a corpus as a single sequence of token ids, encoded as directly addressable codes.

A store is a directory with two tables. Each row of ``segments`` holds a few megabytes of consecutive documents:
their ids, their lengths, and their tokens in the ``direct_codes`` binary format. ``parts`` records the starting
token offset of each write task's output. Uncompressed Parquet is only a container for the codes: it lets Spark
commit them to any file system exactly once, even when tasks are retried.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm import direct_codes
from shelfcast.llm.batches import (
    to_list_array,
    to_binary_array,
    map_partitions,
    map_rows,
    lengths_to_offsets,
    broadcast_model,
)
from shelfcast.llm.byte_bpe import CachedEncoder
from shelfcast.llm.direct_codes import DirectCodes
from shelfcast.llm.tables import (
    DOC_KEY,
    with_doc_key,
    prefiltered_join,
    materialize_result,
)
from shelfcast.llm.tokenizer_files import BYTE_BPE_FILE, read_tokenizer
from shelfcast.sources import files

END_ID = 0
_SEGMENT_KEY = ["part", "offset"]
_SEGMENTS_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"
_PARTS_SCHEMA = "part int, part_start long"
# Small row groups limit reader memory use and keep large files splittable.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Positions are bucketed into pages of this many tokens so they can be matched to segments with an equi-join.
_PAGE_TOKENS = 1 << 18
_LOOKUP_BATCH_SIZE = 1 << 14


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str = BYTE_BPE_FILE,
    end_id: int = END_ID,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Every row is written, including duplicates. Rows that share an id
    are ordered by text hash, and null ids sort last. Empty input produces an empty store. Other columns are
    ignored. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_model(spark, read_tokenizer(tokenizer_file), CachedEncoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        token_offset = 0
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_ids = to_list_array(batch["doc_id"], np.array([0, batch.num_rows]))
            lengths = [np.diff(offsets) + 1]
            yield batch["part"][:1], [token_offset], [len(ids)], doc_ids, lengths, [
                direct_codes.encode(ids)
            ]
            token_offset += len(ids)

    sorted_docs = (
        with_doc_key(documents)
        # Break ties by input partition id so that heavily duplicated rows are also split across range partitions.
        .select("doc_id", *DOC_KEY, "text", F.spark_partition_id().alias("origin"))
        .repartitionByRange(*DOC_KEY, "origin")
        .sortWithinPartitions(DOC_KEY)
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    map_partitions(sorted_docs, encode_partition, _SEGMENTS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(files.join(path, "segments"))

    part_sizes = (
        _read_segments(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        files.join(path, "parts")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for start, doc_ids, lengths, codes in zip(*batch.columns, strict=True):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                ids = (
                    DirectCodes(codes.as_buffer()).to_array().astype("<u4", copy=False)
                )
                packed = to_binary_array(ids.view(np.uint8), offsets * ids.itemsize)
                yield doc_ids.values, start.as_py() + offsets[
                    :-1
                ], lengths.values, packed

    segments = _read_segments_with_positions(spark, path).select(
        "start", "doc_ids", "lengths", "codes"
    )
    return map_partitions(
        segments, decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct, in-range ``position``. Only the requested tokens are decoded."""
    segments = _read_segments_with_positions(positions.sparkSession, path)
    start = F.col("start")
    last = F.col("start") + F.col("n_tokens") - 1
    position = F.col("position")
    page = F.explode(
        F.sequence(F.floor(start / _PAGE_TOKENS), F.floor(last / _PAGE_TOKENS))
    ).alias("page")
    positions_by_segment = (
        positions.select(
            position.cast("long"), F.floor(position / _PAGE_TOKENS).alias("page")
        )
        .distinct()
        .join(segments.select(*_SEGMENT_KEY, "start", "n_tokens", page), "page")
        .filter(position.between(start, last))
        .groupBy(_SEGMENT_KEY)
        .agg(F.collect_list(position).alias("positions"))
    )
    matched_segments = prefiltered_join(
        segments,
        materialize_result(positions_by_segment, "token-positions"),
        _SEGMENT_KEY,
    )
    return map_rows(
        matched_segments.select("start", "codes", "positions"),
        _look_up,
        "position long, token_id long",
    )


def _look_up(
    start: int, codes: bytes, positions: list[int]
) -> Iterator[tuple[int, int]]:
    tokens = DirectCodes(codes)
    for batch_start in range(0, len(positions), _LOOKUP_BATCH_SIZE):
        batch_positions = positions[batch_start : batch_start + _LOOKUP_BATCH_SIZE]
        yield from zip(
            batch_positions,
            tokens.take(np.array(batch_positions) - start).tolist(),
            strict=True,
        )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(files.join(path, "segments"))


def _read_segments_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments, adding the global position of each segment's first token as ``start``.

    ``parts`` holds only twelve bytes per write task, so it is safe to broadcast.
    """
    parts = F.broadcast(
        spark.read.schema(_PARTS_SCHEMA).parquet(files.join(path, "parts"))
    )
    return (
        _read_segments(spark, path)
        .join(parts, "part")
        .withColumn("start", F.col("part_start") + F.col("offset"))
    )
