"""Helpers for running Python functions on Arrow batches sized to fit in worker memory, regardless of text length."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use about 30 times the batch size. A row that exceeds the limit gets its own batch.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Source = TypeVar("Source")
Built = TypeVar("Built")


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch. It must return the output columns in schema order."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with the values of each row. It may yield any number of output rows."""

    def apply_func(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            if results := [result for row in rows for result in func(*row)]:
                yield list(zip(*results, strict=True))

    return map_partitions(df, apply_func, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. It must yield sequences of columns in schema order."""
    _set_batch_size_limit(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_func(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(apply_func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which returns columns in schema order, to each group. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_func(group: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return df.groupBy(*keys).applyInArrow(apply_func, schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames and apply ``func`` as in ``map_groups``, only for keys present in both."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_func(lhs: pa.Table, rhs: pa.Table) -> pa.Table:
        return (
            pa.table(_to_record_batch(func(lhs, rhs), arrow_schema))
            if len(lhs) and len(rhs)
            else arrow_schema.empty_table()
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
        .applyInArrow(apply_func, schema)
    )


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to one column as a vectorized Arrow UDF. The other columns stay in the JVM."""
    _set_batch_size_limit(spark)

    def apply_func(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply_func, return_type)(column)


def broadcast_model(
    spark: SparkSession, source: Source, build: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast a model's data and return a getter that lazily builds the model once per worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_model() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_model


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def runs(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the slices of ``values`` between consecutive offsets."""
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to bytes (empty for null). ``bytes.split`` splits only on the six ASCII whitespace characters."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(binary_texts).to_numpy())
    return (
        np.frombuffer(b"".join(binary_texts.to_numpy(zero_copy_only=False)), np.uint8),
        offsets,
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def _set_batch_size_limit(spark: SparkSession) -> None:
    """Set the batch size limit unless already configured. Spark reads it at execution time, so it must stay set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
