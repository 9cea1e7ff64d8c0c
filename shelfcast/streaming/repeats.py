"""Streaming deduplication without a watermark, so duplicates are dropped however late they arrive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import LINE_COLUMNS


def line_hash() -> Column:
    """Hash all eight line columns into a 32-byte state key. JSON encoding distinguishes nulls from empty strings."""
    encoded = F.to_json(
        F.struct(*LINE_COLUMNS), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return F.unhex(F.sha2(encoded, 256))


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated message
    would overload a single task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """
    key_columns = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``arrival_id``. Only the IDs are kept in the state store."""
    return deduplicate_stream(messages, ["arrival_id"])
