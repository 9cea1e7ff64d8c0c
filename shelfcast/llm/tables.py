"""Document keys, intermediate tables in shared storage, and prefiltered joins that avoid shuffling most text."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.sieves import sieve
from shelfcast.runtime import new_work_dir, session_setting
from shelfcast.sources import files

Store = Callable[[DataFrame], DataFrame]

# Identifies a document even when ids are null or duplicated; see ``with_doc_key``.
DOC_KEY = ["doc", "variant"]
LAST_ID = 2**63 - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_doc_key(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``DOC_KEY`` and all input columns, nested in ``row`` to avoid name collisions.

    ``doc`` is the id, with nulls replaced so that they sort last. ``variant`` distinguishes texts that share an id.
    Duplicate rows have the same key.
    """
    return documents.select(
        "doc_id",
        "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.xxhash64("text").alias("variant"),
        F.struct("*").alias("row"),
    )


def materialize_result(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a persistent table in shared storage, so that it survives executor loss."""
    return _write_and_read(frame, new_work_dir(frame.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in shared storage. The tables are deleted on exit."""
    with files.scratch_folder(spark, label) as scratch_dir:
        yield lambda frame: _write_and_read(
            frame, files.join(scratch_dir, uuid.uuid4().hex)
        )


def prefiltered_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join wide rows to a materialized table that matches few of them, prefiltering to reduce the shuffle."""
    return df.filter(sieve(lookup_df, keys)).join(lookup_df, list(keys))


def prefiltered_anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join wide rows to a materialized table. ``df`` is scanned twice, but only candidate matches are shuffled."""
    might_match = sieve(lookup_df, keys)
    return df.filter(~might_match).unionByName(
        df.filter(might_match).join(lookup_df, list(keys), "left_anti")
    )


def collect_in_batches(
    df: DataFrame, keys: Sequence[str], item: Column, size: int
) -> DataFrame:
    """Collect each key's items into ``batch`` arrays of at most ``size`` elements, with one row per batch."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("item"))
    numbered = df.select(*keys, item.alias("item")).withColumn(
        "batch_no", F.ceil(row_number / size)
    )
    return (
        numbered.groupBy(*keys, "batch_no")
        .agg(F.collect_list("item").alias("batch"))
        .drop("batch_no")
    )


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    # Shuffle files are never read again once the table is written, so free their disk space immediately.
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
