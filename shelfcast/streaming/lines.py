"""Streaming cleaning and data quality monitoring for the invoice line feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.rules import STANDARD_RULES, CleaningRules
from shelfcast.operators import audit, cleaning
from shelfcast.schemas import INVOICE_ARRIVALS, INVOICE_LINES
from shelfcast.sources import files
from shelfcast.sources.batch_tables import AppendTable, KeyedTable
from shelfcast.streaming.repeats import (
    deduplicate_stream,
    deduplicate_messages,
    line_hash,
)
from shelfcast.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_file_stream,
    run_stream,
)


def stream_clean_lines(
    spark: SparkSession,
    feed_path: str,
    job_dir: str,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Deduplicate the feed, then append clean lines to ``clean_lines`` and rejected messages to ``rejected``."""
    feed = read_file_stream(spark, feed_path, INVOICE_ARRIVALS, pace)
    clean_table = AppendTable(spark, files.join(job_dir, "clean_lines"), INVOICE_LINES)
    rejected_table = AppendTable(
        spark,
        files.join(job_dir, "rejected"),
        dict(cleaning.rejected_lines(feed).dtypes),
    )

    def write_batch(batch_id: int, messages: DataFrame) -> None:
        clean_table.append_next(batch_id, cleaning.demand_lines(messages, rules))
        rejected_table.append_next(batch_id, cleaning.rejected_lines(messages, rules))

    # Deduplicate clean lines by content hash and rejected messages by arrival ID.
    dedup_key = F.when(rules.is_demand(), line_hash()).otherwise(
        F.col("arrival_id").cast("string").cast("binary")
    )
    run_stream(
        deduplicate_stream(feed.withColumn("identity", dedup_key), ["identity"]),
        write_batch,
        job_dir,
        pace,
    )
    return clean_table.read()


def stream_quality(
    spark: SparkSession,
    feed_path: str,
    job_dir: str,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Upsert cleaning funnel counts per arrival date into ``daily_quality``."""
    counts = (
        deduplicate_messages(
            read_file_stream(spark, feed_path, INVOICE_ARRIVALS, pace).drop(
                "description", "country"
            )
        )
        .groupBy(F.col("arrived_ts").cast("date").alias("arrival_date"))
        .agg(
            F.count("*").alias("messages"),
            *audit.funnel_counts(rules),
            F.count_if(F.col("invoice_ts").isNull()).alias("undated"),
        )
    )
    table = KeyedTable(
        spark,
        files.join(job_dir, "daily_quality"),
        dict(counts.dtypes),
        ["arrival_date"],
    )
    run_stream(counts, table.upsert, job_dir, pace, "update")
    return table.read()
