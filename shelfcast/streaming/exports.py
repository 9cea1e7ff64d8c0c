"""Streaming ingestion of CSV exports from a landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import sum_where
from shelfcast.operators import exports
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import cached, materialize, run_concurrently
from shelfcast.schemas import EXPORT_FILES, Schema
from shelfcast.sources import deliveries, files
from shelfcast.sources.batch_tables import AppendTable, KeyedTable, hash_bucket
from shelfcast.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_file_stream,
    run_stream,
)

LEDGER: Schema = {
    "file_name": "string",
    "delivered_ts": "timestamp_ntz",
    "file_id": "bigint",
    "loaded_rows": "bigint",
    "broken_rows": "bigint",
    "net_qty": "bigint",
}
VALIDATION_LOG: Schema = {"batch_no": "bigint", "file_id": "bigint", "status": "string"}


class ExportTables:
    """The tables written by ``stream_exports``.

    ``ledger`` records the current delivery for each file name, ``verdicts`` logs the status of every validated
    delivery, and ``waiting`` buffers the raw text of deliveries that are still missing a part.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.ledger = KeyedTable(
            spark, files.join(job_dir, "ledger"), LEDGER, ["file_name"]
        )
        self.verdicts = AppendTable(
            spark,
            files.join(job_dir, "verdicts"),
            VALIDATION_LOG,
            zone=hash_bucket("file_id"),
        )
        self.waiting = KeyedTable(
            spark,
            files.join(job_dir, "waiting"),
            deliveries.NUMBERED_ROWS,
            ["path", "row"],
        )
        self.typed = AppendTable(
            spark, files.join(job_dir, "lines"), exports.TYPED_LINES
        )
        self.broken = AppendTable(
            spark, files.join(job_dir, "broken_lines"), exports.REJECTED_LINES
        )
        self.refused = AppendTable(
            spark,
            files.join(job_dir, "refused_files"),
            {"path": "string", **EXPORT_FILES, **exports.FILE_VALIDATION_RESULTS},
        )

    def current_lines(self) -> DataFrame:
        """Return the current typed lines. A resent file's rows supersede the old ones once the ledger is updated."""
        return lookup_join(
            self.typed.read(), self.ledger.read().select("file_id"), ["file_id"]
        )

    def without_copies(self, batch_id: int, results: DataFrame) -> DataFrame:
        """Drop duplicate deliveries that an earlier batch accepted, or rejected for the same reason."""
        previous = self.verdicts.read_near(results).filter(F.col("batch_no") < batch_id)
        is_duplicate = (results.file_id == previous.file_id) & previous.status.isin(
            exports.ACCEPTED, results.status
        )
        return results.join(previous, is_duplicate, "left_anti")

    def load(
        self, batch_id: int, file_results: DataFrame, validated_lines: DataFrame
    ) -> None:
        """Write a batch of validated deliveries, updating the ledger last so it never references unwritten rows."""
        run_concurrently(
            validated_lines.sparkSession,
            lambda: self.typed.append_next(
                batch_id, exports.select_valid_lines(validated_lines)
            ),
            lambda: self.broken.append_next(
                batch_id, exports.broken_lines(validated_lines)
            ),
            lambda: self.refused.append_next(
                batch_id, exports.refused_files(file_results)
            ),
            lambda: self.verdicts.append_next(
                batch_id,
                file_results.withColumn("batch_no", F.lit(batch_id).cast("bigint")),
            ),
        )
        self.ledger.merge(
            batch_id,
            _build_ledger_entries(file_results, validated_lines),
            **_latest_delivery_aggs()
        )


def stream_exports(
    spark: SparkSession,
    drop_dir: str,
    job_dir: str,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER
) -> DataFrame:
    """Watch a directory for CSV exports, load each valid file, and return the ledger of current deliveries.

    Rejected files and malformed lines are quarantined with a reason. See ``sources.deliveries`` for the
    file format and ``ExportTables`` for access to all output tables.
    """
    tables = ExportTables(spark, job_dir)

    def write_batch(batch_id: int, text_df: DataFrame) -> None:
        numbered_rows = deliveries.add_file_row_numbers(text_df).unionByName(
            tables.waiting.read()
        )
        parts = materialize(deliveries.parse_delivery_parts(numbered_rows))
        file_results = exports.verify_files(
            deliveries.get_delivered_files(parts),
            deliveries.get_delivered_lines(numbered_rows, parts),
        )
        file_results = materialize(
            tables.without_copies(batch_id, materialize(file_results))
        )
        lines = deliveries.get_delivered_lines(
            numbered_rows, materialize(parts.join(file_results, "file_id", "left_semi"))
        )
        with cached(exports.validate_lines(file_results, lines)) as validated_lines:
            tables.load(batch_id, file_results, validated_lines)
        # Update the buffer last so that a retried batch can still read the parts of the deliveries it completed.
        pending_parts = tables.without_copies(
            batch_id,
            parts.filter("NOT is_complete").withColumn("status", F.lit("partial")),
        )
        tables.waiting.replace(
            batch_id, lookup_join(numbered_rows, pending_parts.select("path"), ["path"])
        )

    feed = read_file_stream(
        spark, drop_dir, deliveries.TEXT, pace, "text", recursiveFileLookup="true"
    )
    # Without coalescing, Spark's 4 MB file open cost would create one task per 32 small exports in each stage.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    run_stream(
        deliveries.with_file_metadata(feed).coalesce(num_partitions),
        write_batch,
        job_dir,
        pace,
    )
    return tables.ledger.read().drop("delivered_ts")


def _build_ledger_entries(
    file_results: DataFrame, validated_lines: DataFrame
) -> DataFrame:
    is_valid = F.col("reason").isNull()
    file_stats = validated_lines.groupBy("file_id").agg(
        F.count_if(is_valid).alias("loaded_rows"),
        F.count_if(~is_valid).alias("broken_rows"),
        sum_where(is_valid, F.col("quantity")).alias("net_qty"),
    )
    accepted = (
        exports.accepted_files(file_results)
        .join(file_stats, "file_id", "left")
        .fillna(0)
    )
    return accepted.groupBy("file_name").agg(
        *(expr.alias(name) for name, expr in _latest_delivery_aggs().items())
    )


def _latest_delivery_aggs() -> dict[str, Column]:
    """Return aggregates that select the latest delivery's ledger columns, breaking ties by highest ``file_id``."""
    columns = [name for name in LEDGER if name != "file_name"]
    latest = F.max_by(F.struct(*columns), F.struct("delivered_ts", "file_id"))
    return {name: latest[name] for name in columns}
