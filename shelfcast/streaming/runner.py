"""Helpers for reading file streams and writing their micro-batches to tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.runtime import cached, is_local
from shelfcast.schemas import Schema, to_ddl
from shelfcast.sources import files
from shelfcast.sources.readers import missing_column_message, with_sentinel_defaults

# By default, Spark silently skips files that arrive with a timestamp more than a week old.
_MAX_FILE_AGE = "36500d"
# State is unbounded without a watermark, so default to on-disk RocksDB with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. The default processes all available input in one micro-batch and then stops."""

    files_per_batch: int | None = None
    # If set, keep running and poll for new files at this interval, e.g. "1 minute".
    interval: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    pace: TriggerConfig,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a directory (optionally partitioned) or a single file as a stream with an explicit schema.

    A Parquet file with a missing column fails its micro-batch, which is retried once the file is fixed.
    """
    reader = spark.readStream.format(file_format).options(
        maxFileAge=_MAX_FILE_AGE, **options
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    if file_format != "parquet":
        return reader.schema(to_ddl(schema)).load(path).select(*schema)
    error = missing_column_message(schema)
    df = (
        reader.schema(with_sentinel_defaults(schema))
        .load(path)
        .filter(F.assert_true(error.isNull(), error).isNull())
    )
    return df.select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in schema.items())
    )


def run_stream(
    df: DataFrame,
    write_batch: Callable[[int, DataFrame], None],
    job_dir: str,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each non-empty micro-batch until the stream stops.

    After a restart, the last batch may be replayed with the same batch ID and rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() forces Spark to commit every partition's state, even if the batch was already written.
            if batch_df.count():
                write_batch(batch_id, batch_df)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", files.join(job_dir, "checkpoint"))
        .trigger(**trigger)
    )
    with _use_state_defaults(df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset settings while a stream starts and copies the session config."""
    settings = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, so Spark's default would open 200 state stores on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK:
        unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
