"""Idempotent sinks. Each fully overwrites its previous output, so rerunning a job never duplicates rows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import run_concurrently
from shelfcast.sources import files

_WRITE_OPTIONS = {
    # Jobs rely on the success marker to resume, so enable it even if the cluster config disables it.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # Write undefined values as explicit nulls in JSON.
    "ignoreNullFields": "false",
}


def save(frame: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a Parquet, ORC or JSON table, refusing to overwrite anything but previous Spark output."""
    validate_output_path(frame.sparkSession, path)
    frame.write.mode("overwrite").options(**_WRITE_OPTIONS).save(path, file_format)


def write_table(frame: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite a table and read it back with the same schema."""
    save(frame, path, file_format)
    return frame.sparkSession.read.load(path, file_format, frame.schema)


def write_reports(
    spark: SparkSession,
    folder: str,
    reports: Mapping[str, DataFrame],
    inputs: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write reports concurrently to subdirectories named after them, refusing to overwrite any of ``inputs``."""
    for name in reports:
        validate_output_path(spark, files.join(folder, name), *inputs)
    writes = (
        partial(write_table, frame, files.join(folder, name))
        for name, frame in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, *writes), strict=True))


def validate_output_path(spark: SparkSession, path: str, *inputs: str) -> None:
    """Raise if writing to ``path`` would overwrite an input or non-Spark files. Jobs call this before starting."""
    for input_path in inputs:
        if files.contains_path(spark, path, input_path):
            raise FileExistsError(
                f"Writing to {path} would overwrite the input {input_path}."
            )
    if not files.is_safe_to_overwrite(spark, path):
        raise FileExistsError(
            f"{path} holds something other than a Spark table and is left alone."
        )
