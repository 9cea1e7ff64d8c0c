"""Ingestion and validation of raw invoice lines and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning
from shelfcast.plans import ingest
from shelfcast.queries.inputs import resolve_expected_rows, load_raw_lines
from shelfcast.runtime import new_work_dir
from shelfcast.sources.readers import (
    check_integrity,
    read_raw,
    read_stored_lines,
    table_path,
)


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eight typed invoice line columns, failing if any is missing, and replace NaN prices with null."""
    return cleaning.nullify_nan_prices(
        read_stored_lines(spark, table_path(data_dir, "invoice_lines"))
    )


def integrity_check(
    spark: SparkSession, data_dir: str, expected_rows: int | None = None
) -> DataFrame:
    """Say whether the raw table has the required columns and the expected row count; null if none is given."""
    return check_integrity(
        read_raw(spark, table_path(data_dir, "invoice_lines")), expected_rows
    )


def tag_source_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw line with its fiscal year."""
    return cleaning.tag_source_period(
        cleaning.nullify_nan_prices(load_raw_lines(spark, data_dir))
    )


def load_transactions(
    spark: SparkSession, data_dir: str, expected_rows: int | None = None
) -> DataFrame:
    """Validate the raw lines, tag their source period and write them to a typed table."""
    source = table_path(data_dir, "invoice_lines")
    target = new_work_dir(spark, "typed_lines")
    row_count = resolve_expected_rows(spark, data_dir, expected_rows)
    return ingest.load_transactions(spark, source, target, expected_rows=row_count)


def verify_export_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each export file's columns and row count. If ``strict``, fail when any file is rejected."""
    return ingest.verify_exports(spark, *_export_paths(data_dir), strict=strict)


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines of accepted exports as typed rows, and quarantine the rest."""
    return ingest.ingest_exports(
        spark, *_export_paths(data_dir), new_work_dir(spark, "exports")
    )


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export lines that cannot be loaded, each with its first rejection reason."""
    return ingest.quarantine_exports(
        spark, *_export_paths(data_dir), new_work_dir(spark, "broken_lines")
    )


def _export_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "export_files"), table_path(data_dir, "export_lines")
