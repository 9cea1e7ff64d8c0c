"""Jobs that ingest raw invoice lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import IntegrityError
from shelfcast.operators import audit, cleaning, exports
from shelfcast.operators.summaries import combine_summaries
from shelfcast.runtime import cached, materialize
from shelfcast.schemas import EXPORT_FILES, EXPORT_LINES
from shelfcast.sources import sinks
from shelfcast.sources.files import join
from shelfcast.sources.readers import (
    read_invoice_lines,
    read_panel,
    read_parquet,
    read_stored_lines,
)


def load_transactions(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    *,
    expected_rows: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Validate raw invoice lines, tag their source period and write them as a typed table.

    A missing column or an unexpected row count fails the job before anything is written.
    """
    sinks.validate_output_path(spark, output_path, lines_path)
    lines = read_invoice_lines(
        spark, lines_path, expected_rows=expected_rows, file_format=file_format
    )
    return sinks.write_table(
        cleaning.tag_source_period(cleaning.nullify_nan_prices(lines)), output_path
    )


def import_tables(
    spark: SparkSession,
    lines_path: str,
    panel_path: str,
    output_dir: str,
    *,
    expected_rows: int | None = None,
) -> DataFrame:
    """Import invoice lines and a panel written by single-node tools, and return daily control totals.

    Accepts nanosecond timestamps and floating-point IDs, and converts NaN to null. Both inputs are validated before
    ``invoice_lines`` and ``demand_panel`` are overwritten in ``output_dir``. Totals are computed from those outputs.
    """
    panel = read_panel(spark, panel_path).withColumn(
        "quantity", F.nanvl("quantity", F.lit(None))
    )
    lines = cleaning.nullify_nan_prices(
        read_invoice_lines(spark, lines_path, expected_rows=expected_rows)
    )
    tables = {"invoice_lines.parquet": lines, "demand_panel.parquet": panel}
    return audit.control_totals(
        *sinks.write_reports(
            spark, output_dir, tables, (lines_path, panel_path)
        ).values()
    )


def verify_mirror(
    spark: SparkSession,
    source_path: str,
    mirror_path: str,
    report_dir: str,
    *,
    report_only: bool = False,
) -> DataFrame:
    """Reconcile a mirror against its source, and fail on any mismatch unless ``report_only`` is set.

    Writes the ``drift`` table and a JSON ``verdict`` with both row counts. Returns ``drift``.
    """
    source = read_stored_lines(spark, source_path)
    mirror = read_stored_lines(spark, mirror_path)
    sinks.validate_output_path(
        spark, join(report_dir, "drift"), source_path, mirror_path
    )
    reports = {
        "drift": audit.find_line_count_mismatches(*audit.suspect_lines(source, mirror))
    }
    drift = sinks.write_reports(spark, report_dir, reports, (source_path, mirror_path))[
        "drift"
    ]
    tables = {"source_rows": source, "mirror_rows": mirror, "drifted_lines": drift}
    counts = combine_summaries(
        *(table.agg(F.count("*").alias(name)) for name, table in tables.items())
    )
    summary = counts.withColumn("is_identical", F.col("drifted_lines") == 0)
    summary = sinks.write_table(summary, join(report_dir, "verdict"), "json").first()
    if not (summary.is_identical or report_only):
        raise IntegrityError(
            f"{mirror_path} differs from {source_path} in {summary.drifted_lines} lines."
        )
    return drift


def verify_exports(
    spark: SparkSession, files_path: str, lines_path: str, *, strict: bool = False
) -> DataFrame:
    """Validate the columns and row count of each export file. If ``strict`` is set, raise on any failure."""
    file_results = exports.verify_files(
        *_read_exports(spark, files_path, lines_path)
    ).select(*exports.FILE_VALIDATION_RESULTS)
    if strict:
        file_results = materialize(file_results)
        exports.require_all_accepted(file_results)
    return file_results


def quarantine_exports(
    spark: SparkSession, files_path: str, lines_path: str, output_path: str
) -> DataFrame:
    """Quarantine invalid export lines with their rejection reasons so that senders can correct them."""
    sinks.validate_output_path(spark, output_path, files_path, lines_path)
    files, lines = _read_exports(spark, files_path, lines_path)
    validated_lines = exports.validate_lines(
        materialize(exports.verify_files(files, lines)), lines
    )
    return sinks.write_table(exports.broken_lines(validated_lines), output_path)


def ingest_exports(
    spark: SparkSession, files_path: str, lines_path: str, output_dir: str
) -> DataFrame:
    """Load CSV exports as typed invoice lines, and quarantine invalid files and lines.

    Writes ``lines``, ``refused_files`` and ``broken_lines``, and returns ``lines``. Each table is fully
    overwritten, so reruns do not create duplicates.
    """
    files, lines = _read_exports(spark, files_path, lines_path)
    file_results = materialize(exports.verify_files(files, lines))
    with cached(exports.validate_lines(file_results, lines)) as validated_lines:
        tables = {
            "lines": exports.select_valid_lines(validated_lines),
            "broken_lines": exports.broken_lines(validated_lines),
            "refused_files": exports.refused_files(file_results),
        }
        return sinks.write_reports(
            spark, output_dir, tables, inputs=(files_path, lines_path)
        )["lines"]


def _read_exports(
    spark: SparkSession, files_path: str, lines_path: str
) -> tuple[DataFrame, DataFrame]:
    return read_parquet(spark, files_path, EXPORT_FILES), read_parquet(
        spark, lines_path, EXPORT_LINES
    )
