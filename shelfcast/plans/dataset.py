"""Jobs that build and write daily demand panels from raw invoice lines."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import IntegrityError
from shelfcast.functions.calendar import month_start, sale_date_column
from shelfcast.functions.rules import STANDARD_RULES, CleaningRules
from shelfcast.operators import audit, cleaning
from shelfcast.operators.panel import (
    TOP_PRODUCTS,
    daily_demand,
    fill_calendar,
    build_panel_from_daily_demand,
)
from shelfcast.operators.panel_analysis import panel_shape
from shelfcast.operators.spans import EMPTY_SPAN, Span, get_date_span
from shelfcast.runtime import materialize, choose_num_partitions, run_concurrently
from shelfcast.schemas import DEMAND_PANEL, to_ddl
from shelfcast.sources import files, sinks
from shelfcast.sources.readers import (
    read_invoice_lines,
    read_parquet,
    read_stored_lines,
)

_MONTH = "month"
_ROWS_PER_WRITE_TASK = (100_000, 50_000_000)


def build_panel(
    spark: SparkSession,
    lines_path: str,
    panel_path: str,
    *,
    products: int = TOP_PRODUCTS,
    report_path: str | None = None,
    expected_rows: int | None = None,
    file_format: str = "parquet",
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Validate and clean raw lines, then write a cleaning report and the daily panel for the top products.

    The report is written as JSON to ``report_path``, by default next to the panel. It is written first so that a
    committed panel always has a report. Both outputs share a single shuffle of the lines.
    """
    report_path = report_path or f"{panel_path.rstrip('/')}_cleaning_report"
    for path in (panel_path, report_path):
        sinks.validate_output_path(spark, path, lines_path)
    lines = read_invoice_lines(
        spark, lines_path, expected_rows=expected_rows, file_format=file_format
    )
    counts = materialize(
        audit.aggregate_cleaning_counts(
            lines, ["stock_code", sale_date_column().alias("sale_date")], rules
        )
    )
    _, panel = run_concurrently(
        spark,
        lambda: sinks.write_table(audit.cleaning_report(counts), report_path, "json"),
        lambda: build_panel_from_daily_demand(
            counts.filter(F.col("clean_rows") > 0).select(*DEMAND_PANEL), products
        ),
    )
    return sinks.write_table(panel, panel_path)


def backfill_panel(
    spark: SparkSession,
    lines_path: str,
    panel_path: str,
    *,
    redo_months: Sequence[date] = (),
    months_per_write: int = 13,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Backfill the daily panel for all products, partitioned by month, skipping committed partitions.

    Any date in ``redo_months`` forces its month to be rewritten. An interruption loses at most one write of
    ``months_per_write`` months. Finally, the job validates that the output has one row per product and day.
    """
    demand = cleaning.demand_lines(read_stored_lines(spark, lines_path), rules)
    # Duplicates do not affect the product set or date span, so only pending months are deduplicated.
    catalogue = materialize(
        demand.groupBy("stock_code").agg(
            F.min(sale_date_column()).alias("first_day"),
            F.max(sale_date_column()).alias("last_day"),
        )
    )
    span = get_date_span(catalogue, "first_day", "last_day")
    if span == EMPTY_SPAN:
        return spark.createDataFrame([], to_ddl(DEMAND_PANEL))

    committed_dirs = set(files.list_committed_subdirs(spark, panel_path)) - {
        _month_partition_dir(day) for day in redo_months
    }
    if pending := [
        month
        for month in span.months()
        if _month_partition_dir(month.first) not in committed_dirs
    ]:
        for month in pending:
            sinks.validate_output_path(
                spark,
                files.join(panel_path, _month_partition_dir(month.first)),
                lines_path,
            )
        pending_lines = demand.filter(
            _sold_between(pending[0].first, pending[-1].last)
            & _in_months(sale_date_column(), pending)
        )
        daily_df = materialize(daily_demand(cleaning.deduplicate_lines(pending_lines)))
        for start in range(0, len(pending), months_per_write):
            _overwrite_month_partitions(
                daily_df,
                catalogue,
                pending[start : start + months_per_write],
                panel_path,
            )

    stored_panel = read_parquet(spark, panel_path, DEMAND_PANEL)
    shape = panel_shape(stored_panel).first()
    if not shape.is_complete or shape.panel_rows != catalogue.count() * span.days:
        raise IntegrityError(
            f"{panel_path} lacks one row per product and day; redo months from older input."
        )
    return stored_panel


def _overwrite_month_partitions(
    daily_df: DataFrame, catalogue: DataFrame, months: Sequence[Span], panel_path: str
) -> None:
    """Overwrite only the given month partitions, then write a success marker to each."""
    spark = daily_df.sparkSession
    write_span = Span(months[0].first, months[-1].last)
    sales = daily_df.filter(write_span.covers()).unionByName(
        catalogue.select("stock_code"), allowMissingColumns=True
    )
    # Size partitions for the gap-filled output; Spark would otherwise size them for the much smaller sales input.
    num_partitions = choose_num_partitions(
        spark, catalogue.count() * write_span.days, *_ROWS_PER_WRITE_TASK
    )
    (
        fill_calendar(sales.repartition(num_partitions, "stock_code"), write_span)
        .filter(_in_months(F.col("sale_date"), months))
        .withColumn(_MONTH, month_start("sale_date"))
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(panel_path, mode="overwrite", partitionBy=_MONTH)
    )
    for month in months:
        files.write_success_marker(
            spark, files.join(panel_path, _month_partition_dir(month.first))
        )


def _sold_between(start_date: date, end_date: date) -> Column:
    """Build an inclusive date filter on raw ``invoice_ts``; wrapping it in a function would block Parquet pushdown."""
    start_ts, end_ts = (
        F.lit(day).cast("timestamp_ntz")
        for day in (start_date, end_date + timedelta(1))
    )
    return (F.col("invoice_ts") >= start_ts) & (F.col("invoice_ts") < end_ts)


def _in_months(date_col: Column, months: Sequence[Span]) -> Column:
    return month_start(date_col).isin([month.first.replace(day=1) for month in months])


def _month_partition_dir(day: date) -> str:
    return f"{_MONTH}={day.replace(day=1)}"
