"""Reporting jobs. Each writes its tables to subdirectories of a report directory and returns its main result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.rules import STANDARD_RULES, CleaningRules
from shelfcast.operators import cleaning, customers, demand, quality, sketches
from shelfcast.operators import panel_analysis as analysis
from shelfcast.operators.panel import TOP_PRODUCTS
from shelfcast.operators.summaries import combine_summaries
from shelfcast.runtime import materialize, materialize_compressed, run_concurrently
from shelfcast.schemas import DEMAND_PANEL
from shelfcast.sources import files, sinks
from shelfcast.sources.readers import read_invoice_lines, read_panel, read_stored_lines

# Maps each summary share to the quality profile count used as its numerator.
_SUMMARY_SHARES = {
    "missing_customer_share": "missing_customer",
    "cancellation_share": "cancelled",
    "negative_qty_share": "negative_qty",
    "non_product_share": "non_product",
    "duplicate_share": "duplicate_rows",
    "demand_share": "demand_rows",
}


def profile_lines(
    spark: SparkSession,
    lines_path: str,
    report_dir: str,
    *,
    products: int = TOP_PRODUCTS,
    expected_rows: int | None = None,
    file_format: str = "parquet",
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Profile raw lines for data quality, demand intermittency and weekly seasonality.

    Writes ``raw_quality_profile``, ``top_non_product_codes``, ``intermittency`` and ``weekday_profile``,
    and returns one row of summary metrics. All outputs share a single shuffle of the lines.
    """
    lines = read_invoice_lines(
        spark, lines_path, expected_rows=expected_rows, file_format=file_format
    )
    quality_counts = materialize_compressed(
        quality.quality_tally(lines, rules), "quality_tally"
    )
    quality_metrics, demand_metrics = run_concurrently(
        spark,
        lambda: _write_quality_reports(quality_counts, report_dir, rules),
        lambda: _write_demand_reports(quality_counts, report_dir, products),
    )
    return combine_summaries(quality_metrics, demand_metrics)


def analyse_panel(spark: SparkSession, panel_path: str, report_dir: str) -> DataFrame:
    """Write the eight standard reports for a stored panel and return one row of summary metrics."""
    panel = read_panel(spark, panel_path)
    product_stats, daily_stats = run_concurrently(
        spark,
        lambda: materialize(analysis.compute_product_stats(panel)),
        lambda: materialize(analysis.compute_daily_stats(panel)),
    )
    top_product_series = materialize(
        analysis.get_top_product_series(panel, product_stats)
    )
    reports = {
        "panel_shape": analysis.panel_shape(panel),
        "weekday_demand": analysis.weekday_demand(daily_stats),
        "zero_day_rates": analysis.zero_day_rates(product_stats),
        "demand_leaders": analysis.demand_leaders(product_stats),
        "pareto_concentration": analysis.pareto_concentration(product_stats),
        "monthly_trend": analysis.monthly_trend(daily_stats),
        "leader_rolling_mean": analysis.preview_top_product_series(top_product_series),
        "demand_volatility": analysis.demand_volatility(product_stats),
    }
    sinks.write_reports(spark, report_dir, reports)
    return analysis.compute_summary_metrics(
        product_stats, daily_stats, top_product_series
    )


def score_customers(
    spark: SparkSession,
    lines_path: str,
    report_dir: str,
    *,
    as_of: date = customers.AS_OF,
    top: int = 20,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Score every known customer by recency, frequency and monetary (RFM) quintiles.

    Writes ``customer_scores`` and ``top_customers`` (ranked by spend). Returns ``customer_scores``.
    """
    purchases = cleaning.demand_lines(read_stored_lines(spark, lines_path), rules)
    scores = customers.quintile_scores(customers.customer_measures(purchases, as_of))
    stored_scores = sinks.write_table(scores, files.join(report_dir, "customer_scores"))
    sinks.save(
        customers.top_customers(stored_scores, top),
        files.join(report_dir, "top_customers"),
    )
    return stored_scores


def estimate_reach(
    spark: SparkSession,
    lines_path: str,
    sketch_path: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Write monthly HLL sketches of each product's customers and orders, and estimate its reach from them.

    The stored sketches can be merged later to estimate reach for any range of months without rescanning the lines.
    """
    sinks.validate_output_path(spark, sketch_path, lines_path)
    purchases = cleaning.demand_lines(read_stored_lines(spark, lines_path), rules)
    return sketches.estimate_product_reach(
        sinks.write_table(sketches.build_monthly_reach_sketches(purchases), sketch_path)
    )


def _write_quality_reports(
    quality_counts: DataFrame, report_dir: str, rules: CleaningRules
) -> DataFrame:
    reports = {
        "raw_quality_profile": quality.quality_profile_from_tally(
            quality_counts, rules
        ),
        "top_non_product_codes": quality.top_non_product_codes_from_tally(
            quality_counts, rules=rules
        ),
    }
    profile = sinks.write_reports(quality_counts.sparkSession, report_dir, reports)[
        "raw_quality_profile"
    ]
    return profile.filter(F.col("period") == quality.ALL_PERIODS).agg(
        F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw_rows"),
        *(
            (F.sum(count_col) / F.sum("raw_rows")).alias(share_col)
            for share_col, count_col in _SUMMARY_SHARES.items()
        ),
    )


def _write_demand_reports(
    quality_counts: DataFrame, report_dir: str, products: int
) -> DataFrame:
    daily_df = quality_counts.filter(F.col("demand_rows") > 0).select(*DEMAND_PANEL)
    daily_totals = demand.daily_totals(daily_df)
    reports = {
        "intermittency": demand.intermittency(daily_df, products),
        "weekday_profile": demand.weekday_profile(daily_totals),
    }
    stored_reports = sinks.write_reports(
        quality_counts.sparkSession, report_dir, reports
    )
    daily_intermittency = stored_reports["intermittency"].filter(
        F.col("grain") == "daily"
    )
    return combine_summaries(
        daily_intermittency.agg(
            F.max("median_zero_share").alias("median_zero_day_share")
        ),
        demand.total_autocorrelation(daily_totals),
        demand.weekday_strength(stored_reports["weekday_profile"]),
    )
