"""Sensitivity of the panel and its baseline error to the cleaning rules.

Each alternative policy reverses one cleaning decision. All policies share a single shuffle of the invoice lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import sale_date_column
from shelfcast.functions.history import SEASON
from shelfcast.functions.numeric import mean_where
from shelfcast.functions.rules import (
    STANDARD_RULES,
    CleaningRules,
    has_positive_price,
    has_positive_quantity,
)
from shelfcast.operators.cleaning import count_occurrences_by_product
from shelfcast.operators.holdout import HOLDOUT_DAYS
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.panel import TOP_PRODUCTS
from shelfcast.operators.ranking import add_running_totals
from shelfcast.runtime import materialize, materialize_compressed

STANDARD = "standard"
CLIP_PERCENTILE = 99
_SERIES_KEY = ["policy", "stock_code"]


def compare_policies(
    lines: DataFrame,
    products: int = TOP_PRODUCTS,
    test_days: int = HOLDOUT_DAYS,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Compare cleaning policies by retained line count, top-product panel and baseline forecast accuracy."""
    flagged_lines = materialize_compressed(
        _flag_lines_by_policy(lines, rules), "judged_lines"
    )
    quantity_cap = _compute_quantity_cap(flagged_lines)
    rank = F.row_number().over(
        Window.partitionBy("policy").orderBy(F.desc("quantity"), "stock_code")
    )
    totals = materialize(
        _aggregate_by_policy(flagged_lines, _SERIES_KEY, quantity_cap, rules)
    )
    top_products = materialize(
        totals.select(*_SERIES_KEY, rank.alias("rnk")).filter(F.col("rnk") <= products)
    )
    # Daily aggregates are only needed for products selected by at least one policy.
    candidate_lines = lookup_join(
        flagged_lines, top_products.select("stock_code").distinct(), ["stock_code"]
    )
    daily_sales = materialize(
        _aggregate_by_policy(
            candidate_lines, [*_SERIES_KEY, "sale_date"], quantity_cap, rules
        )
    )

    mase_scale = F.when(F.col("scale") > 0, F.col("scale"))
    in_standard = F.bool_or(F.col("policy") == STANDARD).over(
        Window.partitionBy("stock_code")
    )
    metrics = (
        _compute_series_errors(
            lookup_join(daily_sales, top_products, _SERIES_KEY), test_days
        )
        .withColumn("in_standard", in_standard)
        .groupBy("policy")
        .agg(
            F.count_if("in_standard").alias("shared_products"),
            F.sum("quantity").cast("double").alias("panel_qty"),
            F.count(mase_scale).alias("n_series"),
            mean_where(mase_scale.isNotNull(), F.col("mae")).alias("pooled_mae"),
            F.avg(F.col("mae") / mase_scale).alias("mean_mase"),
        )
    )
    policies = lines.sparkSession.range(1).select(
        F.explode(F.lit(list(_build_policy_filters(rules)))).alias("policy")
    )
    retained_counts = totals.groupBy("policy").agg(F.sum("lines").alias("kept_rows"))
    comparison = policies.join(retained_counts, "policy", "left").join(
        metrics, "policy", "left"
    )
    return comparison.fillna(
        0, ["kept_rows", "shared_products", "panel_qty", "n_series"]
    )


def _build_policy_filters(rules: CleaningRules) -> dict[str, Column]:
    """Return each policy's filter condition for product lines with a non-null quantity."""
    not_cancelled = ~rules.is_cancellation()
    standard_filter = not_cancelled & has_positive_quantity() & has_positive_price()
    return {
        STANDARD: standard_filter,
        "net_cancellations": standard_filter
        | (~not_cancelled & (F.col("quantity") < 0) & has_positive_price()),
        "keep_adjustments": not_cancelled & has_positive_price(),
        "keep_unpriced": not_cancelled & has_positive_quantity(),
        "keep_duplicates": standard_filter,
        "drop_guests": standard_filter & F.col("customer_id").isNotNull(),
        "clip_outliers": standard_filter,
    }


def _flag_lines_by_policy(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Deduplicate product lines, drop unused columns and add a boolean inclusion flag for each policy."""
    distinct_lines = count_occurrences_by_product(
        lines.filter(rules.is_product() & F.col("quantity").isNotNull())
    )
    flags = (
        condition.alias(name)
        for name, condition in _build_policy_filters(rules).items()
    )
    return distinct_lines.select(
        "stock_code",
        sale_date_column().alias("sale_date"),
        "quantity",
        "copies",
        *flags
    )


def _compute_quantity_cap(flagged_lines: DataFrame) -> int | None:
    quantity_counts = flagged_lines.filter(F.col(STANDARD)).groupBy("quantity").count()
    cumulative_counts = add_running_totals(
        quantity_counts, ["quantity"], {"through": F.col("count")}
    )
    reaches_percentile = (
        F.col("through") * 100 >= F.col("through_total") * CLIP_PERCENTILE
    )
    return (
        cumulative_counts.filter(reaches_percentile).agg(F.min("quantity")).first()[0]
    )


def _aggregate_by_policy(
    flagged_lines: DataFrame,
    group_keys: list[str],
    quantity_cap: int | None,
    rules: CleaningRules,
) -> DataFrame:
    policy = F.col("policy")
    quantity = F.col("quantity")
    matching_policies = F.array(
        *(F.when(F.col(name), name) for name in _build_policy_filters(rules))
    )
    weight = F.when(policy == "keep_duplicates", F.col("copies")).otherwise(1)
    adjusted_qty = F.when(
        policy == "clip_outliers", F.least(quantity, F.lit(quantity_cap))
    ).otherwise(quantity)
    return (
        flagged_lines.withColumn("policy", F.explode(matching_policies))
        .filter(policy.isNotNull())
        .withColumns({"lines": weight, "quantity": adjusted_qty * weight})
        .groupBy(group_keys)
        .agg(F.sum("lines").alias("lines"), F.sum(quantity).alias("quantity"))
    )


def _compute_series_errors(daily_sales: DataFrame, test_days: int) -> DataFrame:
    """Zero-fill each series over its policy's date range and compute its total, holdout ``mae`` and MASE ``scale``."""
    sale_date = F.col("sale_date")
    policy_window = Window.partitionBy("policy")
    date_ranges = daily_sales.groupBy(_SERIES_KEY).agg(
        F.min(F.min(sale_date)).over(policy_window).alias("first_day"),
        F.max(F.max(sale_date)).over(policy_window).alias("last_day"),
    )
    date_spine = date_ranges.withColumn(
        "sale_date", F.explode_outer(F.sequence("first_day", "last_day"))
    )
    abs_error = F.abs(
        F.col("quantity")
        - F.lag("quantity", SEASON).over(
            Window.partitionBy(_SERIES_KEY).orderBy(sale_date)
        )
    )
    is_holdout = F.datediff("last_day", sale_date) < test_days
    return (
        date_spine.join(daily_sales, [*_SERIES_KEY, "sale_date"], "left")
        .fillna(0, "quantity")
        .withColumn("error", abs_error)
        .groupBy(_SERIES_KEY)
        .agg(
            F.sum("quantity").alias("quantity"),
            mean_where(is_holdout, F.col("error")).alias("mae"),
            mean_where(~is_holdout, F.col("error")).alias("scale"),
        )
    )
