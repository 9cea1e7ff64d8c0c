"""Revenue and volume by country, product and period."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start, sale_date_column
from shelfcast.functions.numeric import percent, sum_where, round_to_cents
from shelfcast.functions.rules import (
    SOURCE_PERIOD_BOUNDARY,
    in_first_period,
    line_revenue,
)
from shelfcast.operators.cleaning import drop_undated_lines
from shelfcast.operators.grouping import aggregate_in_parts
from shelfcast.operators.ranking import add_rank_columns

# The grains of the monthly rollup and their grouping columns.
GRAINS = {
    "country_product": ("country", "stock_code"),
    "country": ("country",),
    "product": ("stock_code",),
    "total": (),
}


def country_revenue(demand: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the top countries by revenue, rounded to whole units, with their order counts.

    The distinct count makes Spark shuffle by country and invoice first, which mitigates skew from the domestic market.
    """
    return (
        demand.groupBy("country")
        .agg(
            F.round(round_to_cents(F.sum(line_revenue()))).alias("revenue"),
            F.count_distinct("invoice").alias("orders"),
        )
        .orderBy(F.desc("revenue"), "country")
        .limit(top_n)
    )


def monthly_rollup(demand: DataFrame) -> DataFrame:
    """Aggregate monthly quantity, revenue and order count by country and product, by each separately, and overall.

    Lines are exploded across the grains only after each order's lines are co-located, in tasks of bounded size.
    Each order then has one row per group, so a plain count gives the number of distinct orders.
    """
    grain = F.col("grain")
    group_keys = ("month_start", "grain", "country", "stock_code")
    sum_aggs = F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")

    def nullify_outside_grain(column: str) -> Column:
        grain_ids = [
            grain_id
            for grain_id, columns in enumerate(GRAINS.values())
            if column in columns
        ]
        return F.when(grain.isin(grain_ids), F.col(column))

    def sum_by_order(lines: DataFrame) -> DataFrame:
        return (
            lines.withColumn("grain", F.explode(F.lit(list(range(len(GRAINS))))))
            .withColumns(
                {
                    column: nullify_outside_grain(column)
                    for column in ("country", "stock_code")
                }
            )
            .groupBy(*group_keys, "invoice")
            .agg(*sum_aggs)
        )

    sales = drop_undated_lines(demand).withColumns(
        {"month_start": month_start(sale_date_column()), "revenue": line_revenue()}
    )
    sales = sales.select(
        "month_start", "country", "stock_code", "invoice", "quantity", "revenue"
    )
    return (
        aggregate_in_parts(
            sales, ["month_start", "invoice"], sum_by_order, groups_per_row=len(GRAINS)
        )
        .groupBy(*group_keys)
        .agg(*sum_aggs, F.count("invoice").alias("orders"))
        .withColumns(
            {"grain": F.lit(list(GRAINS))[grain], "revenue": round_to_cents("revenue")}
        )
    )


def compare_periods(
    lines: DataFrame, boundary: date = SOURCE_PERIOD_BOUNDARY
) -> DataFrame:
    """Return each product's quantity and rank in both source periods, and its period-over-period growth."""
    is_first_period = in_first_period(boundary)
    quantity = F.col("quantity")
    first_qty = F.col("first_qty")
    second_qty = F.col("second_qty")
    totals = (
        lines.groupBy("stock_code")
        .agg(
            sum_where(is_first_period, quantity).alias("first_qty"),
            sum_where(~is_first_period, quantity).alias("second_qty"),
        )
        .withColumn("growth_pct", percent(second_qty - first_qty, first_qty))
    )
    sort_exprs = {
        "first_rank": F.when(first_qty > 0, -first_qty),
        "second_rank": F.when(second_qty > 0, -second_qty),
    }
    return add_rank_columns(totals, "stock_code", sort_exprs)
