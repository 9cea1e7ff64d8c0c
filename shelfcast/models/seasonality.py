"""A daily seasonal index adjusted for product launches and discontinuations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.spans import fill_missing_days
from shelfcast.runtime import materialize

_LIFETIME_COLUMNS = ("first_day", "last_day")


def launch_adjusted_index(panel: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit demand as product level times day factor, over the days between each product's first and last sale.

    Levels and factors are updated alternately (iterative proportional fitting). On a complete panel, products
    with the same lifetime share the same factors and can be aggregated into one cohort. The panel is therefore
    scanned only for totals, and the iterations run on a table bounded by the date range, not the product count.
    Each update uses only a cohort's first and last day; running sums over dates cover the days in between.
    """
    sales = panel.filter(F.col("quantity") > 0)
    lifetimes = sales.groupBy("stock_code").agg(
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        F.sum("quantity").alias("qty"),
    )
    cohorts = materialize(
        lifetimes.groupBy(*_LIFETIME_COLUMNS).agg(
            F.sum("qty").alias("qty"), F.count("*").alias("products")
        )
    )
    day_totals = materialize(
        sales.groupBy("sale_date").agg(F.sum("quantity").alias("total_qty"))
    )

    # Zero-demand days have a factor of 0 from the first update on, so they are only filled in at the end.
    levels = cohorts.withColumn(
        "level", F.col("qty") / (F.datediff("last_day", "first_day") + 1)
    )
    for _ in range(iterations - 1):
        levels = _cohort_levels(cohorts, _day_factors(levels, day_totals))

    mean_factor = F.avg("factor").over(Window.partitionBy())
    return (
        _sum_over_active_cohorts(cohorts, "products", fill_missing_days(day_totals))
        .filter(F.col("live") > 0)
        .join(_day_factors(levels, day_totals), "sale_date", "left")
        .fillna(0.0)
        .withColumns(
            {
                "live_products": F.col("live"),
                "seasonal_index": F.col("factor") / mean_factor,
            }
        )
        .select("sale_date", "live_products", "total_qty", "seasonal_index")
    )


def _sum_over_active_cohorts(
    cohorts: DataFrame, value_col: str, day_totals: DataFrame
) -> DataFrame:
    """Sum ``value_col`` over each day's active cohorts into ``live``, using a running sum of start and end deltas."""
    deltas = cohorts.select(
        F.stack(
            F.lit(2),
            "first_day",
            value_col,
            F.date_add("last_day", 1),
            -F.col(value_col),
        )
    )
    return (
        deltas.toDF("sale_date", "change")
        .unionByName(day_totals, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(
            F.max("total_qty").alias("total_qty"),
            _running_sum(F.sum("change")).alias("live"),
        )
        .dropna(subset="total_qty")
    )


def _day_factors(levels: DataFrame, day_totals: DataFrame) -> DataFrame:
    daily_levels = _sum_over_active_cohorts(levels, "level", day_totals)
    return daily_levels.select(
        "sale_date", (F.col("total_qty") / F.col("live")).alias("factor")
    )


def _cohort_levels(cohorts: DataFrame, factors: DataFrame) -> DataFrame:
    """Divide each cohort's quantity by the sum of factors over its lifetime, taken as a difference of running sums."""
    running_sums = F.broadcast(
        factors.withColumn("through", _running_sum(F.col("factor")))
    )
    is_last_day = F.col("end") == 1
    cumsum = F.col("through")
    return (
        cohorts.select(
            "*", F.posexplode(F.array(*_LIFETIME_COLUMNS)).alias("end", "sale_date")
        )
        .join(running_sums, "sale_date")
        .groupBy(*_LIFETIME_COLUMNS)
        .agg(
            (
                F.first("qty")
                / F.sum(F.when(is_last_day, cumsum).otherwise(F.col("factor") - cumsum))
            ).alias("level")
        )
    )


def _running_sum(value: Column) -> Column:
    """Return the running sum by date. This module's unpartitioned windows and broadcast hold only one row per day."""
    return F.sum(value).over(Window.orderBy("sale_date"))
