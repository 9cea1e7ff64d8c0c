"""Reports on a daily panel.

Most reports take the output of ``compute_product_stats`` or ``compute_daily_stats``. Both partially aggregate
the panel before shuffling, and a job that builds several reports only needs to compute each once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start, weekday_name
from shelfcast.functions.history import product_window
from shelfcast.functions.numeric import (
    round_for_comparison,
    percent,
    round_half_up,
    sum_where,
)
from shelfcast.operators.panel import sum_quantity_by_product, rank_products
from shelfcast.operators.ranking import add_running_totals
from shelfcast.operators.summaries import combine_summaries

REPORT_ROWS = 10
SMOOTHING_DAYS = 7
# A product gets the first class whose limit exceeds the cumulative share of higher-ranked products, otherwise C.
ABC_LIMITS = {"A": 0.80, "B": 0.95}
_DAYS_PER_MASK = 64


def compute_product_stats(panel: DataFrame) -> DataFrame:
    """Compute the total, mean and standard deviation of quantity and the percentage of zero-sales days per product."""
    return panel.groupBy("stock_code").agg(
        F.sum("quantity").alias("total_qty"),
        F.avg("quantity").alias("mean_qty"),
        F.stddev_samp("quantity").alias("sd_qty"),
        percent(F.count_if(F.col("quantity") == 0), F.count("*")).alias(
            "pct_zero_days"
        ),
    )


def compute_daily_stats(panel: DataFrame) -> DataFrame:
    """Compute the total quantity, row count and zero-sales row count per day."""
    return panel.groupBy("sale_date").agg(
        F.sum("quantity").alias("total_qty"),
        F.count("*").alias("panel_rows"),
        F.count_if(F.col("quantity") == 0).alias("zero_rows"),
    )


def panel_shape(panel: DataFrame) -> DataFrame:
    """Return the panel's size and date range, and whether every product has exactly one row per day.

    Each product's dates are encoded as 64-day bitmasks to detect duplicate and missing dates without
    shuffling the panel itself.
    """
    epoch_day = F.unix_date("sale_date")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, _DAYS_PER_MASK)
    )
    masks = panel.groupBy(
        "stock_code", F.floor(epoch_day / _DAYS_PER_MASK).alias("block")
    ).agg(
        F.count("*").alias("rows"),
        F.bit_or(day_bit).alias("days"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )
    # Group the masks by block to count distinct dates, and by stock code to count distinct products.
    group_stats = masks.groupingSets(
        [["block"], ["stock_code"]], "block", "stock_code"
    ).agg(
        (F.grouping("block") == 0).alias("is_block"),
        F.sum("rows").alias("rows"),
        F.sum(F.bit_count("days")).alias("own_days"),
        F.bit_count(F.bit_or("days")).alias("shared_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    is_block = F.col("is_block")
    shape = group_stats.agg(
        sum_where(is_block, F.col("rows")).alias("panel_rows"),
        F.count("stock_code").alias("products"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        sum_where(is_block, F.col("shared_days")).alias("calendar_days"),
        sum_where(F.col("stock_code").isNotNull(), F.col("own_days")).alias(
            "product_days"
        ),
    )
    expected_rows = F.col("products") * F.coalesce(
        F.datediff("last_day", "first_day") + 1, F.lit(0)
    )
    is_complete = (F.col("panel_rows") == expected_rows) & (
        F.col("product_days") == expected_rows
    )
    return shape.withColumn("is_complete", is_complete).drop("product_days")


def weekday_demand(daily_stats: DataFrame) -> DataFrame:
    """Return mean demand, total demand and the percentage of zero-sales days per weekday, Monday first."""
    return (
        daily_stats.groupBy(F.weekday("sale_date").alias("dayofweek"))
        .agg(
            round_half_up(_mean_per_row(), 2).alias("avg_qty"),
            round_half_up(F.sum("total_qty")).alias("total_qty"),
            round_half_up(percent(F.sum("zero_rows"), F.sum("panel_rows")), 1).alias(
                "pct_zero_days"
            ),
        )
        .select(weekday_name(F.col("dayofweek")).alias("weekday"), "*")
        .coalesce(1)
        .sortWithinPartitions("dayofweek")
    )


def monthly_trend(daily_stats: DataFrame) -> DataFrame:
    """Return each month's total quantity and mean quantity per product-day, in chronological order."""
    monthly_stats = daily_stats.groupBy(
        month_start("sale_date").alias("month_start")
    ).agg(
        round_half_up(F.sum("total_qty")).alias("total_qty"),
        round_half_up(_mean_per_row(), 2).alias("avg_daily_qty"),
    )
    return monthly_stats.coalesce(1).sortWithinPartitions("month_start")


def zero_day_rates(product_stats: DataFrame) -> DataFrame:
    """Return the median, minimum and maximum percentage of zero-sales days across products."""
    # The median buffers one counter per distinct rate, so its memory use is bounded by the number of days.
    agg_funcs = {"median": F.median, "min": F.min, "max": F.max}
    return product_stats.agg(
        *(
            round_half_up(func("pct_zero_days"), 1).alias(f"{name}_pct_zero_days")
            for name, func in agg_funcs.items()
        )
    )


def demand_leaders(product_stats: DataFrame, top_n: int = REPORT_ROWS) -> DataFrame:
    """Return the top-selling products with their total and mean daily quantities."""
    rounded_stats = product_stats.select(
        "stock_code",
        round_half_up("total_qty").alias("total_qty"),
        round_half_up("mean_qty", 2).alias("avg_daily_qty"),
    )
    return rank_products(rounded_stats, top_n).drop("rnk")


def pareto_concentration(
    product_stats: DataFrame, top_n: int = REPORT_ROWS
) -> DataFrame:
    """Return the top-selling products with their cumulative percentage of total demand."""
    top_products = combine_summaries(
        rank_products(product_stats, top_n),
        product_stats.agg(F.sum("total_qty").alias("all_qty")),
    )
    cumulative_qty = F.sum("total_qty").over(
        Window.orderBy("rnk")
    )  # Unpartitioned, but limited to ``top_n`` rows.
    return top_products.select(
        "rnk",
        "stock_code",
        round_half_up("total_qty").alias("total_qty"),
        round_half_up(percent(cumulative_qty, "all_qty"), 1).alias("cum_pct_of_demand"),
    )


def abc_classes(product_stats: DataFrame) -> DataFrame:
    """Rank all products and assign ABC classes by cumulative share of demand."""
    ranked = add_running_totals(
        product_stats.select("stock_code", "total_qty"),
        [F.desc("total_qty"), "stock_code"],
        {"rnk": F.lit(1), "running": F.col("total_qty")},
    )
    prior_share = F.try_divide(F.col("running") - F.col("total_qty"), "running_total")
    abc_class = F.coalesce(
        *(F.when(prior_share < limit, name) for name, limit in ABC_LIMITS.items()),
        F.lit("C"),
    )
    return ranked.select(
        "stock_code",
        "total_qty",
        "rnk",
        F.try_divide("running", "running_total").alias("cum_share"),
        abc_class.alias("abc_class"),
    )


def demand_volatility(product_stats: DataFrame, top_n: int = REPORT_ROWS) -> DataFrame:
    """Return the products with the highest coefficient of variation."""
    return (
        _with_coef_var(product_stats)
        .select(
            "stock_code",
            *(
                round_half_up(name, 2).alias(name)
                for name in ("mean_qty", "sd_qty", "coef_var")
            ),
        )
        .orderBy(F.desc_nulls_last("coef_var"), "stock_code")
        .limit(top_n)
    )


def get_top_product_series(panel: DataFrame, product_stats: DataFrame) -> DataFrame:
    """Return the panel rows for the top-selling product. The stock code filter is pushed down to the scan."""
    return panel.filter(F.col("stock_code") == _top_product_code(product_stats))


def add_rolling_mean(panel: DataFrame) -> DataFrame:
    """Add ``qty_roll7``, the 7-day trailing mean. It includes the current day, so as a feature it leaks the target."""
    rolling_window = product_window().rowsBetween(1 - SMOOTHING_DAYS, 0)
    return panel.withColumn(
        "qty_roll7", F.round(F.avg("quantity").over(rolling_window), 2)
    )


def rolling_mean_demand(panel: DataFrame) -> DataFrame:
    """Add the rolling mean and an ``is_leader`` flag marking the top-selling product's rows."""
    return add_rolling_mean(panel).withColumn(
        "is_leader",
        F.col("stock_code") == _top_product_code(sum_quantity_by_product(panel)),
    )


def preview_top_product_series(
    top_product_series: DataFrame, num_days: int = 30
) -> DataFrame:
    """Return the first ``num_days`` days of ``get_top_product_series`` output with the rolling mean added."""
    return add_rolling_mean(top_product_series).orderBy("sale_date").limit(num_days)


def compute_summary_metrics(
    product_stats: DataFrame, daily_stats: DataFrame, top_product_series: DataFrame
) -> DataFrame:
    """Return a single row with the key metric from each report, unrounded."""
    panel_summary = daily_stats.agg(
        F.coalesce(F.sum("panel_rows"), F.lit(0)).alias("panel_rows"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )
    product_summary = product_stats.agg(
        F.count("*").alias("products"),
        F.median("pct_zero_days").alias("median_pct_zero_days"),
        F.sum("total_qty").alias("all_qty"),
    )
    top_products_summary = rank_products(product_stats, REPORT_ROWS).agg(
        F.min_by("stock_code", "rnk").alias("leader_code"),
        F.sum("total_qty").alias("top_qty"),
    )
    weekdays_by_demand = (
        daily_stats.groupBy(F.weekday("sale_date").alias("dayofweek"))
        .agg(_mean_per_row().alias("weekday_mean"))
        .orderBy("weekday_mean", "dayofweek")
    )
    months_by_demand = (
        daily_stats.groupBy(month_start("sale_date").alias("peak_month"))
        .agg(F.sum("total_qty").alias("month_qty"))
        .orderBy(F.desc("month_qty"), "peak_month")
    )
    products_by_volatility = _with_coef_var(product_stats).orderBy(
        round_for_comparison("coef_var").desc(), "stock_code"
    )
    last_week = top_product_series.orderBy(F.desc("sale_date")).limit(SMOOTHING_DAYS)
    return combine_summaries(
        panel_summary,
        product_summary,
        top_products_summary,
        weekdays_by_demand.limit(1),
        months_by_demand.limit(1),
        products_by_volatility.dropna(subset="coef_var")
        .limit(1)
        .select(F.col("stock_code").alias("most_volatile_code")),
        last_week.agg(F.avg("quantity").alias("leader_last_roll7")),
    ).select(
        "panel_rows",
        "products",
        "first_day",
        "last_day",
        weekday_name(F.col("dayofweek")).alias("quietest_weekday"),
        "median_pct_zero_days",
        "leader_code",
        percent(F.col("top_qty"), "all_qty").alias("top10_pct"),
        "peak_month",
        "leader_last_roll7",
        "most_volatile_code",
    )


def _mean_per_row() -> Column:
    return F.sum("total_qty") / F.sum("panel_rows")


def _with_coef_var(product_stats: DataFrame) -> DataFrame:
    return product_stats.filter(F.col("mean_qty") > 0).withColumn(
        "coef_var", F.try_divide("sd_qty", "mean_qty")
    )


def _top_product_code(totals: DataFrame) -> Column:
    return rank_products(totals, 1).select("stock_code").scalar()
