"""Build the daily panel: one row per product and calendar day, with missing days zero-filled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import sale_date_column
from shelfcast.functions.history import product_window
from shelfcast.operators.grouping import aggregate_in_parts
from shelfcast.operators.joins import MAX_BROADCAST_ROWS, salted_join
from shelfcast.operators.ranking import rank_top_n
from shelfcast.operators.spans import Span, get_date_span
from shelfcast.runtime import materialize
from shelfcast.schemas import PANEL_KEY

# Default number of top-selling products in a panel.
TOP_PRODUCTS = 50


def daily_demand(lines: DataFrame) -> DataFrame:
    """Sum ``quantity`` by product and sale date. Undated lines are grouped under a null date."""
    return lines.groupBy("stock_code", sale_date_column().alias("sale_date")).agg(
        F.sum("quantity").alias("quantity")
    )


def daily_demand_partitioned(lines: DataFrame) -> DataFrame:
    """Compute ``daily_demand`` in tasks of bounded size. ``lines`` is read twice and should be materialized.

    Each product's rows are co-located, which keeps the stored output small and reduces shuffling for product totals.
    """
    sales = lines.select(
        "stock_code", sale_date_column().alias("invoice_ts"), "quantity"
    )
    return aggregate_in_parts(sales, ["stock_code"], daily_demand)


def sum_quantity_by_product(sales: DataFrame) -> DataFrame:
    """Compute ``total_qty`` per product from invoice lines or daily aggregates."""
    return sales.groupBy("stock_code").agg(F.sum("quantity").alias("total_qty"))


def rank_products(totals: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top products by ``total_qty`` with their rank in ``rnk``, breaking ties by ascending stock code."""
    return rank_top_n(totals, [F.desc("total_qty"), "stock_code"], top_n)


def get_top_products(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top-selling products with ``rnk`` and ``total_qty``."""
    return rank_products(sum_quantity_by_product(sales), top_n)


def filter_top_products(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Filter ``sales`` to the top-selling products. The input is read twice."""
    top_codes = get_top_products(sales, top_n).select("stock_code")
    if top_n > MAX_BROADCAST_ROWS:
        return salted_join(sales, top_codes, ["stock_code"]).select(*sales.columns)
    return sales.join(F.broadcast(top_codes), "stock_code", "left_semi").select(
        *sales.columns
    )


def fill_calendar(daily_sales: DataFrame, span: Span) -> DataFrame:
    """Return one row per product and date in ``span``, zero-filling dates without sales.

    Dates must be within the span or null; a null-dated row only ensures that its product is included. Each row
    is exploded into the dates up to the product's next sale, so the zero rows are never joined or shuffled.
    """
    window = product_window()
    sale_date = F.col("sale_date")
    date_ranges = daily_sales.withColumns(
        {
            "start": F.when(
                F.row_number().over(window) == 1, F.lit(span.first)
            ).otherwise(sale_date),
            "stop": F.coalesce(
                F.date_sub(F.lead(sale_date).over(window), 1), F.lit(span.last)
            ),
        }
    )
    return (
        date_ranges.filter(F.col("start") <= F.col("stop"))
        .withColumn("filled_day", F.explode(F.sequence("start", "stop")))
        .select(
            "stock_code",
            F.col("filled_day").alias("sale_date"),
            F.when(F.col("filled_day") == sale_date, F.col("quantity").cast("double"))
            .otherwise(0.0)
            .alias("quantity"),
        )
    )


def daily_panel(lines: DataFrame, top_n: int | None = TOP_PRODUCTS) -> DataFrame:
    """Build the panel for the ``top_n`` best sellers (all products if None) over the date range of their sales.

    Undated lines only affect product selection.
    """
    return build_panel_from_daily_demand(materialize(daily_demand(lines)), top_n)


def build_panel_from_daily_demand(
    daily_sales: DataFrame, top_n: int | None = TOP_PRODUCTS
) -> DataFrame:
    """Build the ``daily_panel`` from materialized ``daily_demand`` output."""
    selected_sales = (
        daily_sales
        if top_n is None
        else materialize(filter_top_products(daily_sales, top_n))
    )
    return fill_calendar(selected_sales, get_date_span(selected_sales))


def diff_panels(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_panel`` into ``new_panel``."""
    old_qty = F.col("old_quantity")
    new_qty = F.col("new_quantity")
    joined = old_panel.withColumnRenamed("quantity", "old_quantity").join(
        new_panel.withColumnRenamed("quantity", "new_quantity"), list(PANEL_KEY), "full"
    )
    change_type = (
        F.when(old_qty.isNull(), "insert")
        .when(new_qty.isNull(), "delete")
        .otherwise("update")
    )
    return joined.filter(~old_qty.eqNullSafe(new_qty)).select(
        *PANEL_KEY, change_type.alias("change_type"), old_qty, new_qty
    )


def apply_changes(panel: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``diff_panels`` to a panel."""
    upserts = changes.filter(F.col("change_type") != "delete")
    unchanged = panel.join(changes, list(PANEL_KEY), "left_anti")
    return unchanged.unionByName(
        upserts.select(*PANEL_KEY, F.col("new_quantity").alias("quantity"))
    )
