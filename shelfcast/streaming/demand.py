"""Streaming demand aggregations over the invoice line feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import sale_date_column
from shelfcast.functions.numeric import sum_where
from shelfcast.functions.rules import STANDARD_RULES, CleaningRules
from shelfcast.operators import cleaning
from shelfcast.operators.panel import (
    TOP_PRODUCTS,
    sum_quantity_by_product,
    rank_products,
)
from shelfcast.schemas import INVOICE_ARRIVALS, PANEL_KEY, Schema
from shelfcast.sources import files
from shelfcast.sources.batch_tables import AppendTable, KeyedTable
from shelfcast.streaming.repeats import (
    deduplicate_stream,
    deduplicate_messages,
    line_hash,
)
from shelfcast.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_file_stream,
    run_stream,
)

_SALE_COLUMNS = ("arrival_id", "stock_code", "invoice_ts", "quantity")
LEADERBOARD: Schema = {"rnk": "int", "stock_code": "string", "total_qty": "bigint"}
_TIMELINESS_SUMS = ("on_time_lines", "on_time_qty", "late_lines", "late_qty")
TIMELINESS: Schema = {
    "sale_date": "date",
    **dict.fromkeys(_TIMELINESS_SUMS, "bigint"),
    "max_delay_days": "int",
}


def stream_daily_demand(
    spark: SparkSession,
    feed_path: str,
    job_dir: str,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Upsert cleaned demand per product and day into ``daily_demand``. Late lines update their original sale date."""
    lines = cleaning.drop_undated_lines(
        _read_demand_stream(spark, feed_path, pace, rules)
    )
    sales = lines.select(
        line_hash().alias("digest"),
        "stock_code",
        sale_date_column().alias("sale_date"),
        "quantity",
    )
    totals = (
        deduplicate_stream(sales, ["digest"])
        .groupBy(*PANEL_KEY)
        .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("line_count"))
    )
    table = KeyedTable(
        spark, files.join(job_dir, "daily_demand"), dict(totals.dtypes), PANEL_KEY
    )
    run_stream(totals, table.upsert, job_dir, pace, "update")
    return table.read()


def stream_rolling_demand(
    spark: SparkSession,
    feed_path: str,
    job_dir: str,
    *,
    window_days: int = 7,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Upsert sliding-window demand per product and window end date into ``rolling_demand``."""
    sales = cleaning.drop_undated_lines(
        _read_demand_stream(spark, feed_path, pace, rules)
    ).select(*_SALE_COLUMNS)
    window_ends = F.sequence(
        sale_date_column(), F.date_add(sale_date_column(), window_days - 1)
    )
    totals = (
        deduplicate_messages(sales)
        .select("stock_code", "quantity", F.explode(window_ends).alias("end_date"))
        .groupBy("stock_code", "end_date")
        .agg(
            F.sum("quantity").alias("quantity"),
            (F.sum("quantity") / window_days).alias("mean_qty"),
        )
    )
    table = KeyedTable(
        spark,
        files.join(job_dir, "rolling_demand"),
        dict(totals.dtypes),
        ["stock_code", "end_date"],
    )
    run_stream(totals, table.upsert, job_dir, pace, "update")
    return table.read()


def stream_top_products(
    spark: SparkSession,
    feed_path: str,
    job_dir: str,
    *,
    products: int = TOP_PRODUCTS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Maintain a ``leaderboard`` of the top products by total demand.

    The streaming state holds every product's total. Totals only increase, so each batch only needs to rank
    the current top products and the updated ones, without reading the rest of the catalogue.
    """
    leaderboard = KeyedTable(
        spark, files.join(job_dir, "leaderboard"), LEADERBOARD, ["stock_code"]
    )

    def write_batch(batch_id: int, updated_totals: DataFrame) -> None:
        candidates = updated_totals.unionByName(leaderboard.read().drop("rnk"))
        latest_totals = candidates.groupBy("stock_code").agg(
            F.max("total_qty").alias("total_qty")
        )
        leaderboard.replace(batch_id, rank_products(latest_totals, products))

    sales = deduplicate_messages(
        _read_demand_stream(spark, feed_path, pace, rules).select(*_SALE_COLUMNS)
    )
    run_stream(sum_quantity_by_product(sales), write_batch, job_dir, pace, "update")
    return leaderboard.read()


def stream_late_demand(
    spark: SparkSession,
    feed_path: str,
    job_dir: str,
    *,
    allowance_days: int = 2,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate on-time and late demand per sale date into ``timeliness`` and append late lines to ``late_lines``.

    Lateness is computed from each message's invoice and arrival timestamps, so replays are deterministic.
    """
    timeliness_table = KeyedTable(
        spark, files.join(job_dir, "timeliness"), TIMELINESS, ["sale_date"]
    )
    late_lines_table = AppendTable(
        spark,
        files.join(job_dir, "late_lines"),
        {**INVOICE_ARRIVALS, "delay_days": "int"},
    )
    is_late = F.col("delay_days") > allowance_days
    quantity = F.col("quantity")

    def write_batch(batch_id: int, lines: DataFrame) -> None:
        late_lines_table.append_next(batch_id, lines.filter(is_late))
        batch_totals = lines.groupBy(sale_date_column().alias("sale_date")).agg(
            F.count_if(~is_late).alias("on_time_lines"),
            sum_where(~is_late, quantity).alias("on_time_qty"),
            F.count_if(is_late).alias("late_lines"),
            sum_where(is_late, quantity).alias("late_qty"),
            F.max("delay_days").alias("max_delay_days"),
        )
        sum_aggs = {name: F.sum(name) for name in _TIMELINESS_SUMS}
        timeliness_table.merge(
            batch_id, batch_totals, **sum_aggs, max_delay_days=F.max("max_delay_days")
        )

    delay_days = F.datediff(F.col("arrived_ts").cast("date"), sale_date_column())
    messages = deduplicate_messages(
        cleaning.drop_undated_lines(_read_demand_stream(spark, feed_path, pace, rules))
    )
    run_stream(
        messages.withColumn("delay_days", delay_days), write_batch, job_dir, pace
    )
    return timeliness_table.read()


def _read_demand_stream(
    spark: SparkSession, feed_path: str, pace: TriggerConfig, rules: CleaningRules
) -> DataFrame:
    return cleaning.demand_lines(
        read_file_stream(spark, feed_path, INVOICE_ARRIVALS, pace), rules
    )
