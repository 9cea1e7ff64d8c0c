"""Customer totals bootstrapped from history and updated incrementally from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import round_to_cents
from shelfcast.functions.rules import STANDARD_RULES, CleaningRules, line_revenue
from shelfcast.operators.cleaning import demand_lines, deduplicate_lines
from shelfcast.operators.joins import unseen
from shelfcast.runtime import cached
from shelfcast.schemas import INVOICE_ARRIVALS, Schema
from shelfcast.sources import files
from shelfcast.sources.batch_tables import (
    INITIAL_LOAD,
    AppendTable,
    KeyedTable,
    hash_bucket,
)
from shelfcast.sources.line_store import LineStore
from shelfcast.sources.readers import read_stored_lines
from shelfcast.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_file_stream,
    run_stream,
)

CUSTOMER_ORDERS: Schema = {"customer_id": "bigint", "invoice": "string"}
CUSTOMER_TOTALS: Schema = {
    "customer_id": "bigint",
    "last_purchase_ts": "timestamp_ntz",
    "frequency": "bigint",
    "revenue": "double",
}


def stream_customer_totals(
    spark: SparkSession,
    history_path: str,
    feed_path: str,
    job_dir: str,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Maintain each known customer's last purchase, order count and spend in the ``customers`` table.

    Processed lines and orders are tracked in tables rather than streaming state: the history is far larger than
    the feed, and a customer's orders are never collected in one place. Each micro-batch reads only the months of
    its lines and the hash buckets of its orders and customers. Revenue is stored unrounded.
    """
    line_store = LineStore(spark, files.join(job_dir, "lines"))
    order_bucket = hash_bucket(*CUSTOMER_ORDERS)
    customer_bucket = hash_bucket("customer_id")
    orders = AppendTable(
        spark, files.join(job_dir, "orders"), CUSTOMER_ORDERS, zone=order_bucket
    )
    customers = KeyedTable(
        spark,
        files.join(job_dir, "customers"),
        CUSTOMER_TOTALS,
        ["customer_id"],
        zone=customer_bucket,
    )

    def filter_purchases(df: DataFrame) -> DataFrame:
        return demand_lines(df, rules).filter(F.col("customer_id").isNotNull())

    def update_tables(batch_id: int, new_lines_df: DataFrame) -> None:
        line_store.append_next(batch_id, new_lines_df)
        with cached(_spend_by_order(line_store.read([batch_id]))) as spend_df:
            order_keys_df = spend_df.select(*CUSTOMER_ORDERS).dropna()
            orders.append_next(
                batch_id,
                unseen(
                    order_keys_df,
                    orders.read_near(order_keys_df),
                    list(CUSTOMER_ORDERS),
                ),
            )
            # All orders in the initial load are new, so there is no need to read them back.
            delta_df = (
                spend_df
                if batch_id == INITIAL_LOAD
                else _mask_existing_invoices(spend_df, orders.read([batch_id]))
            )
            customers.merge(
                batch_id,
                _aggregate_customer_totals(delta_df),
                last_purchase_ts=F.max("last_purchase_ts"),
                frequency=F.sum("frequency"),
                revenue=F.sum("revenue"),
            )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        with cached(deduplicate_lines(batch_df)) as deduped_df:
            update_tables(batch_id, line_store.unseen(deduped_df))

    if customers.last_batch() is None:
        update_tables(
            INITIAL_LOAD,
            deduplicate_lines(filter_purchases(read_stored_lines(spark, history_path))),
        )
    run_stream(
        filter_purchases(read_file_stream(spark, feed_path, INVOICE_ARRIVALS, pace)),
        process_batch,
        job_dir,
        pace,
    )
    return (
        customers.read()
        .withColumn("monetary", round_to_cents("revenue"))
        .drop("revenue")
    )


def _spend_by_order(new_lines_df: DataFrame) -> DataFrame:
    """Aggregate last purchase time and revenue per order. A customer's lines with a null invoice share one row."""
    return new_lines_df.groupBy(*CUSTOMER_ORDERS).agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.sum(line_revenue()).alias("revenue"),
    )


def _mask_existing_invoices(spend_df: DataFrame, new_orders_df: DataFrame) -> DataFrame:
    """Keep all spend but populate ``invoice`` only for new orders, so orders spanning batches are counted once."""
    return spend_df.drop("invoice").unionByName(new_orders_df, allowMissingColumns=True)


def _aggregate_customer_totals(delta_df: DataFrame) -> DataFrame:
    return delta_df.groupBy("customer_id").agg(
        F.max("last_purchase_ts").alias("last_purchase_ts"),
        F.count("invoice").alias("frequency"),
        F.sum("revenue").alias("revenue"),
    )
