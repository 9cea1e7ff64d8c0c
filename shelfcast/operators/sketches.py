"""Approximate aggregations over demand lines, using sketches built per partition and merged losslessly."""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start, sale_date_column
from shelfcast.operators.cleaning import drop_undated_lines
from shelfcast.operators.spans import get_date_span, fill_missing_days
from shelfcast.operators.summaries import combine_summaries
from shelfcast.runtime import materialize

# HyperLogLog (HLL) sketches use 2**13 registers, giving a standard error of 1.2% in at most 8 KB.
SKETCH_PRECISION = 13
QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def build_monthly_reach_sketches(demand: DataFrame) -> DataFrame:
    """Build line counts and HLL sketches of customers and orders per product and month (null if undated)."""
    return demand.groupBy(
        "stock_code", month_start(sale_date_column()).alias("month_start")
    ).agg(
        F.count("*").alias("line_count"),
        _distinct_sketch("customer_id").alias("customers"),
        _distinct_sketch("invoice").alias("orders"),
    )


def estimate_product_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per product by merging the given monthly sketches."""
    return sketches.groupBy("stock_code").agg(*_merged("customers", "orders"))


def estimate_rolling_activity(demand: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the line count and approximate distinct customers and products for each day's trailing window.

    Lines are scanned once to build daily sketches; only the sketches are exploded across windows.
    """
    daily_sketches = materialize(
        drop_undated_lines(demand)
        .groupBy(sale_date_column().alias("sale_date"))
        .agg(
            F.count("*").alias("line_count"),
            _distinct_sketch("customer_id").alias("customers"),
            _distinct_sketch("stock_code").alias("products"),
        )
    )
    last_window_end = F.least(
        F.date_add("sale_date", window_days - 1),
        F.lit(get_date_span(daily_sketches).last),
    )
    windows = daily_sketches.withColumn(
        "sale_date", F.explode(F.sequence("sale_date", last_window_end))
    )
    return fill_missing_days(
        windows.groupBy("sale_date").agg(*_merged("customers", "products"))
    )


def estimate_quantity_quantiles(demand: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantity quantiles per product, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx("quantity", list(QUANTILES.values()), accuracy)
    return demand.groupBy("stock_code").agg(
        F.count("*").alias("line_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("quantity").alias("max_qty"),
    )


def find_heavy_hitters(
    demand: DataFrame, min_share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Find products with at least ``min_share`` of the total quantity, without a full per-product aggregation.

    Each task keeps a weighted Misra-Gries summary of ``1 / tolerance`` counters (Agarwal et al., "Mergeable
    Summaries", 2012). Estimates never overcount, and undercount by less than ``tolerance`` of the total quantity,
    so there are no false negatives and any false positive is within ``tolerance`` of ``min_share``.
    """
    capacity = ceil(1 / tolerance)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's counters, then the total quantity subtracted from them under a null stock code."""
        counters, total_decrement = [], 0
        for batch in batches:
            sums = (
                pa.Table.from_batches([*counters, batch])
                .group_by("stock_code")
                .aggregate([("quantity", "sum")])
            )
            codes = sums["stock_code"]
            weights = sums["quantity_sum"]
            if len(weights) > capacity:
                decrements = pc.min_element_wise(
                    weights, weights.sort("descending")[capacity]
                )
                total_decrement += pc.sum(decrements).as_py()
                weights = pc.subtract(weights, decrements)
            counters = (
                pa.table([codes, weights], batch.schema)
                .filter(pc.field("quantity") > 0)
                .to_batches()
            )
        yield from counters
        if total_decrement:
            yield pa.record_batch([[None], [total_decrement]], batch.schema)

    sales = demand.select("stock_code", "quantity")
    summaries = sales.mapInArrow(
        summarize_partition, "stock_code string, quantity bigint"
    )
    estimates = materialize(
        summaries.groupBy("stock_code").agg(F.sum("quantity").alias("approx_qty"))
    )
    with_total = combine_summaries(
        estimates, estimates.agg(F.sum("approx_qty").alias("all_qty"))
    )
    is_heavy_hitter = F.col("approx_qty") >= (min_share - tolerance) * F.col("all_qty")
    return with_total.filter(F.col("stock_code").isNotNull() & is_heavy_hitter)


def _distinct_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them like nulls.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
    )


def _merged(*sketch_cols: str) -> list[Column]:
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in sketch_cols
    )
    return [F.sum("line_count").alias("line_count"), *estimates]
