"""Exact ranks, running totals, n-tiles and medians for tables too large to sort in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.runtime import materialize

SortOrder = Sequence[Column | str]


def rank_top_n(df: DataFrame, order_by: SortOrder, top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows, ranked in ``rnk``. Each task applies the limit before the global ranking."""
    top_rows = df.orderBy(*order_by).limit(top_n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rnk"), "*"
    )


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its grand total as ``<name>_total``.

    ``order_by`` must have no ties. Rows are range-partitioned; each task computes local running totals and adds
    the totals of preceding partitions. ``within`` resets the totals per group, for a small, fixed number of groups.
    """
    partition_keys = [*within, "_range"]
    # Range boundaries are sampled. Materialize the rows to keep the boundaries stable, even across task retries.
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*within)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy(partition_keys).agg(
        *(
            F.sum(F.sum(value)).over(offset_window).alias(f"_before_{name}")
            for name, value in measures.items()
        ),
        *(
            F.sum(F.sum(value)).over(group_window).alias(f"{name}_total")
            for name, value in measures.items()
        ),
    )

    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (
            F.coalesce(f"_before_{name}", F.lit(0)) + F.sum(value).over(running_window)
        ).alias(name)
        for name, value in measures.items()
    )
    # Safe to broadcast: the offsets have one row per shuffle partition and group, regardless of table size.
    with_offsets = partitioned.join(F.broadcast(offsets), partition_keys)
    return with_offsets.select(
        *df.columns, *running_totals, *(f"{name}_total" for name in measures)
    )


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number as ``position`` and the row count as ``position_total``."""
    return add_running_totals(df, order_by, {"position": F.lit(1)}, within)


def add_rank_columns(
    df: DataFrame,
    key: str,
    sort_exprs: Mapping[str, Column],
    rank_transform: Callable[
        [Column, Column], Column
    ] = lambda position, rows: position,
) -> DataFrame:
    """Add an ascending rank column for each sort expression, breaking ties by ascending ``key``.

    Null sort values are not ranked. ``rank_transform`` maps a rank and the number of ranked rows to the
    output value. All rankings share the same shuffles.
    """
    measures = F.array(
        *(
            F.struct(F.lit(name).alias("_measure"), value.alias("_value"))
            for name, value in sort_exprs.items()
        )
    )
    unpivoted = df.select("*", F.inline(measures)).filter(F.col("_value").isNotNull())
    ranked = add_row_numbers(unpivoted, ["_value", key], within=["_measure"])
    rank_value = rank_transform(F.col("position"), F.col("position_total"))
    return ranked.groupBy(key).agg(
        *(F.first(column).alias(column) for column in df.columns if column != key),
        *(
            F.max(F.when(F.col("_measure") == name, rank_value)).alias(name)
            for name in sort_exprs
        ),
    )


def tile(position: Column, rows: Column, tiles: int) -> Column:
    """Map a row number to one of ``tiles`` near-equal buckets, larger buckets first, matching ``ntile``."""
    base_size = F.floor(rows / tiles)
    num_large_tiles = rows % tiles
    large_tile_rows = num_large_tiles * (base_size + 1)
    return (
        F.when(position <= large_tile_rows, F.ceil(position / (base_size + 1)))
        .otherwise(
            num_large_tiles
            + F.ceil(F.try_divide(position - large_tile_rows, base_size))
        )
        .cast("int")
    )


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the exact ``median`` of a column's non-null values, avoiding a single-partition sort."""
    value_counts = df.dropna(subset=column).groupBy(column).count()
    cumulative_counts = add_running_totals(
        value_counts, [column], {"through": F.col("count")}
    )
    return cumulative_counts.filter(_is_quantile_row(0.5)).agg(
        F.avg(column).alias("median")
    )


def grouped_quantile(
    df: DataFrame, keys: Sequence[str], column: str, probability: float
) -> DataFrame:
    """Compute the exact ``quantile`` per group. The window runs over value counts rather than raw rows."""
    group_window = Window.partitionBy(*keys)
    value_counts = df.groupBy(*keys, column).count()
    cumulative_counts = value_counts.withColumns(
        {
            "through": F.sum("count").over(group_window.orderBy(column)),
            "through_total": F.sum("count").over(group_window),
        }
    )
    return (
        cumulative_counts.filter(_is_quantile_row(probability))
        .groupBy(*keys)
        .agg(F.avg(column).alias("quantile"))
    )


def _is_quantile_row(probability: float) -> Column:
    """Match the value whose cumulative count first reaches the quantile, or both values if it falls between two."""
    cumulative_count = F.col("through")
    target_count = F.col("through_total") * probability
    return (cumulative_count >= target_count) & (
        cumulative_count - F.col("count") <= target_count
    )
