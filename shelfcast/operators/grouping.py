"""Run high-cardinality aggregations, such as deduplication, in tasks of bounded size."""

from collections.abc import Callable, Sequence
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime import choose_num_partitions

# A hash table of this many invoice lines takes under 200 MB.
ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 20_000
_COUNTED_BUCKETS = 4_096


def aggregate_in_parts(
    df: DataFrame,
    partition_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    groups_per_row: int = 1,
) -> DataFrame:
    """Apply an aggregation whose grouping keys include ``partition_cols``. ``df`` is counted eagerly first.

    By default, Spark builds a hash table of each whole input split before the shuffle, which saves little when
    few rows share a group. This function repartitions first, choosing the partition count from the row count.
    Only skewed hash buckets that are too large for one task still use map-side aggregation. If the aggregation
    assigns each row to several groups, set ``groups_per_row`` to reduce the task size by that factor.
    """
    max_task_rows = ROWS_PER_TASK // groups_per_row
    bucket = F.pmod(F.xxhash64(*partition_cols), F.lit(_COUNTED_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = median_low(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_COUNTED_BUCKETS)
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > median_size + max_task_rows
    ]
    num_partitions = choose_num_partitions(
        df.sparkSession, sum(bucket_sizes.values()), _MIN_ROWS_PER_TASK, max_task_rows
    )
    if not skewed_buckets:
        return aggregate(df.repartition(num_partitions, *partition_cols))
    non_skewed_df = df.filter(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *partition_cols
    )
    return aggregate(non_skewed_df).unionByName(
        aggregate(df.filter(bucket.isin(skewed_buckets)))
    )
