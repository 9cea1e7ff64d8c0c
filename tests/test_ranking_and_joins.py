import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import joins, ranking
from tests.support import assert_rows_equal, make_df

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


def make_key_value_df(spark, pairs):
    return make_df(
        spark, [{"key": key, "value": value} for key, value in pairs], KEY_VALUE_SCHEMA
    )


@pytest.fixture
def many_ranges(spark_settings):
    """Disable AQE partition coalescing so small test tables keep multiple range partitions."""
    spark_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


def test_running_totals_accumulate_across_range_partitions(spark, many_ranges):
    rng = random.Random(1)
    pairs = [(key, rng.choice([3, 3, 3, rng.randint(0, 99)])) for key in range(300)]
    sorted_pairs = sorted(pairs, key=lambda pair: (-pair[1], pair[0]))
    totals = list(accumulate(value for _, value in sorted_pairs))
    result_df = ranking.add_running_totals(
        make_key_value_df(spark, pairs),
        [F.desc("value"), "key"],
        {"sum": F.col("value")},
    )
    assert_rows_equal(
        result_df,
        [
            (*pair, total, totals[-1])
            for pair, total in zip(sorted_pairs, totals, strict=True)
        ],
    )


def test_null_sort_values_get_null_rank(spark, many_ranges):
    df = make_key_value_df(spark, [(1, 5), (2, None), (3, 5), (4, 1)])
    ranked_df = ranking.add_rank_columns(
        df, "key", {"by_value": F.col("value"), "backwards": -F.col("key")}
    )
    assert_rows_equal(
        ranked_df, [(1, 5, 2, 4), (2, None, None, 3), (3, 5, 3, 2), (4, 1, 1, 1)]
    )


@pytest.mark.parametrize("tiles", [1, 5, 8])
def test_tile_matches_ntile_across_table_sizes(spark, tiles):
    df = spark.range(1, 60).select(
        F.col("id").alias("rows"), F.explode(F.sequence(F.lit(1), "id")).alias("place")
    )
    expected_tile = F.ntile(tiles).over(Window.partitionBy("rows").orderBy("place"))
    matches_ntile = ranking.tile(F.col("place"), F.col("rows"), tiles) == expected_tile
    assert_rows_equal(df.select(matches_ntile).distinct(), [(True,)])


@pytest.mark.parametrize(
    "values", [[4], [1, 2], [7, 7, 7, 9], [1, 1, 5, 5], list(range(101)) + [50] * 9]
)
def test_medians_are_exact(spark, many_ranges, values):
    df = make_key_value_df(spark, [(0, value) for value in values])
    expected = float(statistics.median(values))
    assert_rows_equal(
        ranking.exact_median(
            df.unionByName(make_key_value_df(spark, [(0, None)])), "value"
        ),
        [(expected,)],
    )
    assert_rows_equal(
        ranking.grouped_quantile(df, ["key"], "value", 0.5), [(0, expected)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_is_salted_and_matches_plain_join(
    spark, many_ranges, spark_settings, monkeypatch, how
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 100)
    skewed_key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 60
    )
    skewed_df = spark.range(4000, numPartitions=20).withColumn("key", skewed_key)
    lookup_df = make_key_value_df(
        spark, [(key, -key) for key in range(40)] + [(None, 1), (99, 1)]
    )

    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)

    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1000


def test_anti_join_is_null_safe(spark):
    existing_df = make_key_value_df(spark, [(1, None), (None, None), (2, 2), (2, 2)])
    batch_df = make_key_value_df(
        spark, [(1, None), (None, None), (None, 1), (2, 2), (2, 3)]
    )
    assert_rows_equal(
        joins.unseen(batch_df, existing_df, list(KEY_VALUE_SCHEMA)), [(None, 1), (2, 3)]
    )
