"""Tests that validate sketch estimates and clustering against exact results."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models.segments import rfm_clusters
from shelfcast.operators.customers import customer_measures
from shelfcast.operators.sketches import QUANTILES, find_heavy_hitters
from shelfcast.queries import customers, sketches
from shelfcast.queries.catalog import render_sql
from tests.support import column_values, line, make_lines_df, run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def demand(data_dir):
    return run_sql(render_sql("demand_rows"), data_dir).df()


def assert_close_counts(estimates, exact):
    abs_errors = abs(np.asarray(estimates) - np.asarray(exact))
    exact = np.asarray(exact)
    assert (abs_errors <= np.maximum(0.04 * exact, 1)).all()


def test_product_reach(spark, data_dir, demand):
    estimates = (
        sketches.approx_product_reach(spark, data_dir)
        .toPandas()
        .set_index("stock_code")
        .sort_index()
    )
    by_product = demand.groupby("stock_code")
    assert estimates.line_count.to_dict() == by_product.size().to_dict()
    assert_close_counts(estimates.approx_customers, by_product.customer_id.nunique())
    assert_close_counts(estimates.approx_orders, by_product.invoice.nunique())


def test_rolling_activity(spark, data_dir, demand):
    estimates = (
        sketches.approx_rolling_activity(spark, data_dir)
        .toPandas()
        .sort_values("sale_date")
    )
    dated_lines = demand.dropna(subset="invoice_ts").sort_values("invoice_ts")
    dates = dated_lines.invoice_ts.dt.date
    assert len(estimates) == (dates.max() - dates.min()).days + 1
    windows = [
        dated_lines.iloc[
            dates.searchsorted(day - timedelta(27)) : dates.searchsorted(day, "right")
        ]
        for day in estimates.sale_date
    ]
    assert estimates.line_count.tolist() == [len(window) for window in windows]
    assert_close_counts(
        estimates.approx_customers, [window.customer_id.nunique() for window in windows]
    )
    assert_close_counts(
        estimates.approx_products, [window.stock_code.nunique() for window in windows]
    )


def test_quantity_quantiles(spark, data_dir, demand):
    quantities_by_product = {
        code: group.to_numpy() for code, group in demand.groupby("stock_code").quantity
    }
    estimates = sketches.approx_quantity_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(quantities_by_product)
    for row in estimates:
        values = quantities_by_product[row.stock_code]
        assert (row.line_count, row.max_qty) == (len(values), values.max())
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.002) * len(values) - 1


def test_heavy_products(spark, data_dir, demand):
    totals = demand.groupby("stock_code").quantity.sum()
    heavy_hitters = (
        sketches.approx_heavy_products(spark, data_dir)
        .toPandas()
        .set_index("stock_code")
    )
    assert set(heavy_hitters.all_qty) == {totals.sum()}
    assert set(totals.index[totals >= 0.005 * totals.sum()]) <= set(heavy_hitters.index)
    assert (totals[heavy_hitters.index] >= 0.0045 * totals.sum()).all()


def test_heavy_hitter_error_bounds_hold_when_sketch_capacity_is_exceeded(
    spark, spark_settings
):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    row_id = F.col("id")
    code = (
        F.when(row_id % 5 == 0, "large")
        .when(row_id % 9 == 1, "medium")
        .otherwise((row_id % 997).cast("string"))
    )
    sales = spark.range(9000, numPartitions=3).select(
        code.alias("stock_code"), (row_id % 7 + 1).alias("quantity")
    )
    totals = sales.toPandas().groupby("stock_code").quantity.sum()

    heavy_hitters = find_heavy_hitters(sales, min_share=0.08, tolerance=0.02).collect()

    assert {row.stock_code for row in heavy_hitters} == {"large", "medium"}
    for row in heavy_hitters:
        assert row.all_qty == totals.sum()
        assert 0 < totals[row.stock_code] - row.approx_qty < 0.02 * totals.sum()


def test_approx_rfm_scores_are_monotonic_and_close_to_exact_quintiles(spark, data_dir):
    scores = customers.approx_rfm_scores(spark, data_dir).toPandas()
    for score_col, metric in {
        "r_score": -scores.recency_days,
        "f_score": scores.frequency,
        "m_score": scores.monetary,
    }.items():
        assert (scores[score_col].groupby(metric).nunique() == 1).all()
        assert scores[score_col].groupby(metric).first().is_monotonic_increasing
        assert (
            (metric.rank(method="min") - 1) / len(scores)
            <= scores[score_col] / 5 + 0.01
        ).all()
        assert (
            metric.rank(method="max") / len(scores)
            >= (scores[score_col] - 1) / 5 - 0.01
        ).all()


def test_clusters_are_compact_and_ordered_by_spend(spark, data_dir, demand):
    clustered = customers.rfm_clusters(spark, data_dir).toPandas()
    log_features = np.log1p(clustered[["recency_days", "frequency", "monetary"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(clustered.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, np.newaxis] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert len(clustered) == demand.dropna(subset="invoice_ts").customer_id.nunique()
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert clustered.groupby("segment").monetary.mean().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == clustered.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(clustered)), clustered.segment - 1].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("quantities", [[], [1], [1, 1, 50]])
def test_fewer_distinct_customers_than_clusters_give_fewer_segments(spark, quantities):
    purchases = make_lines_df(
        spark,
        *(
            line(customer_id=n, quantity=quantity)
            for n, quantity in enumerate(quantities)
        )
    )
    segments = column_values(
        rfm_clusters(customer_measures(purchases)), "segment", "customer_id"
    )
    assert segments == [1, 1, 2][: len(quantities)]
