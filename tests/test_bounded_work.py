"""Tests that jobs over all invoice lines bound their partition sizes and avoid unnecessary shuffles."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from shelfcast.operators import (
    audit,
    baselines,
    cleaning,
    grouping,
    joins,
    policies,
    quality,
    sales,
)
from shelfcast.plans import incremental
from shelfcast.schemas import INVOICE_ARRIVALS, INVOICE_LINES
from shelfcast.sources import line_store
from tests.support import (
    NAN,
    make_arrival,
    assert_rows_equal,
    line,
    make_lines_df,
    write_parquet,
)

ORDERS = [line(invoice=str(700_000 + i), stock_code=str(20_000 + i)) for i in range(70)]


@pytest.fixture
def shuffles_of(monkeypatch, capsys):
    """Set ROWS_PER_TASK to 10 and return a function listing (first key, partition count) per hash shuffle, last first."""
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)

    def get_hash_shuffles(df):
        df.explain()
        shuffles = re.findall(
            r"Exchange hashpartitioning\((\w+).*, (\d+)\)", capsys.readouterr().out
        )
        return [(key, int(num_partitions)) for key, num_partitions in shuffles]

    return get_hash_shuffles


def test_mirror_reconciliation_scales_partitions_with_row_count(spark, shuffles_of):
    mismatches = audit.find_line_count_mismatches(
        make_lines_df(spark, *ORDERS, ORDERS[0]), make_lines_df(spark, *ORDERS[:-1])
    )
    assert shuffles_of(mismatches) == [("invoice", 14)]
    assert_rows_equal(
        mismatches.select("invoice", "source_copies", "mirror_copies"),
        [("700000", 2, 1), ("700069", 1, 0)],
    )


def test_count_occurrences_repartitions_skewed_order_without_losing_rows(
    spark, shuffles_of
):
    skewed_lines = [
        line(invoice=None, invoice_ts=None, quantity=i % 20, price=NAN)
        for i in range(60)
    ]
    counts = cleaning.count_occurrences(make_lines_df(spark, *ORDERS, *skewed_lines))
    assert len(shuffles_of(counts)) == 2
    assert_rows_equal(
        counts.groupBy("price", "copies").count(), [(1.5, 1, 70), (None, 3, 20)]
    )


def test_policy_comparison_aggregates_daily_demand_for_top_products_only(
    spark, monkeypatch
):
    aggregated_codes = []
    original_materialize = policies.materialize

    def spy_materialize(df):
        if {"policy", "sale_date"} <= set(df.columns):
            aggregated_codes.extend(row.stock_code for row in df.collect())
        return original_materialize(df)

    monkeypatch.setattr(policies, "materialize", spy_materialize)
    comparison = policies.compare_policies(make_lines_df(spark, *ORDERS), products=2)
    assert_rows_equal(
        comparison.select("kept_rows", "shared_products", "panel_qty"),
        [(70, 2, 4.0)] * 7,
    )
    assert set(aggregated_codes) == {"20000", "20001"}


@pytest.fixture
def take_in(spark, monkeypatch, tmp_path):
    """Return a job runner whose batch duplicates one stored line; it asserts only that stored line reaches the join."""
    joined_invoices = []
    original_unseen = joins.unseen

    def spy_unseen(batch, stored, columns):
        joined_invoices.extend(row.invoice for row in stored.collect())
        return original_unseen(batch, stored, columns)

    def run_job(job, **options):
        history_path = write_parquet(
            tmp_path / "history.parquet", ORDERS, INVOICE_LINES
        )
        feed_path = write_parquet(
            tmp_path / "feed.parquet",
            [make_arrival(1, **ORDERS[5]), make_arrival(2)],
            INVOICE_ARRIVALS,
        )
        result = job(
            spark, history_path, feed_path, str(tmp_path / "tables"), **options
        )
        assert joined_invoices == ["700005"]
        return result

    monkeypatch.setattr(joins, "unseen", spy_unseen)
    return run_job


def test_daily_demand_upsert_avoids_full_month_join(take_in):
    totals = take_in(incremental.upsert_daily_demand)
    assert_rows_equal(
        totals.filter(F.col("last_batch") == 1).select("stock_code", "quantity"),
        [("20001", 4)],
    )


def test_panel_refresh_avoids_full_month_join(take_in):
    changes = take_in(incremental.refresh_panel)
    assert_rows_equal(
        changes.select("stock_code", "old_quantity", "new_quantity"),
        [("20001", 2.0, 4.0)],
    )


def test_batch_merge_avoids_full_month_join(take_in):
    assert_rows_equal(take_in(incremental.merge_clean_lines), [(1, 2, 0, 1, 1, 71)])


def test_cleaning_scales_partitions_with_row_count(spark, shuffles_of):
    cleaned = cleaning.clean_lines(
        make_lines_df(spark, *ORDERS, *ORDERS[:20], line(quantity=-1))
    )
    assert shuffles_of(cleaned) == [("invoice", 9)]
    assert_rows_equal(cleaned, make_lines_df(spark, *ORDERS))


def test_deduplication_scales_partitions_with_row_count(spark, shuffles_of):
    edge_case_lines = [line(price=price) for price in (0.0, -0.0, NAN, NAN, None)]
    deduplicated = cleaning.deduplicate_lines(
        make_lines_df(spark, *ORDERS, *edge_case_lines)
    )
    assert shuffles_of(deduplicated) == [("invoice", 8)]
    assert deduplicated.count() == 73


def test_country_series_baseline_scales_partitions_with_row_count(spark, shuffles_of):
    scores = baselines.country_series_baseline(
        make_lines_df(spark, *ORDERS), holdout_days=1
    )
    assert shuffles_of(scores) == [("stock_code", 7)]
    assert_rows_equal(scores.groupBy("holdout_qty").count(), [(2, 70)])


def test_quality_tally_uses_single_shuffle(spark, shuffles_of):
    counts = quality.quality_tally(make_lines_df(spark, *ORDERS, ORDERS[0]))
    assert shuffles_of(counts) == [("stock_code", 8)]
    assert_rows_equal(
        counts.groupBy("raw_rows", "duplicate_rows").count(), [(1, 0, 69), (2, 1, 1)]
    )


def test_cleaning_report_scales_partitions_with_row_count(spark, shuffles_of):
    report = audit.cleaning_report(
        audit.aggregate_cleaning_counts(make_lines_df(spark, *ORDERS, *ORDERS[:20]))
    )
    assert shuffles_of(report) == [("invoice", 9)]
    assert_rows_equal(report.select("duplicates", "clean_rows"), [(20, 70)])


def test_duplicate_count_scales_partitions_with_row_count(spark, shuffles_of):
    duplicate_stats = quality.count_duplicate_lines(
        make_lines_df(spark, *ORDERS, *ORDERS[:30])
    )
    assert shuffles_of(duplicate_stats) == [("invoice", 10)]
    assert_rows_equal(duplicate_stats, [(30, 0.3)])


def test_quality_profile_does_not_shuffle_daily_aggregates(spark, shuffles_of):
    extra_lines = line(invoice_ts=datetime(2011, 4, 1)), line(invoice_ts=None)
    profile = quality.quality_profile(make_lines_df(spark, *ORDERS, *extra_lines))
    assert [key for key, _ in shuffles_of(profile)] == [
        "period",
        "period",
        "stock_code",
    ]
    assert_rows_equal(
        profile.select("period", "raw_rows"),
        [("2011-03", 70), ("2011-04", 1), ("undated", 1), ("all", 72)],
    )


def test_panel_refresh_aggregates_daily_demand_for_top_products_only(
    take_in, monkeypatch
):
    aggregated_codes = []
    original_materialize = incremental.materialize

    def spy_materialize(df):
        aggregated_codes.extend(row.stock_code for row in df.collect())
        return original_materialize(df)

    monkeypatch.setattr(incremental, "materialize", spy_materialize)
    changes = take_in(incremental.refresh_panel, products=1)
    assert_rows_equal(
        changes.select("stock_code", "change_type"),
        [("20000", "delete"), ("20001", "insert")],
    )
    assert aggregated_codes == ["20001"]


def test_prefilter_includes_only_lines_from_stored_dates(spark, monkeypatch, tmp_path):
    prefilter_invoices = []
    original_sieve = line_store.sieve

    def spy_sieve(df, keys):
        prefilter_invoices.extend(row.invoice for row in df.collect())
        return original_sieve(df, keys)

    monkeypatch.setattr(line_store, "sieve", spy_sieve)
    undated_line = line(invoice="800000", invoice_ts=None)
    new_date_line = line(invoice="800001", invoice_ts=datetime(2011, 3, 31))
    arrivals = [
        make_arrival(i, **row)
        for i, row in enumerate([ORDERS[5], undated_line, new_date_line, new_date_line])
    ]
    history_path = write_parquet(
        tmp_path / "history.parquet", [*ORDERS, undated_line], INVOICE_LINES
    )
    feed_path = write_parquet(tmp_path / "feed.parquet", arrivals, INVOICE_ARRIVALS)
    assert_rows_equal(
        incremental.merge_clean_lines(
            spark, history_path, feed_path, str(tmp_path / "tables")
        ),
        [(1, 4, 0, 1, 3, 72)],
    )
    assert sorted(prefilter_invoices) == ["700005", "800000"]


def test_monthly_rollup_sizes_partitions_for_all_grains(spark, shuffles_of):
    rollup = sales.monthly_rollup(make_lines_df(spark, *ORDERS))
    assert shuffles_of(rollup)[1:] == [("month_start", 35)]
    expected = [
        ("country_product", 1, 70),
        ("product", 1, 70),
        ("country", 70, 1),
        ("total", 70, 1),
    ]
    assert_rows_equal(rollup.groupBy("grain", "orders").count(), expected)


@pytest.mark.parametrize(("invoice", "orders"), [("800000", 71), (None, 70)])
def test_monthly_rollup_repartitions_skewed_order(spark, shuffles_of, invoice, orders):
    skewed_lines = [
        line(invoice=invoice, stock_code=str(20_000 + i % 20)) for i in range(60)
    ]
    rollup = sales.monthly_rollup(make_lines_df(spark, *ORDERS, *skewed_lines))
    assert len(shuffles_of(rollup)) == 3
    assert_rows_equal(
        rollup.filter("grain = 'total'").select("quantity", "revenue", "orders"),
        [(260, 390.0, orders)],
    )
