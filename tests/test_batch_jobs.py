"""Tests for batch job outputs, failure recovery and idempotency."""

import json
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from shelfcast.errors import IntegrityError, SplitError
from shelfcast.operators.features import FEATURE_TABLE
from shelfcast.plans import dataset, forecasting, incremental, ingest, reports
from shelfcast.queries.catalog import render_sql
from shelfcast.schemas import FORECAST_LOG, INVOICE_ARRIVALS, INVOICE_LINES
from shelfcast.sources.batch_tables import AppendTable
from shelfcast.sources.line_store import LineStore
from shelfcast.sources.readers import ANY_ROW_COUNT, table_path
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    make_arrival,
    assert_matches_sql,
    assert_rows_equal,
    list_parquet_files,
    line,
    stopped_at,
    write_parquet,
)


@pytest.fixture
def lines_path(awkward_dir):
    return table_path(awkward_dir, "invoice_lines")


@pytest.fixture
def arrivals_path(awkward_dir):
    return table_path(awkward_dir, "invoice_arrivals")


@pytest.fixture
def panel_path(awkward_dir):
    return table_path(awkward_dir, "demand_panel")


def read_json_record(directory: Path) -> dict:
    (record,) = (
        text
        for file in directory.glob("*.json")
        for text in file.read_text().splitlines()
    )
    return json.loads(record)


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_transactions,
        dataset.build_panel,
        reports.profile_lines,
        forecasting.build_and_evaluate,
    ],
)
def test_row_count_mismatch_fails_before_writing(spark, lines_path, tmp_path, job):
    with pytest.raises(IntegrityError):
        job(spark, lines_path, str(tmp_path / "out"), expected_rows=1)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("job", [forecasting.split_panel, forecasting.evaluate_model])
def test_holdout_covering_entire_panel_fails_before_writing(
    spark, panel_path, tmp_path, job
):
    with pytest.raises(SplitError):
        job(spark, panel_path, str(tmp_path), test_days=1000)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("job", "table", "report_count"),
    [
        (
            partial(reports.profile_lines, expected_rows=ANY_ROW_COUNT),
            "invoice_lines",
            4,
        ),
        (reports.analyse_panel, "demand_panel", 8),
    ],
)
def test_written_reports_match_reference_sql(
    spark, awkward_dir, tmp_path, job, table, report_count
):
    job(spark, table_path(awkward_dir, table), str(tmp_path))
    assert len(list(tmp_path.iterdir())) == report_count
    for report_dir in tmp_path.iterdir():
        assert_matches_sql(
            spark.read.parquet(str(report_dir)),
            render_sql(report_dir.name),
            awkward_dir,
        )


def test_customer_scoring_writes_top_customers(spark, small_dir, tmp_path):
    reports.score_customers(
        spark, table_path(small_dir, "invoice_lines"), str(tmp_path)
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "top_customers")),
        render_sql("rfm_scores"),
        small_dir,
    )


def test_backfill_rewrites_only_incomplete_and_requested_partitions(
    spark, awkward_dir, lines_path, tmp_path
):
    dataset.backfill_panel(spark, lines_path, str(tmp_path), months_per_write=4)
    files_before = {
        partition.name: list_parquet_files(partition)
        for partition in tmp_path.glob("month=*")
    }
    (tmp_path / "month=2010-10-01" / "_SUCCESS").unlink()

    panel = dataset.backfill_panel(
        spark, lines_path, str(tmp_path), redo_months=[date(2011, 1, 20)]
    )

    rewritten = {
        name
        for name, files in files_before.items()
        if list_parquet_files(tmp_path / name) != files
    }
    assert rewritten == {"month=2010-10-01", "month=2011-01-01"}
    assert_matches_sql(panel, render_sql("backfill_catalogue_panel"), awkward_dir)


def test_backfill_fails_when_existing_partitions_lack_new_product(spark, tmp_path):
    records = [line(), line(stock_code="20002", invoice_ts=datetime(2011, 4, 2))]
    old_path, new_path = (
        write_parquet(tmp_path / f"{n}.parquet", records[:n], INVOICE_LINES)
        for n in (1, 2)
    )
    dataset.backfill_panel(spark, old_path, str(tmp_path / "panel"))
    with pytest.raises(IntegrityError, match="one row per product and day"):
        dataset.backfill_panel(spark, new_path, str(tmp_path / "panel"))


def test_merge_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, lines_path, arrivals_path, tmp_path
):
    def run_merge():
        return incremental.merge_clean_lines(
            spark, lines_path, arrivals_path, str(tmp_path)
        )

    for failure_point in ("clean_lines/batch=-1", "merge_log/batch=0"):
        with stopped_at(failure_point):
            run_merge()
    assert_matches_sql(run_merge(), render_sql("merge_clean_lines"), awkward_dir)
    all_lines_sql = (
        f"SELECT * EXCLUDE (first_batch) FROM ({render_sql('all_clean_lines')})"
    )
    assert_matches_sql(
        LineStore(spark, str(tmp_path / "clean_lines")).read(),
        all_lines_sql,
        awkward_dir,
    )

    files_before = list_parquet_files(tmp_path)
    run_merge()
    assert list_parquet_files(tmp_path) == files_before


def test_daily_demand_upsert_handles_multiple_runs_and_interruption(
    spark, awkward_dir, lines_path, arrivals_path, tmp_path
):
    early_records = [
        record
        for record in build_edge_case_tables()["invoice_arrivals"]
        if record["batch_no"] < 0
    ]
    early_path = write_parquet(
        tmp_path / "early.parquet", early_records, INVOICE_ARRIVALS
    )
    tables_dir = str(tmp_path / "tables")

    incremental.upsert_daily_demand(spark, lines_path, early_path, tables_dir)
    with stopped_at("daily_demand/batch=0"):
        incremental.upsert_daily_demand(spark, lines_path, arrivals_path, tables_dir)
    totals = incremental.upsert_daily_demand(
        spark, lines_path, arrivals_path, tables_dir
    )

    assert_matches_sql(totals, render_sql("upsert_daily_demand"), awkward_dir)


def test_out_of_order_batch_raises_integrity_error(spark, tmp_path):
    history_path = write_parquet(tmp_path / "history.parquet", [line()], INVOICE_LINES)
    write_parquet(
        tmp_path / "feed" / "2.parquet",
        [make_arrival(20, batch_no=2)],
        INVOICE_ARRIVALS,
    )
    incremental.merge_clean_lines(
        spark, history_path, str(tmp_path / "feed"), str(tmp_path / "tables")
    )

    write_parquet(
        tmp_path / "feed" / "1.parquet",
        [make_arrival(10, batch_no=1)],
        INVOICE_ARRIVALS,
    )
    with pytest.raises(IntegrityError, match="Batch 1 came after batch 2"):
        incremental.merge_clean_lines(
            spark, history_path, str(tmp_path / "feed"), str(tmp_path / "tables")
        )


@pytest.mark.parametrize(
    "job",
    [
        incremental.merge_clean_lines,
        incremental.upsert_daily_demand,
        incremental.refresh_panel,
    ],
)
def test_late_file_for_merged_batch_fails_before_writing(spark, tmp_path, job):
    history_path = write_parquet(tmp_path / "history.parquet", [line()], INVOICE_LINES)
    write_parquet(
        tmp_path / "feed" / "first.parquet", [make_arrival(1)], INVOICE_ARRIVALS
    )
    job(spark, history_path, str(tmp_path / "feed"), str(tmp_path / "tables"))
    files_before = list_parquet_files(tmp_path / "tables")

    write_parquet(
        tmp_path / "feed" / "second.parquet",
        [make_arrival(2, quantity=9)],
        INVOICE_ARRIVALS,
    )
    with pytest.raises(IntegrityError, match="Batch 1 has changed"):
        job(spark, history_path, str(tmp_path / "feed"), str(tmp_path / "tables"))
    assert list_parquet_files(tmp_path / "tables") == files_before


def test_merge_fails_on_missing_column_and_succeeds_after_fix(spark, tmp_path):
    history_path = write_parquet(tmp_path / "history.parquet", [line()], INVOICE_LINES)
    schema_without_price = {
        name: dtype for name, dtype in INVOICE_ARRIVALS.items() if name != "price"
    }
    write_parquet(
        tmp_path / "feed" / "a.parquet", [make_arrival(1, price=None)], INVOICE_ARRIVALS
    )
    write_parquet(
        tmp_path / "feed" / "b.parquet",
        [make_arrival(2, quantity=9)],
        schema_without_price,
    )
    with pytest.raises(IntegrityError, match="b.parquet lacks the column price"):
        incremental.merge_clean_lines(
            spark, history_path, str(tmp_path / "feed"), str(tmp_path / "tables")
        )
    assert not (tmp_path / "tables").exists()

    write_parquet(
        tmp_path / "feed" / "b.parquet", [make_arrival(2, quantity=9)], INVOICE_ARRIVALS
    )
    merge_log = incremental.merge_clean_lines(
        spark, history_path, str(tmp_path / "feed"), str(tmp_path / "tables")
    )
    assert_rows_equal(merge_log, [(1, 2, 1, 1, 0, 2)])


def test_upserts_late_arriving_forecast_with_lower_id(spark, tmp_path):
    def run_upsert(*entries):
        common_fields = {
            "sale_date": date(2011, 3, 7),
            "issued_ts": datetime(2011, 3, 1),
            "pred_qty": 1.0,
        }
        records = [
            {"forecast_id": forecast_id, "stock_code": code, **common_fields}
            for forecast_id, code in entries
        ]
        write_parquet(
            tmp_path / "log" / f"{len(entries)}.parquet", records, FORECAST_LOG
        )
        return incremental.upsert_forecasts(
            spark, str(tmp_path / "log"), str(tmp_path / "table"), loads=1
        )

    run_upsert((10, "a"))
    latest_forecasts = run_upsert((5, "b"), (6, "a"), (10, "a"))
    assert_rows_equal(
        latest_forecasts.select("stock_code", "forecast_id", "versions"),
        [("a", 10, 2), ("b", 5, 1)],
    )


def test_interrupted_refresh_preserves_previous_snapshot(
    spark, awkward_dir, lines_path, arrivals_path, tmp_path
):
    def run_refresh():
        return incremental.refresh_panel(
            spark, lines_path, arrivals_path, str(tmp_path)
        )

    with stopped_at("panel/snapshot=1"):
        run_refresh()
    assert_matches_sql(
        incremental.open_panel_table(spark, str(tmp_path)).read(),
        render_sql("daily_panel"),
        awkward_dir,
    )

    assert_matches_sql(run_refresh(), render_sql("refresh_top_panel"), awkward_dir)
    files_before = list_parquet_files(tmp_path / "panel")
    assert run_refresh().count() == 0
    assert list_parquet_files(tmp_path / "panel") == files_before


def test_feature_append_is_idempotent_and_preserves_existing_partitions(
    spark, awkward_dir, panel_path, tmp_path
):
    with stopped_at("batch=20111103"):
        incremental.append_feature_days(
            spark, panel_path, str(tmp_path), first_run_days=3
        )
    files_before = list_parquet_files(tmp_path / "batch=20111101")

    appended = incremental.append_feature_days(spark, panel_path, str(tmp_path))

    assert_rows_equal(
        appended.select("sale_date").distinct(),
        [(date(2011, 11, 3),), (date(2011, 11, 4),)],
    )
    assert (
        incremental.append_feature_days(spark, panel_path, str(tmp_path)).count() == 0
    )
    assert list_parquet_files(tmp_path / "batch=20111101") == files_before
    assert_matches_sql(
        AppendTable(spark, str(tmp_path), FEATURE_TABLE).read(),
        render_sql("feature_table"),
        awkward_dir,
    )


def test_forecast_upsert_is_consistent_across_batching_interruptions_and_log_growth(
    spark, awkward_dir, tmp_path
):
    early_records = [
        record
        for record in build_edge_case_tables()["forecast_log"]
        if record["forecast_id"] <= 100**5
    ]
    early_path = write_parquet(tmp_path / "early.parquet", early_records, FORECAST_LOG)
    output_path = str(tmp_path / "table")
    log_path = table_path(awkward_dir, "forecast_log")

    incremental.upsert_forecasts(spark, early_path, output_path, loads=1)
    with stopped_at(""):
        incremental.upsert_forecasts(spark, log_path, output_path, loads=5)
    for num_loads in (2, 3):
        latest_forecasts = incremental.upsert_forecasts(
            spark, log_path, output_path, loads=num_loads
        )
        assert_matches_sql(
            latest_forecasts, render_sql("upsert_latest_forecasts"), awkward_dir
        )
