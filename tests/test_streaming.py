"""Test streaming jobs with out-of-order input split across files, mid-batch failures and restarts."""

import json
import os
import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfcast.operators.features import feature_table
from shelfcast.queries.catalog import render_sql
from shelfcast.schemas import DEMAND_PANEL, EXPORT_HEADERS, TABLES
from shelfcast.sources.deliveries import MANIFEST
from shelfcast.sources.line_store import LineStore
from shelfcast.sources.readers import table_path
from shelfcast.streaming import customers, demand, forecasts, lines
from shelfcast.streaming.exports import ExportTables, stream_exports
from shelfcast.streaming.runner import TriggerConfig, run_stream
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    FRIDAY,
    make_arrival,
    assert_matches_sql,
    assert_rows_equal,
    line,
    make_panel_df,
    run_sql,
    stopped_at,
    write_parquet,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_feed(base_dir: Path, table: str, batches: list[list[dict]]) -> str:
    """Write one file per batch, with increasing modification times so the stream reads them in order."""
    for index, records in enumerate(batches):
        path = write_parquet(
            base_dir / table / f"{index}.parquet", records, TABLES[table]
        )
        os.utime(path, (1_700_000_000 + index,) * 2)
    return str(base_dir / table)


def write_shuffled_feed(base_dir: Path, table: str, files: int = 2) -> str:
    records = build_edge_case_tables()[table]
    random.Random(5).shuffle(records)
    return write_feed(
        base_dir, table, [records[start::files] for start in range(files)]
    )


def run_with_restart(job, batch_prefix: str):
    with stopped_at(f"{batch_prefix}=1"):
        job()
    return job()


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (lines.stream_quality, "daily_quality/batch", "stream_quality_monitor"),
        (demand.stream_daily_demand, "daily_demand/batch", "stream_daily_demand"),
        (demand.stream_rolling_demand, "rolling_demand/batch", "stream_rolling_demand"),
    ],
)
def test_aggregates_are_independent_of_batching_order_and_restarts(
    spark, awkward_dir, tmp_path, job, table, query
):
    feed = write_shuffled_feed(tmp_path, "invoice_arrivals")
    result_df = run_with_restart(
        partial(job, spark, feed, str(tmp_path / "job"), pace=ONE_FILE_PER_BATCH), table
    )
    assert_matches_sql(result_df, render_sql(query), awkward_dir)


def test_each_message_is_cleaned_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    feed = write_shuffled_feed(tmp_path, "invoice_arrivals")
    job = partial(
        lines.stream_clean_lines,
        spark,
        feed,
        str(tmp_path / "job"),
        pace=ONE_FILE_PER_BATCH,
    )
    assert_matches_sql(
        run_with_restart(job, "rejected/batch"),
        render_sql("stream_clean_lines"),
        awkward_dir,
    )

    rejected_df = spark.read.parquet(str(tmp_path / "job" / "rejected")).select(
        "arrival_id"
    )
    valid_ids_sql = f"SELECT arrival_id FROM ({render_sql('demand_arrivals')})"
    assert_matches_sql(
        rejected_df,
        f"SELECT arrival_id FROM invoice_arrivals EXCEPT {valid_ids_sql}",
        awkward_dir,
    )


def test_batch_written_before_checkpoint_commit_is_not_double_counted(
    spark, awkward_dir, tmp_path
):
    feed = write_shuffled_feed(tmp_path, "invoice_arrivals")
    job = partial(
        demand.stream_late_demand,
        spark,
        feed,
        str(tmp_path / "job"),
        pace=ONE_FILE_PER_BATCH,
    )
    with stopped_at("timeliness/batch=1", finished=True):
        job()
    daily_df = job()
    assert_matches_sql(daily_df, render_sql("stream_late_demand"), awkward_dir)
    late_df = spark.read.parquet(str(tmp_path / "job" / "late_lines"))
    assert_rows_equal(
        late_df.agg(F.count("*"), F.sum("quantity")),
        daily_df.agg(F.sum("late_lines"), F.sum("late_qty")),
    )


def test_reads_late_file_with_old_modification_time(spark, tmp_path):
    feed = write_feed(tmp_path, "invoice_arrivals", [[make_arrival(1)] * 3])
    demand.stream_top_products(spark, feed, str(tmp_path / "job"))
    late_file = write_parquet(
        Path(feed, "overdue.parquet"),
        [make_arrival(1), make_arrival(2)],
        TABLES["invoice_arrivals"],
    )
    os.utime(late_file, (1_000_000_000,) * 2)
    assert_rows_equal(
        demand.stream_top_products(spark, feed, str(tmp_path / "job")),
        [(1, "20001", 4)],
    )


def test_missing_column_fails_stream_until_file_is_fixed(spark, tmp_path):
    feed = write_feed(
        tmp_path, "invoice_arrivals", [[make_arrival(1), make_arrival(2, price=None)]]
    )
    incomplete_schema = {
        name: dtype
        for name, dtype in TABLES["invoice_arrivals"].items()
        if name != "price"
    }
    write_parquet(
        Path(feed, "late.parquet"), [make_arrival(3, quantity=5)], incomplete_schema
    )
    with pytest.raises(Exception, match="late.parquet lacks the column price"):
        demand.stream_top_products(spark, feed, str(tmp_path / "job"))
    write_parquet(
        Path(feed, "late.parquet"),
        [make_arrival(3, quantity=5)],
        TABLES["invoice_arrivals"],
    )
    assert_rows_equal(
        demand.stream_top_products(spark, feed, str(tmp_path / "job")),
        [(1, "20001", 7)],
    )


def test_customer_totals_continue_from_history(spark, awkward_dir, tmp_path):
    history = table_path(awkward_dir, "invoice_lines")
    feed = write_shuffled_feed(tmp_path, "invoice_arrivals")
    job = partial(
        customers.stream_customer_totals,
        spark,
        history,
        feed,
        str(tmp_path / "job"),
        pace=ONE_FILE_PER_BATCH,
    )
    assert_matches_sql(
        run_with_restart(job, "customers/batch"),
        render_sql("stream_customer_totals"),
        awkward_dir,
    )


@pytest.fixture
def customer_job(spark, tmp_path):
    """Return a factory that writes a history table and a single-file feed, then builds the customer totals job."""

    def make_job(history, messages):
        history_path = write_parquet(
            tmp_path / "history.parquet", history, TABLES["invoice_lines"]
        )
        feed = write_feed(tmp_path, "invoice_arrivals", [messages])
        return partial(
            customers.stream_customer_totals,
            spark,
            history_path,
            feed,
            str(tmp_path / "job"),
        )

    return make_job


def test_new_lines_are_read_once_for_orders_and_customers(
    spark, customer_job, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = LineStore.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(table, batches):
        df = original_read(table, batches)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(LineStore, "read", read_and_count)
    totals_df = customer_job(
        [line(), line(quantity=4)], [make_arrival(1), make_arrival(2, invoice="700101")]
    )()
    assert_rows_equal(totals_df.select("frequency", "monetary"), [(2, 12.0)])
    assert rows_read.value == 3


def test_edge_case_purchases_count_once_after_initial_load_and_stream_failures(
    customer_job,
):
    invoice_ts = line()["invoice_ts"]
    null_invoice = {"customer_id": 3, "invoice": None, "invoice_ts": None}
    history = [
        line(),
        line(),
        line(invoice=None),
        line(customer_id=None),
        line(**null_invoice),
    ]
    late_arrival = make_arrival(2, invoice_ts=invoice_ts - timedelta(40))
    job = customer_job(
        history,
        [
            make_arrival(1),
            late_arrival,
            late_arrival,
            make_arrival(3, customer_id=2),
            make_arrival(4, quantity=4, **null_invoice),
        ],
    )
    with stopped_at("customers/batch=initial"):
        job()
    with stopped_at("orders/batch=0", finished=True):
        job()
    assert_rows_equal(
        job(), [(1, invoice_ts, 1, 9.0), (2, invoice_ts, 1, 3.0), (3, None, 0, 9.0)]
    )


def test_customer_totals_handle_empty_history(customer_job):
    assert_rows_equal(
        customer_job([], [make_arrival(1)])(), [(1, line()["invoice_ts"], 1, 3.0)]
    )


def test_lag_features_handle_out_of_order_dates(spark, awkward_dir, tmp_path):
    feed = write_shuffled_feed(tmp_path, "demand_panel", files=3)
    job = partial(
        forecasts.stream_lag_features,
        spark,
        feed,
        str(tmp_path / "job"),
        pace=ONE_FILE_PER_BATCH,
    )
    assert_matches_sql(
        run_with_restart(job, "features/batch"),
        render_sql("stream_lag_features"),
        awkward_dir,
    )


def test_reads_date_partitioned_feed(spark, tmp_path):
    make_panel_df(spark, {"a": [4, 5]}).write.partitionBy("sale_date").parquet(
        str(tmp_path / "feed")
    )
    features_df = forecasts.stream_lag_features(
        spark, str(tmp_path / "feed"), str(tmp_path / "job")
    )
    assert_rows_equal(
        features_df.select("next_date", "lag_1", "lag_7"),
        [(FRIDAY + timedelta(2), 5.0, None)],
    )


def test_forecast_errors_reflect_revisions_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    actuals = write_shuffled_feed(tmp_path, "demand_panel")
    forecast_log = write_shuffled_feed(tmp_path, "forecast_log", files=3)
    job = partial(
        forecasts.stream_forecast_errors,
        spark,
        actuals,
        forecast_log,
        str(tmp_path / "job"),
        pace=ONE_FILE_PER_BATCH,
    )
    assert_matches_sql(
        run_with_restart(job, "daily_errors/batch"),
        render_sql("stream_forecast_errors"),
        awkward_dir,
    )


def write_delivery_files(landing_dir: Path) -> None:
    """Write synthetic CSV exports that arrive in descending file ID order, then a non-export file and a duplicate."""
    tables = build_edge_case_tables()
    landing_dir.mkdir()
    for delivery in tables["export_files"]:
        manifest = json.dumps(
            {name: delivery[name] for name in MANIFEST},
            default=lambda ts: ts.isoformat(),
        )
        csv_lines = [
            row["line_text"]
            for row in tables["export_lines"]
            if row["file_id"] == delivery["file_id"]
        ]
        path = landing_dir / f"{delivery['file_id']}.csv"
        path.write_text(
            "".join(
                f"{row}\n"
                for row in [f"#{manifest}", delivery["header_line"] or "", *csv_lines]
            )
        )
        os.utime(path, (1_700_000_000 - delivery["file_id"],) * 2)
    (landing_dir / "stray.csv").write_text("not,an,export\n")
    (landing_dir / "copy.csv").write_text((landing_dir / "5.csv").read_text())
    for name in ("stray.csv", "copy.csv"):
        os.utime(landing_dir / name, (1_700_000_001,) * 2)


def test_loads_latest_accepted_delivery_per_file(
    spark, spark_settings, awkward_dir, tmp_path
):
    # Use a small split size so files span multiple input partitions, as large files do.
    spark_settings({"spark.sql.files.maxPartitionBytes": "4000"})
    write_delivery_files(tmp_path / "drop")
    job = partial(
        stream_exports,
        spark,
        str(tmp_path / "drop"),
        str(tmp_path / "job"),
        pace=TriggerConfig(files_per_batch=8),
    )

    ledger_df = run_with_restart(job, "ledger/batch")

    assert_rows_equal(
        ledger_df,
        [
            ("mixed.csv", 0, 5, 13, 2 - 2**63),
            ("resent.csv", 1, 2, 0, 4),
            ("tied.csv", 5, 1, 1, 6),
            ("empty.csv", 6, 0, 0, 0),
        ],
    )
    tables = ExportTables(spark, str(tmp_path / "job"))
    current_lines_sql = f"SELECT * FROM ({render_sql('ingest_export_files')}) WHERE file_id IN (0, 1, 5, 6)"
    assert_rows_equal(
        tables.current_lines(), run_sql(current_lines_sql, awkward_dir).fetchall()
    )
    quarantine_sql = f"SELECT * FROM ({render_sql('quarantine_export_lines')}) SEMI JOIN export_files USING (file_id)"
    assert_matches_sql(tables.broken.read(), quarantine_sql, awkward_dir)
    rejected_files = {Path(row.path).name for row in tables.refused.read().collect()}
    assert rejected_files == {"3.csv", "7.csv", "8.csv", "9.csv", "stray.csv"}


def deliver_and_ingest(
    spark, base_dir: Path, name: str, quantities: list[object], **manifest: object
) -> ExportTables:
    """Write a synthetic export with one line per quantity, then run the stream to ingest it."""
    rows = [
        f"700100,20001,TEAPOT,{quantity},2011-03-07 10:30:00,1.5,1,Averland"
        for quantity in quantities
    ]
    manifest = {
        "file_name": "desk.csv",
        "delivered_ts": "2011-03-07T18:00:00",
        "expected_rows": 2,
        **manifest,
    }
    (base_dir / "drop").mkdir(exist_ok=True)
    header_lines = [f"#{json.dumps(manifest)}", ",".join(EXPORT_HEADERS.values())]
    (base_dir / "drop" / name).write_text("\n".join(header_lines + rows))
    stream_exports(spark, str(base_dir / "drop"), str(base_dir / "job"))
    return ExportTables(spark, str(base_dir / "job"))


def test_resent_superseded_delivery_is_deduplicated(spark, tmp_path):
    deliver_and_ingest(spark, tmp_path, "first.csv", [1, "many"], file_id=1)
    deliver_and_ingest(spark, tmp_path, "resent.csv", [2, "many"], file_id=2)
    tables = deliver_and_ingest(
        spark, tmp_path, "first again.csv", [1, "many"], file_id=1
    )
    assert (tables.typed.read().count(), tables.broken.read().count()) == (2, 2)
    assert_rows_equal(tables.current_lines().select("file_id", "quantity"), [(2, 2)])


def test_multipart_delivery_is_buffered_until_all_parts_arrive(spark, tmp_path):
    manifest = {"file_id": 1, "expected_rows": 3, "parts": 2}
    tables = deliver_and_ingest(spark, tmp_path, "end.csv", [30], part=2, **manifest)
    assert (
        tables.ledger.read().count(),
        tables.refused.read().count(),
        tables.waiting.read().count(),
    ) == (0, 0, 3)
    deliver_and_ingest(spark, tmp_path, "start.csv", [10, 20], part=1, **manifest)
    deliver_and_ingest(spark, tmp_path, "copy.csv", [30], part=2, **manifest)
    assert_rows_equal(
        tables.current_lines().select("line_no", "quantity"),
        [(1, 10), (2, 20), (3, 30)],
    )
    assert tables.waiting.read().count() == 0


def test_small_export_files_are_packed_into_few_partitions(
    spark, spark_settings, tmp_path, monkeypatch
):
    spark_settings({"spark.sql.files.openCostInBytes": "4m"})
    (tmp_path / "drop").mkdir()
    for index in range(320):
        (tmp_path / "drop" / f"{index}.csv").write_text("A made-up export.")
    batch_stats = []

    def record_batch_stats(stream_df, _write, *args):
        run_stream(
            stream_df,
            lambda _, df: batch_stats.append((df.count(), df.rdd.getNumPartitions())),
            *args,
        )

    monkeypatch.setattr("shelfcast.streaming.exports.run_stream", record_batch_stats)
    stream_exports(spark, str(tmp_path / "drop"), str(tmp_path / "job"))
    assert batch_stats == [(320, spark.sparkContext.defaultParallelism)]
