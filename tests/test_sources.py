import json
import re
from datetime import date, datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast import runtime
from shelfcast.errors import IntegrityError
from shelfcast.schemas import DEMAND_PANEL, INVOICE_LINES, PANEL_KEY
from shelfcast.sources import sinks
from shelfcast.sources.batch_tables import (
    INITIAL_LOAD,
    AppendTable,
    KeyedTable,
    hash_bucket,
    month_partition,
)
from shelfcast.sources.readers import (
    ANY_ROW_COUNT,
    check_integrity,
    read_invoice_lines,
    read_panel,
    read_parquet,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    line,
    make_lines_df,
    make_panel_df,
    stopped_at,
    write_parquet,
)

STOCK_SCHEMA = {"code": "string", "units": "bigint"}


def make_stock_df(spark, **units):
    return make_df(
        spark,
        [{"code": code, "units": count} for code, count in units.items()],
        STOCK_SCHEMA,
    )


def test_reader_drops_extra_columns_and_validates_row_count(spark, tmp_path):
    path = write_parquet(
        tmp_path / "lines.parquet",
        [line(), line()],
        {"note": "string", **INVOICE_LINES},
    )
    assert read_invoice_lines(spark, path, expected_rows=2).dtypes == list(
        INVOICE_LINES.items()
    )
    with pytest.raises(IntegrityError, match="2 rows instead of 3"):
        read_invoice_lines(spark, path, expected_rows=3)


def test_row_count_check_requires_explicit_opt_out(spark, tmp_path):
    path = write_parquet(tmp_path / "lines.parquet", [line()], INVOICE_LINES)
    with pytest.raises(IntegrityError, match="expected row count"):
        read_invoice_lines(spark, path)
    assert read_invoice_lines(spark, path, expected_rows=ANY_ROW_COUNT).count() == 1
    results = [
        check_integrity(spark.read.parquet(path), count).first().is_intact
        for count in (None, ANY_ROW_COUNT)
    ]
    assert results == [None, True]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_reading_pandas_parquet_preserves_wall_clock_times(
    spark, spark_settings, tmp_path, zone
):
    spark_settings({"spark.sql.session.timeZone": zone})
    # The first timestamp falls in New York's DST gap; the second predates the Unix epoch.
    times = datetime(2011, 3, 13, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 999_999)
    records = [
        line(invoice_ts=times[0]),
        line(invoice_ts=times[1], customer_id=None),
        line(invoice_ts=None),
    ]
    lines_pdf = pd.DataFrame(records)
    lines_pdf.assign(
        invoice_ts=lines_pdf.invoice_ts + pd.Timedelta(999, "ns")
    ).to_parquet(tmp_path / "lines.parquet")
    panel_pdf = pd.DataFrame(
        {
            "StockCode": ["20001"],
            "date": pd.to_datetime(["2011-03-13"]),
            "quantity": [4],
        }
    )
    panel_pdf.to_parquet(tmp_path / "panel.parquet")

    result_df = read_invoice_lines(
        spark, str(tmp_path / "lines.parquet"), expected_rows=3
    )
    assert_rows_equal(result_df, make_lines_df(spark, *records))
    assert_rows_equal(
        read_panel(spark, str(tmp_path / "panel.parquet")),
        [("20001", date(2011, 3, 13), 4.0)],
    )


@pytest.mark.parametrize("quantity", [0.5, 2.9, 1e30])
def test_rejects_fractional_or_out_of_range_quantity(spark, tmp_path, quantity):
    path = write_parquet(
        tmp_path / "lines.parquet",
        [line(quantity=quantity)],
        {**INVOICE_LINES, "quantity": "double"},
    )
    with pytest.raises(IntegrityError, match="not a whole number"):
        read_invoice_lines(spark, path, expected_rows=1)


def test_reports_missing_column_by_name(spark, tmp_path):
    incomplete_schema = {
        name: dtype for name, dtype in INVOICE_LINES.items() if name != "price"
    }
    path = write_parquet(tmp_path / "lines.parquet", [line()], incomplete_schema)
    with pytest.raises(IntegrityError, match="price"):
        read_invoice_lines(spark, path, expected_rows=1)
    with pytest.raises(IntegrityError, match="price"):
        read_parquet(spark, path, INVOICE_LINES)
    assert_rows_equal(
        check_integrity(spark.read.parquet(path), 1), [(1, 1, "price", False)]
    )


def test_csv_with_export_headers_is_cast_to_invoice_schema(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        "Country,Invoice,StockCode,Description,Quantity,InvoiceDate,Price,CustomerID\n"
        'Averland,700100,20001,"POT 9"", BOXED",2,2011-03-07 10:30:00,1.5,1.0\n'
        "Averland,700100,00123,,2,2011-03-07 10:30:00,1.5,\n"
    )
    expected = [
        line(description='POT 9", BOXED'),
        line(stock_code="00123", description=None, customer_id=None),
    ]
    lines_df = read_invoice_lines(
        spark, str(tmp_path), expected_rows=2, file_format="csv"
    )
    assert_rows_equal(lines_df, make_lines_df(spark, *expected))


def test_external_panel_is_cast_to_panel_schema(spark, tmp_path):
    record = {"StockCode": 20001, "date": datetime(2011, 3, 7), "quantity": 4}
    source_schema = {"StockCode": "int", "date": "timestamp_ntz", "quantity": "int"}
    panel_df = read_panel(
        spark, write_parquet(tmp_path / "panel.parquet", [record], source_schema)
    )
    assert panel_df.dtypes == list(DEMAND_PANEL.items())
    assert_rows_equal(panel_df, [("20001", date(2011, 3, 7), 4.0)])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_write_overwrites_existing_table_and_round_trips(spark, tmp_path, file_format):
    df = make_lines_df(
        spark, line(price=0.1 + 0.2), line(customer_id=None, description='"\n')
    )
    sinks.save(
        make_lines_df(spark, line(invoice="old")), str(tmp_path / "out"), file_format
    )
    assert_rows_equal(sinks.write_table(df, str(tmp_path / "out"), file_format), df)
    assert_rows_equal(
        read_invoice_lines(
            spark, str(tmp_path / "out"), expected_rows=2, file_format=file_format
        ),
        df,
    )


def test_json_output_includes_null_fields(spark, tmp_path):
    sinks.save(make_stock_df(spark, a=None).coalesce(1), str(tmp_path), "json")
    assert json.loads(next(tmp_path.glob("*.json")).read_text()) == {
        "code": "a",
        "units": None,
    }


def test_rejects_output_path_containing_input(spark, tmp_path):
    source = str(tmp_path / "data" / "lines")
    sinks.validate_output_path(spark, str(tmp_path / "data" / "line"), source)
    for target in (source, f"file:{tmp_path}/data/"):
        with pytest.raises(FileExistsError, match="would overwrite the input"):
            sinks.validate_output_path(spark, target, source)


def test_sink_only_overwrites_spark_tables(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            sinks.save(make_stock_df(spark, a=1), str(target))
    assert notes_path.read_text() == "keep"


def test_append_is_idempotent_and_rewrites_uncommitted_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), STOCK_SCHEMA)
    assert table.read().count() == 0
    table.append(INITIAL_LOAD, make_stock_df(spark, a=1))
    table.append(-3, make_stock_df(spark, half_written=1))
    (tmp_path / "batch=-3" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [("a", 1)])

    table.append(-3, make_stock_df(spark, b=2))
    table.append(-3, make_stock_df(spark, again=9))
    assert table.finished_batches() == [INITIAL_LOAD, -3]
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_merge_is_idempotent_across_snapshot_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA, ["code"], max_batches=2)
    table.replace(INITIAL_LOAD, make_stock_df(spark, untouched=7, counted=100))
    for batch_id in (1, 2, 2, 3, 1, 10):
        table.merge(
            batch_id,
            make_stock_df(spark, counted=batch_id, **{f"new_{batch_id}": 1}),
            units=F.sum("units"),
        )

    assert (tmp_path / "snapshot=3").is_dir()
    assert_rows_equal(
        table.read(),
        make_stock_df(
            spark, untouched=7, counted=116, new_1=1, new_2=1, new_3=1, new_10=1
        ),
    )
    assert_rows_equal(
        table.lookup(make_stock_df(spark, counted=0, unknown=0)), [("counted", 116)]
    )
    with pytest.raises(IntegrityError, match="too late"):
        table.upsert(4, make_stock_df(spark, counted=0))


def test_compaction_limits_number_of_directories_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"}, max_batches=6)
    table.append(INITIAL_LOAD, spark.range(-1, 0, 1, 1))
    for batch_id in range(100):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1)
        if batch_id == 12:
            with stopped_at("_merged/0_11_12"):
                table.append_next(batch_id, batch_df)
        table.append_next(batch_id, batch_df)
        assert (
            len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 11
        )
    assert_rows_equal(table.read(), spark.range(-1, 100))
    with pytest.raises(IntegrityError, match="too late"):
        table.append(-5, batch_df)


def test_lookups_push_down_month_and_bucket_filters(spark, tmp_path, capsys):
    def get_pushed_filters(df):
        df.explain("formatted")
        return " ".join(re.findall(r"PushedFilters: .*", capsys.readouterr().out))

    panel_table = KeyedTable(
        spark,
        str(tmp_path / "days"),
        DEMAND_PANEL,
        PANEL_KEY,
        zone=month_partition("sale_date"),
    )
    panel_table.replace(INITIAL_LOAD, make_panel_df(spark, {"a": range(100)}))
    matched_df = panel_table.lookup(make_panel_df(spark, {"a": [0]}, date(2010, 2, 1)))
    assert "EqualTo(_zone,201002)" in get_pushed_filters(matched_df)
    assert_rows_equal(matched_df, [("a", date(2010, 2, 1), 31.0)])

    stock_table = AppendTable(
        spark, str(tmp_path / "codes"), STOCK_SCHEMA, zone=hash_bucket("code")
    )
    stock_table.append(INITIAL_LOAD, make_stock_df(spark, a=1, b=2, c=3))
    candidates_df = stock_table.read_near(make_stock_df(spark, b=0, z=0))
    assert "In(_zone" in get_pushed_filters(candidates_df)
    assert_rows_equal(candidates_df, [("b", 2)])


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    shared_dir = spark.conf.get(
        runtime.CHECKPOINT_DIR_KEY, None
    ) or runtime.get_shared_dir(spark)
    first_dir = runtime.new_work_dir(spark, "job")
    second_dir = runtime.new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(shared_dir)


def test_cluster_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
