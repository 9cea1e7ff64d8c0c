"""Test external table imports, mirror reconciliation and SQL script execution."""

from datetime import date

import pandas as pd
import pytest

from shelfcast.errors import IntegrityError, ScriptError
from shelfcast.operators import audit, grouping, sieves
from shelfcast.plans import ingest, sql_script
from shelfcast.queries.catalog import render_sql
from shelfcast.schemas import INVOICE_LINES
from shelfcast.sources.readers import read_table, table_path
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    line,
    make_lines_df,
    write_parquet,
)


@pytest.fixture
def view_paths(awkward_dir):
    return table_path(awkward_dir, "demand_panel"), table_path(
        awkward_dir, "invoice_lines"
    )


def test_import_validates_casts_and_summarizes_external_tables(spark, tmp_path):
    records = [
        line(),
        line(),
        line(
            invoice_ts=None,
            quantity=None,
            customer_id=None,
            stock_code=None,
            price=None,
        ),
    ]
    paths = (str(tmp_path / "lines.parquet"), str(tmp_path / "panel.parquet"))
    output_dir = tmp_path / "out"
    pd.DataFrame(records).to_parquet(paths[0])
    pd.DataFrame(
        {"StockCode": "a", "date": pd.to_datetime(["2011-03-07"]), "quantity": 4}
    ).to_parquet(paths[1])
    with pytest.raises(IntegrityError, match="expected row count"):
        ingest.import_tables(spark, *paths, str(output_dir))
    assert not output_dir.exists()

    totals_df = ingest.import_tables(spark, *paths, str(output_dir), expected_rows=3)

    day, ts = date(2011, 3, 7), line()["invoice_ts"]
    expected = [
        ("invoice_lines", day, 2, 4.0, 1, 1, ts, ts),
        ("invoice_lines", None, 1, 0.0, 0, 0, None, None),
    ]
    assert_rows_equal(
        totals_df, [*expected, ("demand_panel", day, 1, 4.0, 1, None, None, None)]
    )
    assert_rows_equal(
        read_table(spark, str(output_dir), "invoice_lines"),
        make_lines_df(spark, *records),
    )


def test_mirror_verification_requires_matching_count_for_every_line(spark, tmp_path):
    def verify(mirror, **options):
        source_path = write_parquet(
            tmp_path / "source.parquet",
            [line(), line(), line(price=NAN)],
            INVOICE_LINES,
        )
        mirror_path = write_parquet(tmp_path / "mirror.parquet", mirror, INVOICE_LINES)
        return ingest.verify_mirror(
            spark, source_path, mirror_path, str(tmp_path / "report"), **options
        )

    assert verify([line(price=None), line(), line()]).count() == 0
    drifted_records = [line(price=None), line(), line(country="averland")]
    with pytest.raises(IntegrityError, match="in 2 lines"):
        verify(drifted_records)
    drift_df = verify(drifted_records, report_only=True)
    assert_rows_equal(
        drift_df.select("country", "source_copies", "mirror_copies"),
        [("Averland", 2, 1), ("averland", 0, 1)],
    )
    summary = spark.read.json(str(tmp_path / "report" / "verdict")).first()
    assert (summary.source_rows, summary.mirror_rows, summary.is_identical) == (
        3,
        3,
        False,
    )


@pytest.fixture
def drift_of(spark, tmp_path):
    """Return a function that writes source and mirror tables and reports their mismatches."""

    def verify(source, mirror):
        source_path = write_parquet(tmp_path / "source.parquet", source, INVOICE_LINES)
        mirror_path = write_parquet(tmp_path / "mirror.parquet", mirror, INVOICE_LINES)
        return ingest.verify_mirror(
            spark, source_path, mirror_path, str(tmp_path / "report"), report_only=True
        )

    return verify


def test_mirror_verification_does_not_shuffle_matching_lines(drift_of, monkeypatch):
    shuffled_codes = []

    def record_shuffled_codes(df, together, aggregate):
        if "stock_code" in df.columns:
            shuffled_codes.extend(row.stock_code for row in df.collect())
        return grouping.aggregate_in_parts(df, together, aggregate)

    monkeypatch.setattr(audit, "aggregate_in_parts", record_shuffled_codes)
    order_lines = [line(stock_code=str(20_000 + index)) for index in range(30)]
    drift_df = drift_of([*order_lines, order_lines[0]], order_lines[:-1])
    assert_rows_equal(
        drift_df.select("stock_code", "source_copies", "mirror_copies"),
        [("20000", 2, 1), ("20029", 1, 0)],
    )
    assert sorted(shuffled_codes) == ["20000", "20000", "20000", "20029"]


@pytest.mark.parametrize("cramped", [False, True])
def test_edge_case_drift_matches_full_table_comparison(
    spark, drift_of, monkeypatch, cramped
):
    if cramped:
        monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)
        monkeypatch.setattr(sieves, "MAX_SIEVE_CELLS", 1)
    null_row = dict.fromkeys(INVOICE_LINES)
    matching_pairs = [
        (null_row, null_row),
        (line(price=NAN), line(price=None)),
        (line(price=0.0), line(price=-0.0)),
    ]
    # The corruption in these mirror rows is synthetic.
    mismatched_pairs = [
        ({**null_row, "quantity": 5}, {**null_row, "customer_id": 5}),
        (line(stock_code=None, description="20001"), line(description=None)),
        (line(country=""), line(country=None)),
        (line(description="TEAPOT "), line(description="teapot")),
    ]
    source, mirror = map(list, zip(*matching_pairs, *mismatched_pairs, strict=True))
    source += [
        *[line()] * 40,
        line(quantity=7, price=0.0),
        line(quantity=7, price=-0.0),
    ]
    mirror += [*[line()] * 38, line(quantity=7, price=-0.0)]
    drift_df = drift_of(source, mirror)
    assert drift_df.count() == 2 * len(mismatched_pairs) + 2
    assert_rows_equal(
        drift_df,
        audit.find_line_count_mismatches(
            make_lines_df(spark, *source), make_lines_df(spark, *mirror)
        ),
    )


@pytest.mark.parametrize(
    ("copies", "expected"), [((0, 0), []), ((2, 0), [(2, 0)]), ((0, 2), [(0, 2)])]
)
def test_mirror_verification_handles_empty_tables(drift_of, copies, expected):
    drift_df = drift_of(*([line()] * count for count in copies))
    assert_rows_equal(drift_df.select("source_copies", "mirror_copies"), expected)


def test_default_script_matches_reference_queries(
    spark, awkward_dir, view_paths, tmp_path
):
    sql_script.run_sql(spark, *view_paths, str(tmp_path))
    for statement_no, name in enumerate(
        ["weekday_demand", "monthly_trend", "cleaning_funnel"], start=1
    ):
        result_df = spark.read.parquet(str(tmp_path / f"statement_{statement_no}"))
        assert_matches_sql(result_df.drop("row_no"), render_sql(name), awkward_dir)


def test_script_result_preserves_order_across_partitions(
    spark, spark_settings, view_paths, tmp_path
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (script := tmp_path / "script.sql").write_text(
        "CREATE OR REPLACE TEMP VIEW days AS SELECT DISTINCT d FROM panel; -- it's a view; no result\n"
        "/* ; */ SELECT string(d) AS `day;`, 'a;b' AS note FROM days ORDER BY d DESC;\n-- the end"
    )
    rows = sql_script.run_sql(
        spark, *view_paths, str(tmp_path / "out"), script_file=str(script)
    ).collect()
    days = sorted({row["day;"] for row in rows}, reverse=True)
    assert rows == [(row_no, day, "a;b") for row_no, day in enumerate(days, start=1)]
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["statement_2"]


def test_script_reports_failing_statement_and_aborts(spark, view_paths, tmp_path):
    (script := tmp_path / "script.sql").write_text(
        "SELECT 1 AS one; SELECT nothing FROM raw; SELECT 3 AS three"
    )
    with pytest.raises(
        ScriptError, match="Statement 2 failed:\nSELECT nothing FROM raw"
    ):
        sql_script.run_sql(
            spark, *view_paths, str(tmp_path / "out"), script_file=str(script)
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["statement_1"]
