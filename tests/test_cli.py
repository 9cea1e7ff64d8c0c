from datetime import date

import pytest

from shelfcast import cli
from shelfcast.queries.catalog import render_sql
from shelfcast.sources.readers import table_path
from tests.support import assert_matches_sql


def test_parses_options_using_job_parameter_types():
    argv = [
        "backfill-panel",
        "in",
        "out",
        "--redo-months",
        "2011-01-01",
        "2011-03-01",
        "--months-per-write",
        "2",
    ]
    args = cli.build_parser().parse_args(argv)
    assert (args.redo_months, args.months_per_write) == (
        [date(2011, 1, 1), date(2011, 3, 1)],
        2,
    )


def test_passes_options_and_cleaning_rules_to_job(spark, awkward_dir, tmp_path, capsys):
    lines_path = table_path(awkward_dir, "invoice_lines")
    panel_path = str(tmp_path / "panel")
    cli.main(
        [
            "build-panel",
            lines_path,
            panel_path,
            "--products",
            "1",
            "--product-pattern",
            "POST",
            "--expected-rows",
            "-1",
        ]
    )
    assert {row.stock_code for row in spark.read.parquet(panel_path).collect()} == {
        "POST"
    }
    assert "POST" in capsys.readouterr().out


def test_failed_validation_prints_error_and_exits_nonzero(
    spark, awkward_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "load-transactions",
                table_path(awkward_dir, "invoice_lines"),
                str(tmp_path),
                "--expected-rows",
                "1",
            ]
        )
    assert exc_info.value.code == 1
    assert "rows instead of 1" in capsys.readouterr().err


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "weekday_demand", awkward_dir, "--output", str(tmp_path / "result")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        render_sql("weekday_demand"),
        awkward_dir,
    )
