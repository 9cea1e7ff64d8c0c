"""Tests for CSV export validation and ingestion. The malformed records in this module are synthetic."""

import csv
import io
import random

import pytest

from shelfcast.errors import IntegrityError
from shelfcast.operators import exports
from shelfcast.plans import ingest
from shelfcast.schemas import EXPORT_FILES, EXPORT_LINES, LINE_COLUMNS
from shelfcast.sources.readers import read_table, table_path
from tests.awkward_tables import HEADER
from tests.support import assert_rows_equal, column_values, make_df, line, make_lines_df


def text(
    quantity="2",
    time="2011-03-07 10:30:00",
    price="1.5",
    customer="1",
    description="TEAPOT",
):
    return f"700100,20001,{description},{quantity},{time},{price},{customer},Averland"


def validate_export_lines(spark, csv_lines):
    files = make_df(
        spark,
        [{"file_id": 1, "header_line": HEADER, "expected_rows": len(csv_lines)}],
        EXPORT_FILES,
    )
    lines = make_df(
        spark,
        [{"file_id": 1, "line_no": n, "line_text": t} for n, t in enumerate(csv_lines)],
        EXPORT_LINES,
    )
    return exports.validate_lines(exports.verify_files(files, lines), lines)


def test_validation_reports_first_failure_reason_per_line(spark):
    expected = {
        text(): None,
        text(quantity='""', time="", price="NaN", customer="12.0"): None,
        text(quantity="-9223372036854775808", price="3"): None,
        "": "shape",
        text() + ",": "shape",
        text(description='"OPEN'): "shape",
        text(description='"SHUT"TOO EARLY'): "shape",
        HEADER: "Quantity",
        text(quantity="2.0"): "Quantity",
        text(quantity=" 2"): "Quantity",
        text(quantity="２"): "Quantity",
        text(quantity="9223372036854775808"): "Quantity",
        text(time="2011-02-29 10:30:00", price="tbc"): "InvoiceDate",
        text(time="2011-03-07 10:30:60"): "InvoiceDate",
        text(time="2011-03-07T10:30:00"): "InvoiceDate",
        text(time="2011-03-07"): "InvoiceDate",
        text(price="1e3"): "Price",
        text(price="Infinity"): "Price",
        text(price='"1,5"', customer="guest"): "Price",
        text(customer="12.00"): "CustomerID",
    }
    assert (
        dict(
            zip(
                expected,
                column_values(
                    validate_export_lines(spark, list(expected)), "reason", "line_no"
                ),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip_preserves_records(spark, quoting):
    rng = random.Random(3)

    def make_random_text(length):
        return (
            "".join(rng.choices(['"', '"', ",", " ", "\\", "é", "😀", "a"], k=length))
            or None
        )

    records = [
        line(
            invoice=make_random_text(n % 4),
            description=make_random_text(n),
            country=make_random_text(n % 3),
        )
        for n in [*range(60), 40_000]
    ]
    buffer = io.StringIO()
    csv.DictWriter(buffer, LINE_COLUMNS, quoting=quoting).writerows(records)
    loaded = exports.select_valid_lines(
        validate_export_lines(spark, buffer.getvalue().splitlines())
    )
    assert_rows_equal(loaded.select(*LINE_COLUMNS), make_lines_df(spark, *records))


def test_each_line_is_loaded_or_quarantined_exactly_once_across_reruns(
    spark, awkward_dir, tmp_path
):
    paths = table_path(awkward_dir, "export_files"), table_path(
        awkward_dir, "export_lines"
    )
    for _ in range(2):
        loaded = ingest.ingest_exports(spark, *paths, str(tmp_path))
    quarantined, rejected_files = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("broken_lines", "refused_files")
    )

    key_cols = ["file_id", "line_no"]
    source_lines = read_table(spark, awkward_dir, "export_lines")
    assert_rows_equal(
        loaded.select(key_cols).union(quarantined.select(key_cols)),
        source_lines.select(key_cols),
    )
    assert {row.status for row in rejected_files.collect()} == {
        "unlisted",
        "missing_columns",
        "no_count",
        "count_mismatch",
    }


def test_strict_verification_reports_first_rejected_file(spark, awkward_dir):
    paths = table_path(awkward_dir, "export_files"), table_path(
        awkward_dir, "export_lines"
    )
    with pytest.raises(
        IntegrityError, match="5 export files were refused, first 3: count_mismatch"
    ):
        ingest.verify_exports(spark, *paths, strict=True)
