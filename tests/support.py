"""Test data builders and row assertions that tolerate floating-point differences caused by summation order."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import DEMAND_PANEL, INVOICE_LINES, TABLES, Schema, to_ddl
from shelfcast.sources import sinks
from shelfcast.sources.files import SUCCESS_MARKER

NAN = float("nan")
FRIDAY = date(2010, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

Record = dict[str, object]


def line(**overrides: object) -> Record:
    """Build an invoice line from valid defaults, with optional field overrides."""
    return {
        "invoice": "700100",
        "stock_code": "20001",
        "description": "TEAPOT",
        "quantity": 2,
        "invoice_ts": datetime(2011, 3, 7, 10, 30),
        "price": 1.5,
        "customer_id": 1,
        "country": "Averland",
        **overrides,
    }


def make_arrival(arrival_id: int, batch_no: int = 1, **overrides: object) -> Record:
    """Build a feed message from arrival metadata and a ``line`` record."""
    return {
        "arrival_id": arrival_id,
        "batch_no": batch_no,
        "arrived_ts": datetime(2011, 3, 8),
        **line(**overrides),
    }


def make_panel_records(
    series: Mapping[str, Sequence[float]], start_date: date = FRIDAY
) -> list[Record]:
    """Build demand panel records from each product's daily quantities."""
    return [
        {
            "stock_code": stock_code,
            "sale_date": start_date + timedelta(offset),
            "quantity": float(quantity),
        }
        for stock_code, quantities in series.items()
        for offset, quantity in enumerate(quantities)
    ]


def make_df(
    spark: SparkSession, records: Iterable[Record], schema: Schema
) -> DataFrame:
    """Create a DataFrame from records with the given schema."""
    return spark.createDataFrame(_to_arrow_table(records, schema), to_ddl(schema))


def make_lines_df(spark: SparkSession, *records: Record) -> DataFrame:
    """Create a DataFrame of invoice lines."""
    return make_df(spark, records, INVOICE_LINES)


def make_panel_df(
    spark: SparkSession,
    series: Mapping[str, Sequence[float]],
    start_date: date = FRIDAY,
) -> DataFrame:
    """Create a demand panel DataFrame using ``make_panel_records``."""
    return make_df(spark, make_panel_records(series, start_date), DEMAND_PANEL)


def write_parquet(path: Path, records: Iterable[Record], schema: Schema) -> str:
    """Write records to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, schema), path)
    return str(path)


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query on the standard tables found in ``data_dir``, stored as Parquet files or directories."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.sql(query)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    expected = run_sql(query, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(result, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing doubles with a 1e-9 tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def column_values(df: DataFrame, column: str, order_by: str = "sale_date") -> list:
    """Collect a column's values, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet part files recursively. Spark names them randomly, so a rewrite changes the set."""
    return set(directory.rglob("part-*.parquet"))


@contextmanager
def stopped_at(path_ending: str, finished: bool = False) -> Iterator[None]:
    """Inject and expect a failure after the first write to a matching path, keeping the success marker only if ``finished``."""
    original_save = sinks.save

    def save_and_fail(df: DataFrame, path: str, *options: str) -> None:
        original_save(df, path, *options)
        if path.endswith(path_ending):
            if not finished:
                Path(path, SUCCESS_MARKER).unlink()
            raise InterruptedError("stopped by the test")

    with patch.object(sinks, "save", save_and_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _to_arrow_table(records: Iterable[Record], schema: Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(records),
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()),
    )


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
