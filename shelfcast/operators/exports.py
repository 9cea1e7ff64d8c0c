"""Validate and parse the CSV exports from the order desks.

Each export file has one row in ``files`` and its raw text rows in ``lines``. Lines are validated
independently in any partition, so files of any size are supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import IntegrityError
from shelfcast.functions import csv_fields
from shelfcast.operators.cleaning import nullify_nan_prices
from shelfcast.operators.joins import lookup_join
from shelfcast.schemas import (
    EXPORT_HEADERS,
    EXPORT_LINES,
    INVOICE_LINES,
    LINE_COLUMNS,
    Schema,
)

ACCEPTED = "ok"
FILE_VALIDATION_RESULTS: Schema = {
    "file_id": "bigint",
    "expected_rows": "bigint",
    "actual_rows": "bigint",
    "missing_columns": "string",
    "status": "string",
}
TYPED_LINES: Schema = {"file_id": "bigint", "line_no": "bigint", **INVOICE_LINES}
REJECTED_LINES: Schema = {**EXPORT_LINES, "reason": "string"}

# Parsers for the non-string columns, in validation order.
_PARSERS = {
    "quantity": csv_fields.parse_integer,
    "invoice_ts": csv_fields.parse_timestamp,
    "price": csv_fields.parse_decimal,
    "customer_id": csv_fields.parse_identifier,
}


def verify_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``FILE_VALIDATION_RESULTS`` columns for every file, including files that appear only in ``lines``."""
    row_counts = lines.groupBy("file_id").agg(F.count("*").alias("actual_rows"))
    header = F.split(F.coalesce("header_line", F.lit("")), ",")
    missing_columns = F.array_join(
        F.array_except(F.lit(list(EXPORT_HEADERS.values())), header), ","
    )
    status = (
        F.when(F.col("missing_columns").isNull(), "unlisted")
        .when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("expected_rows").isNull(), "no_count")
        .when(F.col("expected_rows") != F.col("actual_rows"), "count_mismatch")
        .otherwise(ACCEPTED)
    )
    return (
        files.withColumn("missing_columns", missing_columns)
        .join(row_counts, "file_id", "full")
        .fillna({"actual_rows": 0})
        .withColumn("status", status)
    )


def accepted_files(file_results: DataFrame) -> DataFrame:
    """Return the files that passed ``verify_files``."""
    return file_results.filter(F.col("status") == ACCEPTED)


def refused_files(file_results: DataFrame) -> DataFrame:
    """Return the files that failed ``verify_files``."""
    return file_results.filter(F.col("status") != ACCEPTED)


def require_all_accepted(file_results: DataFrame) -> None:
    """Raise an ``IntegrityError`` naming the first rejected file if any file failed validation."""
    count, first = (
        refused_files(file_results)
        .agg(F.count("*"), F.min(F.struct("file_id", "status")))
        .first()
    )
    if count:
        raise IntegrityError(
            f"{count} export files were refused, first {first.file_id}: {first.status}."
        )


def validate_lines(file_results: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add a rejection ``reason``, which is null for valid lines.

    ``file_results`` is the materialized output of ``verify_files``. Only rejected lines retain their raw text.
    """
    raw_values = {
        name: F.get("texts", index) for index, name in enumerate(EXPORT_HEADERS)
    }
    values = raw_values | {
        name: parse(raw_values[name]) for name, parse in _PARSERS.items()
    }
    reason = F.coalesce(
        F.when(F.col("width").isNull(), "file"),
        F.when(~F.col("is_whole"), "shape"),
        *(
            F.when(
                raw_values[name].isNotNull() & F.col(name).isNull(),
                EXPORT_HEADERS[name],
            )
            for name in _PARSERS
        ),
    )
    parsed = _with_columns_no_inline(
        _split_lines(accepted_files(file_results), lines), **values
    ).withColumn("reason", reason)
    parsed = parsed.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )
    return nullify_nan_prices(parsed).select(*EXPORT_LINES, *LINE_COLUMNS, "reason")


def select_valid_lines(line_results: DataFrame) -> DataFrame:
    """Return the typed invoice lines that passed ``validate_lines``."""
    return line_results.filter(F.col("reason").isNull()).select(*TYPED_LINES)


def broken_lines(line_results: DataFrame) -> DataFrame:
    """Return the lines that failed ``validate_lines``, with their raw text unchanged."""
    return line_results.filter(F.col("reason").isNotNull()).select(*REJECTED_LINES)


def _split_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the eight raw values (``texts``), header field count (``width``) and well-formed flag (``is_whole``)."""
    header = F.split("header_line", ",")
    indices = F.array(
        *(
            (F.array_position(header, name) - 1).cast("int")
            for name in EXPORT_HEADERS.values()
        )
    )
    layouts = files.select(
        "file_id", F.size(header).alias("width"), indices.alias("places")
    )

    line, fields = F.col("line_text"), F.col("fields")
    accepted_fields = F.when(F.col("width").isNotNull(), csv_fields.split_fields(line))
    tokenized = _with_columns_no_inline(
        lookup_join(lines, layouts, ["file_id"], "left"), fields=accepted_fields
    )
    return _with_columns_no_inline(
        tokenized,
        is_whole=csv_fields.is_fully_parsed(fields, line)
        & (F.size(fields) == F.col("width")),
        texts=F.transform(
            "places", lambda index: csv_fields.unquote_field(F.get(fields, index))
        ),
    )


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, which prevents later filters from inlining them."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
