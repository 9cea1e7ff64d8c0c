"""Readers that normalize column names and types and reject input that fails validation."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast import schemas
from shelfcast.errors import IntegrityError
from shelfcast.schemas import Schema, to_ddl
from shelfcast.sources import files

# Pass as ``expected_rows`` to skip the row count check.
ANY_ROW_COUNT = -1

_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
}
_FLOAT_TYPES = ("float", "double")
# Per-type sentinels that never occur in real data, used as defaults when a file is missing a column.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\\u0001absent\\u0001'",
    "int": "-2147480001",
    "bigint": "-9223372036854770001L",
    "double": "-1.2345678901E308D",
    "date": "DATE'9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9876-05-04 03:02:01'",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table in the data directory."""
    return files.join(data_dir, f"{table}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory with a declared schema, failing if a column is missing."""
    return _read_validated(spark, path, "parquet", schema, {})


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from the data directory."""
    return read_parquet(spark, table_path(data_dir, table), schemas.TABLES[table])


def read_arrived_files(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read individually delivered Parquet files, failing if any file is missing a column."""
    errors_df = (
        spark.read.schema(with_sentinel_defaults(schema))
        .parquet(path)
        .select(missing_column_message(schema).alias("fault"))
    )
    if error_row := errors_df.dropna().first():
        raise IntegrityError(error_row[0])
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def with_sentinel_defaults(schema: Schema) -> StructType:
    """Return the schema with sentinel defaults that distinguish a missing column from null values."""
    fields = zip(StructType.fromDDL(to_ddl(schema)), schema.values(), strict=True)
    return StructType(
        [
            StructField(
                f.name,
                f.dataType,
                True,
                {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]},
            )
            for f, dtype in fields
        ]
    )


def missing_column_message(schema: Schema) -> Column:
    """Return an error message naming the first column missing from a row's source file, or null if none is.

    Rows must be read with the schema from ``with_sentinel_defaults``.
    """
    first_missing = F.coalesce(
        *(
            F.when(F.col(name) == F.expr(_MISSING_COLUMN_SENTINELS[dtype]), name)
            for name, dtype in schema.items()
        )
    )
    return F.when(
        first_missing.isNotNull(),
        F.format_string(
            "%s lacks the column %s.", "_metadata.file_path", first_missing
        ),
    )


def read_invoice_lines(
    spark: SparkSession,
    path: str,
    *,
    expected_rows: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read raw invoice lines with canonical or export column names, dropping extra columns.

    A missing column or a fractional quantity or customer ID is an error. So is a row count other than
    ``expected_rows``, which catches truncated and duplicated deliveries. The count is required; pass
    ``ANY_ROW_COUNT`` to skip the check.
    """
    lines_df = _read_validated(
        spark, path, file_format, schemas.INVOICE_LINES, schemas.EXPORT_HEADERS
    )
    if expected_rows is None:
        raise IntegrityError(
            f"Give the expected row count of {path}, or {ANY_ROW_COUNT} to accept any."
        )
    if (
        expected_rows != ANY_ROW_COUNT
        and (actual_rows := lines_df.count()) != expected_rows
    ):
        raise IntegrityError(
            f"{path} holds {actual_rows} rows instead of {expected_rows}."
        )
    return lines_df


def read_stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read previously ingested invoice lines without checking the row count."""
    return read_invoice_lines(spark, path, expected_rows=ANY_ROW_COUNT)


def read_panel(
    spark: SparkSession, path: str, *, file_format: str = "parquet"
) -> DataFrame:
    """Read a stored daily panel as ``stock_code`` string, ``sale_date`` date and ``quantity`` double."""
    return _read_validated(
        spark, path, file_format, schemas.DEMAND_PANEL, schemas.PANEL_HEADERS
    )


def check_integrity(df: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Return the column and row count checks as a single row, for monitors that report instead of failing.

    ``is_intact`` is null (unknown) if all columns are present but no expected row count is given.
    """
    missing = _find_missing_columns(df, schemas.INVOICE_LINES, schemas.EXPORT_HEADERS)
    expected = F.lit(expected_rows).cast("bigint")
    return df.agg(
        expected.alias("expected_rows"),
        F.count("*").alias("actual_rows"),
        F.lit(",".join(missing)).alias("missing_columns"),
        (
            F.lit(not missing)
            & ((expected == ANY_ROW_COUNT) | (F.count("*") == expected))
        ).alias("is_intact"),
    )


def read_raw(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read a table with its source schema. Nanosecond timestamps have no Spark type, so they are read as longs."""
    reader = spark.read.format(file_format).options(
        **_FORMAT_OPTIONS.get(file_format, {})
    )
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    nanos_session = spark.newSession()
    nanos_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return reader.schema(nanos_session.read.parquet(path).schema).load(path)


def _read_validated(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: Schema,
    aliases: Mapping[str, str],
) -> DataFrame:
    # Reading with a declared schema would fill missing columns with nulls, so check the source columns first.
    raw_df = read_raw(spark, path, file_format)
    if missing := _find_missing_columns(raw_df, schema, aliases):
        raise IntegrityError(f"{path} lacks the columns {', '.join(missing)}.")
    source_types = dict(raw_df.dtypes)
    if schema.items() <= source_types.items():
        return spark.read.load(path, file_format, to_ddl(schema)).select(*schema)
    source_cols = {
        name: name if name in source_types else aliases[name] for name in schema
    }
    _require_whole_numbers(
        raw_df,
        [source for name, source in source_cols.items() if schema[name] == "bigint"],
        path,
    )
    return raw_df.select(
        *(
            _cast_column(source, source_types[source], schema[name]).alias(name)
            for name, source in source_cols.items()
        )
    )


def _find_missing_columns(
    df: DataFrame, schema: Schema, aliases: Mapping[str, str]
) -> list[str]:
    present = set(df.columns)
    return [
        name
        for name in schema
        if name not in present and aliases.get(name) not in present
    ]


def _require_whole_numbers(df: DataFrame, columns: list[str], path: str) -> None:
    """Reject numeric values that are not 64-bit integers, since a cast would silently truncate 0.5 to 0."""
    for name, dtype in df.select(columns).dtypes:
        if dtype.startswith((*_FLOAT_TYPES, "decimal")):
            value = F.col(name)
            is_whole = F.isnan(value) | value.eqNullSafe(value.try_cast("bigint"))
            if bad_row := df.select(value).filter(~is_whole).first():
                raise IntegrityError(
                    f"{name} in {path} holds {bad_row[0]}, which is not a whole number of 64 bits."
                )


def _cast_column(column: str, source_type: str, target_type: str) -> Column:
    value = F.col(column)
    if (source_type, target_type) == ("string", "bigint"):
        # Tools without nullable integers write whole numbers as "12346.0".
        value = F.regexp_replace(value, r"\.0\z", "")
    elif source_type in _FLOAT_TYPES and target_type not in _FLOAT_TYPES:
        value = F.nanvl(value, F.lit(None))
    elif source_type == "bigint" and target_type in ("timestamp_ntz", "date"):
        value = _nanos_to_timestamp(value)
    return value.cast(target_type)


def _nanos_to_timestamp(nanos: Column) -> Column:
    """Convert epoch nanoseconds to ``timestamp_ntz``, floored to microseconds, ignoring the session time zone."""
    micros = F.call_function("div", nanos, F.lit(1_000)) - (nanos % 1_000 < 0).cast(
        "int"
    )
    return (
        F.expr("TIMESTAMP_NTZ'1970-01-01'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )
