"""Strict CSV field parsing.

Spark's CSV reader assumes the same column order for all files, accepts unclosed quotes and trims numbers.
Each export has its own header and malformed lines must be reported, so these expressions validate the raw
text instead. Each ``parse_*`` function returns null unless the text matches its format exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a field and its comma at the end of the previous match. Possessive to avoid backtracking on long fields.
_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,"]*+),'
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first field with malformed quoting."""
    quoted_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check whether ``split_fields`` consumed the entire line, meaning that its quoting is valid."""
    return F.array_join(fields, ",") == line


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return _if_matches(text, _INTEGER).try_cast("bigint")


def parse_identifier(text: Column) -> Column:
    """Parse a 64-bit integer id, allowing the trailing ``.0`` that spreadsheets may add."""
    return F.substring_index(
        _if_matches(text, rf"{_INTEGER}(?:\.0)?"), ".", 1
    ).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional decimal point, or NaN, as a double."""
    return _if_matches(text, f"{_DECIMAL}|NaN").try_cast("double")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` date and time as a timezone-naive timestamp."""
    return _if_matches(text, _TIMESTAMP).try_cast("timestamp_ntz")


def _if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)
