"""Run a Spark SQL script against temporary views of the panel and the raw invoice lines."""

import re
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ScriptError
from shelfcast.operators.cleaning import nullify_nan_prices
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.runtime import materialize
from shelfcast.schemas import EXPORT_HEADERS
from shelfcast.sources import files, sinks
from shelfcast.sources.readers import read_panel, read_stored_lines

STANDARD_REPORTS = str(Path(__file__).with_name("standard_reports.sql"))
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)


def register_views(spark: SparkSession, panel_path: str, lines_path: str) -> None:
    """Register the temp views ``panel`` (``stock_code``, ``d``, ``qty``) and ``raw`` (export column names)."""
    panel = read_panel(spark, panel_path)
    lines = read_stored_lines(spark, lines_path)
    panel.toDF("stock_code", "d", "qty").createOrReplaceTempView("panel")
    nullify_nan_prices(lines).toDF(*EXPORT_HEADERS.values()).createOrReplaceTempView(
        "raw"
    )


def run_sql(
    spark: SparkSession,
    panel_path: str,
    lines_path: str,
    report_dir: str,
    *,
    script_file: str = STANDARD_REPORTS,
) -> DataFrame:
    """Run a Spark SQL script against the ``panel`` and ``raw`` views and return its last result set.

    The result of statement n is written to ``statement_<n>``, with a ``row_no`` column that records the row order.
    Execution stops at the first failure with a ``ScriptError`` identifying the statement. The script runs in a
    separate session to isolate its temp views and configuration from other jobs.
    """
    session = _clone_session(spark)
    register_views(session, panel_path, lines_path)
    last_result = None
    for number, statement in enumerate(
        split_statements(Path(script_file).read_text(encoding="utf-8")), start=1
    ):
        path = files.join(report_dir, f"statement_{number}")
        sinks.validate_output_path(spark, path, panel_path, lines_path)
        try:
            if (result := session.sql(statement)).columns:
                last_result = sinks.write_table(_with_row_numbers(result), path)
        except (PySparkException, Py4JJavaError) as error:
            raise ScriptError(
                f"Statement {number} failed:\n{statement}\n{error}"
            ) from error
    if last_result is None:
        raise ScriptError(f"No statement of {script_file} has a result.")
    return last_result.orderBy("row_no")


def split_statements(script: str) -> list[str]:
    """Split a SQL script on semicolons outside quotes and comments."""
    return [
        part.strip()
        for part in _STATEMENT.findall(script)
        if re.sub(_COMMENT, "", part, flags=re.DOTALL).strip()
    ]


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _with_row_numbers(df: DataFrame) -> DataFrame:
    """Add a consecutive ``row_no``. Monotonic IDs follow partition order, so they preserve sorting but have gaps."""
    with_ids = materialize(
        df.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
    )
    return add_row_numbers(with_ids, ["id"]).select(
        F.col("position").alias("row_no"), "row.*"
    )
