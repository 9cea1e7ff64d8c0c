"""Utilities for combining single-row summary DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_summaries(df: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Add the columns of each summary to ``df`` using scalar subqueries. Each summary must have at most one row."""
    subqueries = {
        f"_part_{index}": summary.select(F.struct("*")).scalar()
        for index, summary in enumerate(summaries)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )
