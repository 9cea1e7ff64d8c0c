"""Customer value: recency, frequency and monetary (RFM) measures, and scores from 1 (worst) to 5 (best)."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import sale_date_column
from shelfcast.functions.numeric import round_to_cents
from shelfcast.functions.rules import line_revenue
from shelfcast.operators.ranking import add_rank_columns, tile
from shelfcast.operators.summaries import combine_summaries
from shelfcast.runtime import materialize

# Reference date for recency: the day after the sales history ends.
AS_OF = date(2011, 12, 10)
SCORE_LEVELS = 5
RFM_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary")


def customer_lines(demand: DataFrame) -> DataFrame:
    """Return the purchases of known customers with their ``revenue``. Guests are dropped before any shuffle."""
    identified_lines = demand.filter(F.col("customer_id").isNotNull())
    return identified_lines.select(
        "customer_id", "invoice", "invoice_ts", line_revenue().alias("revenue")
    )


def customer_measures(demand: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute the ``RFM_COLUMNS`` and unrounded ``revenue`` for each known customer."""
    return (
        customer_lines(demand)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(sale_date_column())).alias("recency_days"),
            F.count_distinct("invoice").alias("frequency"),
            round_to_cents(F.sum("revenue")).alias("monetary"),
            F.sum("revenue").alias("revenue"),
        )
    )


def quintile_scores(measures: DataFrame) -> DataFrame:
    """Score customers by equal-sized quintiles. Ties are broken by ID, so equal values may score differently."""
    return _score_by_rank(measures.select(*RFM_COLUMNS), _ranking_metrics())


def top_customers(scores: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` customers by total spend."""
    return scores.orderBy(F.desc("monetary"), "customer_id").limit(top_n)


def segment_sizes(measures: DataFrame) -> DataFrame:
    """Compute the customer count and revenue of each recency-frequency segment."""
    metrics = {
        score_name: metric
        for score_name, metric in _ranking_metrics().items()
        if score_name != "m_score"
    }
    global_window = Window.partitionBy()  # A single partition is safe: at most 25 rows.
    return (
        _score_by_rank(measures, metrics)
        .groupBy(*metrics)
        .agg(
            F.count("*").alias("customers"),
            round_to_cents(F.sum("revenue")).alias("revenue"),
            F.try_divide(
                F.sum("revenue"), F.sum(F.sum("revenue")).over(global_window)
            ).alias("revenue_share"),
        )
    )


def boundary_scores(measures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score customers against approximate quintile boundaries. This avoids a sort and gives ties the same score.

    The relative rank error of each boundary is at most ``1 / accuracy``.
    """
    measures = materialize(measures.select(*RFM_COLUMNS))
    metrics = _ranking_metrics()
    quantiles = [level / SCORE_LEVELS for level in range(1, SCORE_LEVELS)]
    boundaries = measures.agg(
        *(
            F.percentile_approx(metric, quantiles, accuracy).alias(f"{name}_cuts")
            for name, metric in metrics.items()
        )
    )

    def get_score(name: str) -> Column:
        return 1 + F.size(
            F.filter(f"{name}_cuts", lambda boundary: boundary < metrics[name])
        )

    return combine_summaries(measures, boundaries).select(
        *RFM_COLUMNS, *(get_score(name).alias(name) for name in metrics)
    )


def _ranking_metrics() -> dict[str, Column]:
    """Map each score to its ranking metric, where higher is better. Customers with null recency sort last."""
    return {
        "r_score": F.coalesce(-F.col("recency_days"), F.lit(float("inf"))),
        "f_score": F.col("frequency").cast("double"),
        "m_score": F.col("monetary"),
    }


def _score_by_rank(measures: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    return add_rank_columns(
        measures, "customer_id", metrics, partial(tile, tiles=SCORE_LEVELS)
    )
