"""Lightweight per-product models, each evaluated on the holdout.

Spark shuffles the panel once and aggregates each product into one row, whose size is bounded by the number of
days. Models that need NumPy are fitted on a whole Arrow batch of products at a time.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import is_saturday
from shelfcast.functions.history import (
    SEASON,
    array_mean,
    lag_quantity,
    rolling_mean,
    quantities_by_date,
)
from shelfcast.functions.numeric import clip_at_zero, sum_where
from shelfcast.operators.baselines import ERROR_DECIMALS
from shelfcast.operators.spans import Span

LEVEL_WEIGHTS = (0.05, 0.1, 0.2, 0.4)


def croston(panel: DataFrame, holdout: Span, alpha: float = 0.1) -> DataFrame:
    """Forecast with Croston's method (1972): smoothed demand size divided by smoothed inter-demand interval."""

    def make_state(size: Column, interval: Column, position: Column) -> Column:
        return F.struct(
            size.alias("size"), interval.alias("interval"), position.alias("position")
        )

    def update_state(state: Column, sale: Column) -> Column:
        return make_state(
            (1 - alpha) * state["size"] + alpha * sale["size"],
            (1 - alpha) * state["interval"]
            + alpha * (sale["position"] - state["position"]),
            sale["position"],
        )

    days = F.transform(
        quantities_by_date(holdout.follows()),
        lambda quantity, index: make_state(quantity, index + 1.0, index + 1),
    )
    series = panel.groupBy("stock_code").agg(
        F.filter(days, lambda day: day["size"] > 0).alias("sales"),
        quantities_by_date(holdout.covers()).alias("actuals"),
    )
    final_state = F.aggregate(
        F.slice("sales", 2, F.size("sales")), F.get("sales", 0), update_state
    )
    return (
        series.withColumn("final", final_state)
        .withColumn(
            "pred_qty",
            F.coalesce(F.col("final.size") / F.col("final.interval"), F.lit(0.0)),
        )
        .select(
            "stock_code",
            F.col("final.size").alias("demand_size"),
            F.col("final.interval").alias("demand_interval"),
            "pred_qty",
            array_mean(
                F.transform("actuals", lambda actual: F.abs(actual - F.col("pred_qty")))
            ).alias("holdout_mae"),
        )
    )


def seasonal_smoothing(
    panel: DataFrame,
    holdout: Span,
    level_weights: Sequence[float] = LEVEL_WEIGHTS,
    offset_weight: float = 0.1,
    season: int = SEASON,
) -> DataFrame:
    """Fit exponential smoothing with additive weekday seasonality, tuning ``alpha`` per product on training rows."""
    alphas = np.array(sorted(level_weights))

    @F.pandas_udf("alpha double, train_mae double, holdout_mae double")
    def fit(quantities: pd.Series, train_rows: pd.Series) -> pd.DataFrame:
        lengths = quantities.map(len).to_numpy()
        cutoffs = train_rows.to_numpy()
        actuals = np.stack(
            [np.pad(row, (0, lengths.max() - len(row))) for row in quantities], axis=1
        )
        # Vectorised over alphas (rows) and products (columns), so only the days need a loop.
        level = np.tile(actuals[:season].mean(axis=0), (len(alphas), 1))
        offsets = actuals[:season, np.newaxis] - level
        train_error = np.zeros_like(level)
        holdout_error = np.zeros_like(level)
        for day in range(season, len(actuals)):
            forecast = level + offsets[day % season]
            abs_error = np.abs(actuals[day] - np.maximum(forecast, 0))
            train_error += abs_error * (day < cutoffs)
            holdout_error += abs_error * ((day >= cutoffs) & (day < lengths))
            level += alphas[:, np.newaxis] * (actuals[day] - forecast)
            offsets[day % season] += offset_weight * (actuals[day] - forecast)
        train_mae = (train_error / (cutoffs - season)).round(ERROR_DECIMALS)
        holdout_mae = (
            holdout_error / np.where(lengths > cutoffs, lengths - cutoffs, np.nan)
        ).round(ERROR_DECIMALS)
        best = train_mae.argmin(axis=0), np.arange(len(lengths))
        return pd.DataFrame(
            {
                "alpha": alphas[best[0]],
                "train_mae": train_mae[best],
                "holdout_mae": holdout_mae[best],
            }
        )

    series = panel.groupBy("stock_code").agg(
        quantities_by_date(F.col("sale_date") <= holdout.last).alias("quantities"),
        F.count_if(holdout.follows()).alias("train_rows"),
    )
    return (
        series.filter(F.col("train_rows") > season)
        .select("stock_code", fit("quantities", "train_rows").alias("fit"))
        .select("stock_code", "fit.*")
    )


def ridge_regression(
    panel: DataFrame, holdout: Span, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression per product on the 7-day lag, the 28-day rolling mean and a Saturday indicator.

    Spark aggregates the normal equations for each product; NumPy only solves the resulting 4-by-4 systems.
    """
    terms = {
        "intercept": F.lit(1.0),
        "coef_lag_7": lag_quantity(7),
        "coef_roll_28": rolling_mean(28),
        "coef_saturday": is_saturday().cast("double"),
    }
    num_terms = len(terms)

    @F.pandas_udf("array<double>")
    def solve(cross_products: pd.Series, moments: pd.Series) -> pd.Series:
        systems = np.stack(cross_products).reshape(
            -1, num_terms, num_terms
        ) + penalty * np.eye(num_terms)
        return pd.Series(
            list(np.linalg.solve(systems, np.stack(moments)[..., np.newaxis])[..., 0])
        )

    def absolute_error(day: Column) -> Column:
        prediction = sum(
            F.col("weights")[index] * day[term] for index, term in enumerate(terms)
        )
        return F.abs(day["quantity"] - clip_at_zero(prediction))

    is_train = holdout.follows()
    features = [F.col(term) for term in terms]
    normal_equations = (
        panel.withColumns(terms)
        .dropna(subset=list(terms))
        .groupBy("stock_code")
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.array(
                *(sum_where(is_train, x * y) for x in features for y in features)
            ).alias("cross_products"),
            F.array(
                *(sum_where(is_train, x * F.col("quantity")) for x in features)
            ).alias("moments"),
            F.collect_list(
                F.when(holdout.covers(), F.struct("quantity", *terms))
            ).alias("holdout_days"),
        )
    )
    return (
        normal_equations.filter(F.col("train_rows") > 0)
        .withColumn("weights", solve("cross_products", "moments"))
        .select(
            "stock_code",
            "train_rows",
            *(F.col("weights")[index].alias(term) for index, term in enumerate(terms)),
            array_mean(F.transform("holdout_days", absolute_error)).alias(
                "holdout_mae"
            ),
        )
    )
