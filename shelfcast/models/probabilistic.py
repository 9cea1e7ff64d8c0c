"""Probabilistic forecasts: demand quantiles and the probability of a sale.

Both use random forests, whose trees MLlib trains in parallel in a few passes over the training rows.
"""

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import round_for_comparison, share_where
from shelfcast.models.inputs import TrainingSet, encode
from shelfcast.operators.features import build_features_for_span
from shelfcast.operators.ranking import grouped_quantile
from shelfcast.operators.spans import Span
from shelfcast.schemas import PANEL_KEY


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. Bootstrapping is off; trees differ by feature subsampling at each split."""

    trees: int = 5
    max_depth: int = 8
    min_leaf_rows: int = 200
    column_sample: float = 0.6
    seed: int = 42

    def learner(self) -> RandomForestRegressor:
        """Build an MLlib estimator with these hyperparameters."""
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.column_sample)),
            bootstrap=False,
            seed=self.seed,
        )


DEFAULT_FOREST = ForestParams()
# Demand is binned in 2% steps, which limits each leaf to a few hundred distinct values regardless of row count.
_QUANTILE_STEP = 0.02


def quantile_forecast(
    panel: DataFrame,
    holdout: Span,
    quantile: float = 0.9,
    params: ForestParams = DEFAULT_FOREST,
) -> DataFrame:
    """Forecast the given ``quantile`` of demand for each holdout row.

    Based on Meinshausen, "Quantile Regression Forests" (2006): the trees group similar days, each leaf takes
    the quantile of its training rows, and a row's forecast is the mean over its leaves. The product's empirical
    training quantile is included as a baseline. Column names include the percentile, as in ``pred_p90``.
    """
    suffix = f"p{round(quantile * 100)}"
    train_panel = panel.filter(holdout.follows())
    training_set = TrainingSet.from_panel(train_panel)
    # The square-root transform separates high- and low-demand days without overfitting to single bulk orders.
    labelled = training_set.examples.withColumn("label", F.sqrt("multiple"))
    forest = params.learner().setWeightCol("unit").setLeafCol("leaves").fit(labelled)

    def assign_leaves(df: DataFrame, *columns: str) -> DataFrame:
        return forest.transform(df).select(
            *columns, F.posexplode(vector_to_array("leaves")).alias("tree", "leaf")
        )

    binned = training_set.examples.withColumn(
        "step", F.ceil(F.log1p("multiple") / _QUANTILE_STEP)
    )
    leaf_quantiles = grouped_quantile(
        assign_leaves(binned, "step"), ["tree", "leaf"], "step", quantile
    )
    forecasts = (
        assign_leaves(
            encode(build_features_for_span(panel, holdout), training_set.encoding),
            *PANEL_KEY,
            "quantity",
            "unit",
        )
        # Small enough to broadcast: at most trees * 2 ** max_depth rows.
        .join(F.broadcast(leaf_quantiles), ["tree", "leaf"])
        .groupBy(*PANEL_KEY, F.col("quantity").alias("y_true"))
        .agg(
            F.avg(F.expm1(F.col("quantile") * _QUANTILE_STEP) * F.col("unit")).alias(
                f"pred_{suffix}"
            )
        )
    )
    quantile_rank = F.ceil(round_for_comparison(F.count("*") * quantile)).cast("int")
    naive = train_panel.groupBy("stock_code").agg(
        F.element_at(F.sort_array(F.collect_list("quantity")), quantile_rank).alias(
            f"naive_{suffix}"
        )
    )
    return forecasts.join(naive, "stock_code", "left").select(
        *PANEL_KEY, "y_true", f"naive_{suffix}", f"pred_{suffix}"
    )


def sale_probability(
    panel: DataFrame, holdout: Span, params: ForestParams = DEFAULT_FOREST
) -> DataFrame:
    """Predict the probability of a sale for each holdout row, with the product's training sale rate as a baseline.

    A regression forest is fitted to the binary label, where squared error gives the same splits as Gini impurity.
    MLlib's classifier would merge sibling leaves that predict the same class, losing their separate probabilities.
    """
    train_panel = panel.filter(holdout.follows())
    training_set = TrainingSet.from_panel(train_panel)
    forest = params.learner().fit(
        training_set.examples.withColumn(
            "label", (F.col("multiple") > 0).cast("double")
        )
    )

    has_sale = F.col("quantity") > 0
    base_rates = train_panel.groupBy("stock_code").agg(
        share_where(has_sale).alias("train_rate")
    )
    return (
        forest.transform(
            encode(build_features_for_span(panel, holdout), training_set.encoding)
        )
        .join(base_rates, "stock_code", "left")
        .select(
            *PANEL_KEY,
            has_sale.cast("int").alias("sold"),
            "train_rate",
            F.col("prediction").alias("p_sale"),
        )
    )
