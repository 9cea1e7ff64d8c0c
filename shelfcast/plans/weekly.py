"""Weekly job: ingest new invoice lines, forecast next week for the top products, and score earlier forecasts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.history import SEASON
from shelfcast.functions.rules import STANDARD_RULES, CleaningRules
from shelfcast.models.boosted import DEFAULT_BOOSTING, BoostedModel, BoostingParams
from shelfcast.models.horizon import boosted_horizon_forecast
from shelfcast.models.inputs import TrainingSet
from shelfcast.operators.evaluation import forecast_errors
from shelfcast.operators.panel import (
    TOP_PRODUCTS,
    daily_demand_partitioned,
    fill_calendar,
    filter_top_products,
)
from shelfcast.operators.spans import EMPTY_SPAN, Span, get_date_span
from shelfcast.plans.incremental import DAILY_SUMS
from shelfcast.plans.intake import BatchIngestor
from shelfcast.runtime import materialize, run_concurrently
from shelfcast.schemas import PANEL_KEY, Schema, to_ddl
from shelfcast.sources import files, sinks
from shelfcast.sources.batch_tables import INITIAL_LOAD, AppendTable

ISSUED_FORECASTS: Schema = {
    "batch_no": "int",
    "stock_code": "string",
    "forecast_date": "date",
    "pred_baseline": "double",
    "pred_model": "double",
}


def forecast_weekly(
    spark: SparkSession,
    history_path: str,
    arrivals_path: str,
    table_dir: str,
    *,
    products: int = TOP_PRODUCTS,
    params: BoostingParams = DEFAULT_BOOSTING,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Retrain after each incoming batch and forecast the next seven days for the top products.

    A batch's forecast origin is its latest arrival date. Its forecasts use only the lines available as of that batch
    and are written once to the append-only ``forecasts`` table. ``batch_errors`` is recomputed on every run because
    late-arriving lines change the actuals. Returns all forecasts with actual demand as ``y_true``, which is null
    after the latest origin.
    """
    ingestor = BatchIngestor(spark, history_path, arrivals_path, table_dir, rules)
    demand_table = AppendTable(
        spark,
        files.join(table_dir, "demand_by_batch"),
        {**DAILY_SUMS, "batch_no": "bigint"},
    )
    forecast_table = AppendTable(
        spark, files.join(table_dir, "forecasts"), ISSUED_FORECASTS
    )
    origins = dict(
        ingestor.arrivals.groupBy("batch_no")
        .agg(F.max("arrived_ts").cast("date"))
        .collect()
    )

    def append_demand(batch: int) -> None:
        daily = daily_demand_partitioned(ingestor.lines.read([batch]))
        demand_table.append(
            batch, daily.withColumn("batch_no", F.lit(batch).cast("bigint"))
        )

    def forecast(batch: int) -> DataFrame:
        snapshot = demand_table.read().filter(F.col("batch_no") <= batch)
        return _forecast_next_week(
            snapshot, origins[batch], products, params
        ).withColumn("batch_no", F.lit(batch))

    pending = [
        batch.number for batch in ingestor.merge_after(forecast_table.last_batch())
    ]
    aggregated = demand_table.finished_batches()
    run_concurrently(
        spark,
        *(
            partial(append_demand, batch)
            for batch in (INITIAL_LOAD, *pending)
            if batch not in aggregated
        ),
    )
    demand_table.compact()
    for batch, forecasts in zip(
        pending,
        run_concurrently(spark, *(partial(forecast, batch) for batch in pending)),
        strict=True,
    ):
        forecast_table.append_next(batch, forecasts)

    scored = materialize(
        _with_actuals(
            forecast_table.read(),
            demand_table.read(),
            max(origins.values(), default=date.min),
        )
    )
    errors = (
        scored.dropna(subset="y_true")
        .groupBy("batch_no")
        .agg(F.count("*").alias("points"), *forecast_errors())
    )
    sinks.save(errors, files.join(table_dir, "batch_errors"))
    return scored


def _forecast_next_week(
    demand: DataFrame, origin: date, products: int, params: BoostingParams
) -> DataFrame:
    sale_date = F.col("sale_date")
    history = demand.filter(sale_date.isNull() | (sale_date <= origin))
    daily = materialize(
        filter_top_products(history, products)
        .groupBy(*PANEL_KEY)
        .agg(F.sum("quantity").alias("quantity"))
    )
    if daily.isEmpty():
        return demand.sparkSession.createDataFrame([], to_ddl(ISSUED_FORECASTS))
    sales_span = get_date_span(daily)
    panel = materialize(
        fill_calendar(
            daily,
            Span(origin if sales_span == EMPTY_SPAN else sales_span.first, origin),
        )
    )
    forecasts = boosted_horizon_forecast(
        panel, BoostedModel.fit(TrainingSet.from_panel(panel), params), SEASON
    )
    baseline = panel.select("stock_code", F.date_add(sale_date, SEASON), "quantity")
    join_keys = ["stock_code", "forecast_date"]
    return materialize(
        forecasts.join(
            baseline.toDF(*join_keys, "pred_baseline"), join_keys, "left"
        ).fillna(0.0, "pred_baseline")
    )


def _with_actuals(
    forecasts: DataFrame, demand: DataFrame, latest_origin: date
) -> DataFrame:
    forecast_span = get_date_span(forecasts, "forecast_date", "forecast_date")
    grouped = demand.filter(forecast_span.covers()).groupBy(
        "stock_code", F.col("sale_date").alias("forecast_date")
    )
    actual = F.when(
        F.col("forecast_date") <= latest_origin,
        F.coalesce("quantity", F.lit(0)).cast("double"),
    )
    joined = forecasts.join(
        grouped.agg(F.sum("quantity").alias("quantity")),
        ["stock_code", "forecast_date"],
        "left",
    )
    return joined.select(*ISSUED_FORECASTS, actual.alias("y_true"))
