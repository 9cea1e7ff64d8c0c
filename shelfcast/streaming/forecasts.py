"""Streaming feature computation, model scoring and forecast evaluation over daily panel rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_features
from shelfcast.functions.history import LOOKBACK_DAYS, SEASON, next_day_features
from shelfcast.models.boosted import (
    DEFAULT_BOOSTING,
    BoostedModel,
    BoostingParams,
    fit_before,
)
from shelfcast.operators import forecast_log
from shelfcast.operators.features import (
    NEXT_DAY_FEATURES,
    RECENT_DAYS,
    collect_days_desc,
    collect_recent_days,
    explode_recent_days,
)
from shelfcast.operators.spans import Span, get_date_span
from shelfcast.runtime import cached, run_concurrently
from shelfcast.schemas import DEMAND_PANEL, FORECAST_LOG, Schema
from shelfcast.sources import files
from shelfcast.sources.batch_tables import INITIAL_LOAD, AppendTable, KeyedTable
from shelfcast.sources.readers import read_panel
from shelfcast.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_file_stream,
    run_stream,
)

NEXT_DAY_FORECASTS: Schema = {
    "stock_code": "string",
    "forecast_date": "date",
    "pred_baseline": "double",
    "pred_model": "double",
}
DAILY_ERRORS: Schema = {
    "sale_date": "date",
    "points": "bigint",
    "actual_qty": "double",
    "forecast_qty": "double",
    "mae": "double",
}


def stream_lag_features(
    spark: SparkSession,
    feed_path: str,
    job_dir: str,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert each product's lags and rolling means for the day after its latest sale date into ``features``.

    Each row also stores the product's 28 most recent days, which is enough history to process subsequent
    rows even if they arrive out of order.
    """
    table = KeyedTable(
        spark,
        files.join(job_dir, "features"),
        {**NEXT_DAY_FEATURES, **RECENT_DAYS},
        ["stock_code"],
    )
    features = {
        "next_date": F.date_add(F.col("recent")[0]["sale_date"], 1),
        **next_day_features(F.col("recent.quantity")),
    }

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        history = explode_recent_days(
            table.lookup(batch_df.select("stock_code").distinct())
        )
        table.upsert(
            batch_id,
            collect_recent_days(batch_df.unionByName(history)).withColumns(features),
        )

    run_stream(
        read_file_stream(spark, feed_path, DEMAND_PANEL, pace),
        write_batch,
        job_dir,
        pace,
    )
    return table.read().select(*NEXT_DAY_FEATURES)


def stream_model_scoring(
    spark: SparkSession,
    panel_path: str,
    feed_path: str,
    job_dir: str,
    first_day: date,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Append a next-day forecast to ``forecasts`` for each feed row dated ``first_day`` or later.

    The model is trained once on the panel before ``first_day`` and saved to ``model``; every run scores with
    the saved model. Each product's dates must arrive in order across batches. Rows that are not newer than
    the product's latest date can no longer be scored and are written to ``out_of_order``.
    """
    model_path = files.join(job_dir, "model")
    history_table = KeyedTable(
        spark, files.join(job_dir, "history"), RECENT_DAYS, ["stock_code"]
    )
    forecasts_table = AppendTable(
        spark, files.join(job_dir, "forecasts"), NEXT_DAY_FORECASTS
    )
    out_of_order_table = AppendTable(
        spark, files.join(job_dir, "out_of_order"), DEMAND_PANEL
    )

    if not files.has_success_marker(spark, model_path):
        panel = read_panel(spark, panel_path)
        start_span = Span(first_day, first_day)
        history_table.replace(
            INITIAL_LOAD,
            collect_recent_days(
                panel.filter(start_span.preceding(LOOKBACK_DAYS).covers())
            ),
        )
        fit_before(panel, start_span, params).save(model_path)
    model = BoostedModel.load(spark, model_path)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        incoming = batch_df.groupBy("stock_code").agg(
            collect_days_desc().alias("arrived")
        )
        with cached(
            _extend_timelines(incoming, history_table.lookup(incoming))
        ) as timelines:
            stale_days = F.slice("arrived", F.col("new_days") + 1, F.size("arrived"))
            run_concurrently(
                spark,
                lambda: forecasts_table.append_next(
                    batch_id, _forecast_after_new_days(timelines, model)
                ),
                lambda: out_of_order_table.append_next(
                    batch_id, timelines.select("stock_code", F.inline(stale_days))
                ),
            )
            # Update the history last so that a retried batch is scored from the same history.
            history_table.upsert(
                batch_id,
                timelines.withColumn("recent", F.slice("timeline", 1, LOOKBACK_DAYS)),
            )

    feed = read_file_stream(spark, feed_path, DEMAND_PANEL, pace).filter(
        F.col("sale_date") >= first_day
    )
    run_stream(feed, write_batch, job_dir, pace)
    return forecasts_table.read()


def stream_forecast_errors(
    spark: SparkSession,
    actuals_path: str,
    log_path: str,
    job_dir: str,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert daily forecast accuracy into ``daily_errors`` from streams of actuals and forecasts.

    Either side may arrive first and forecasts may be revised at any time. A stream-stream join cannot retract
    its output, so both sides are persisted and each batch recomputes the affected dates.
    """
    actuals_feed = read_file_stream(spark, actuals_path, DEMAND_PANEL, pace)
    forecasts_feed = forecast_log.select_valid_forecasts(
        read_file_stream(spark, log_path, FORECAST_LOG, pace)
    )
    actuals_table = AppendTable(spark, files.join(job_dir, "actuals"), DEMAND_PANEL)
    forecasts_table = AppendTable(
        spark, files.join(job_dir, "entries"), dict(forecasts_feed.dtypes)
    )
    errors_table = KeyedTable(
        spark, files.join(job_dir, "daily_errors"), DAILY_ERRORS, ["sale_date"]
    )
    is_forecast = F.col("forecast_id").isNotNull()

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        _, _, span = run_concurrently(
            spark,
            lambda: actuals_table.append_next(batch_id, batch_df.filter(~is_forecast)),
            lambda: forecasts_table.append_next(batch_id, batch_df.filter(is_forecast)),
            lambda: get_date_span(batch_df),
        )
        # The date range is pushed down to the Parquet scans; the broadcast (one row per date) drops unaffected dates.
        affected_dates = F.broadcast(batch_df.select("sale_date").distinct())
        forecasts = (
            forecasts_table.read()
            .filter(span.covers())
            .join(affected_dates, "sale_date", "left_semi")
        )
        actuals = actuals_table.read().filter(span.covers())
        errors_table.upsert(
            batch_id,
            forecast_log.daily_errors(
                actuals, forecast_log.get_latest_forecasts(forecasts)
            ),
        )

    run_stream(
        actuals_feed.unionByName(forecasts_feed, allowMissingColumns=True),
        write_batch,
        job_dir,
        pace,
    )
    return errors_table.read()


def _extend_timelines(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Build each product's ``timeline``, newest first. The first ``new_days`` entries come from this batch."""
    latest_date = F.get("recent", 0)["sale_date"]
    new_entries = F.filter(
        "arrived", lambda day: latest_date.isNull() | (day["sale_date"] > latest_date)
    )
    return incoming.join(history, "stock_code", "left").withColumns(
        {
            "new_days": F.size(new_entries),
            "timeline": F.concat(new_entries, F.coalesce("recent", F.array())),
        }
    )


def _forecast_after_new_days(timelines: DataFrame, model: BoostedModel) -> DataFrame:
    days = timelines.select(
        "*",
        F.posexplode(F.slice("timeline.sale_date", 1, "new_days")).alias("age", "day"),
    )
    forecast_date = F.date_add("day", 1)
    features = days.select(
        "stock_code",
        forecast_date.alias("forecast_date"),
        F.slice("timeline.quantity", F.col("age") + 1, LOOKBACK_DAYS).alias("past"),
    ).withColumns(
        {**calendar_features("forecast_date"), **next_day_features(F.col("past"))}
    )
    return model.predict(features).withColumn("pred_baseline", F.col(f"lag_{SEASON}"))
