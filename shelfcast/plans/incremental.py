"""Jobs that update stored tables incrementally.

Each run applies only unprocessed input, so an interrupted job resumes where it left off and a run without new
input is a no-op. An incoming batch must be complete when it first appears. The job fails before writing if a
batch is later modified, arrives after a higher-numbered batch, or contains a file with missing columns. Jobs
that read arrivals can run sequentially against the same ``table_dir``, in which case they share its
``clean_lines`` table.
"""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.rules import STANDARD_RULES, CleaningRules
from shelfcast.operators import cleaning, forecast_log
from shelfcast.operators.features import (
    FEATURE_TABLE,
    feature_table,
    build_features_for_span,
)
from shelfcast.operators.joins import unseen
from shelfcast.operators.panel import (
    TOP_PRODUCTS,
    apply_changes,
    daily_demand,
    daily_demand_partitioned,
    filter_top_products,
    diff_panels,
    build_panel_from_daily_demand,
)
from shelfcast.operators.spans import Span, get_date_span
from shelfcast.plans.intake import BatchIngestor
from shelfcast.runtime import materialize
from shelfcast.schemas import DEMAND_PANEL, FORECAST_LOG, PANEL_KEY, Schema, to_ddl
from shelfcast.sources import files, sinks
from shelfcast.sources.batch_tables import (
    INITIAL_LOAD,
    AppendTable,
    KeyedTable,
    month_partition,
)
from shelfcast.sources.readers import read_arrived_files, read_panel

MERGE_LOG: Schema = {
    "batch_no": "int",
    "received": "bigint",
    "rejected": "bigint",
    "inserted": "bigint",
    "duplicates": "bigint",
    "table_rows": "bigint",
}
DAILY_SUMS: Schema = {"stock_code": "string", "sale_date": "date", "quantity": "bigint"}
DAILY_TOTALS: Schema = {**DAILY_SUMS, "last_batch": "int"}
CURRENT_FORECASTS: Schema = {
    "stock_code": "string",
    "sale_date": "date",
    "forecast_id": "bigint",
    "issued_ts": "timestamp_ntz",
    "pred_model": "double",
    "versions": "bigint",
}


def merge_clean_lines(
    spark: SparkSession,
    history_path: str,
    arrivals_path: str,
    table_dir: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Merge batches of new, late-arriving and replayed lines into ``clean_lines``, and return the ``merge_log``."""
    ingestor = BatchIngestor(spark, history_path, arrivals_path, table_dir, rules)
    merge_log = AppendTable(spark, files.join(table_dir, "merge_log"), MERGE_LOG)

    last_logged = merge_log.last_batch()
    table_rows = (
        ingestor.history().count()
        if last_logged is None
        else merge_log.read([last_logged]).first().table_rows
    )
    for batch in ingestor.merge_after(last_logged):
        inserted_count = ingestor.lines.read([batch.number]).count()
        table_rows += inserted_count
        entry = {
            "batch_no": batch.number,
            "received": batch.received,
            "rejected": batch.rejected,
            "inserted": inserted_count,
            "duplicates": batch.received - batch.rejected - inserted_count,
            "table_rows": table_rows,
        }
        merge_log.append_next(
            batch.number,
            spark.createDataFrame(pa.Table.from_pylist([entry]), to_ddl(MERGE_LOG)),
        )
    return merge_log.read()


def upsert_daily_demand(
    spark: SparkSession,
    history_path: str,
    arrivals_path: str,
    table_dir: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Upsert per-product daily totals into ``daily_demand`` from batches of new and late-arriving lines."""
    ingestor = BatchIngestor(spark, history_path, arrivals_path, table_dir, rules)
    path = files.join(table_dir, "daily_demand")
    totals_table = KeyedTable(
        spark, path, DAILY_TOTALS, PANEL_KEY, zone=month_partition("sale_date")
    )

    def aggregate_batch(lines: DataFrame, batch_id: int | None) -> DataFrame:
        return daily_demand(cleaning.drop_undated_lines(lines)).withColumn(
            "last_batch", F.lit(batch_id).cast("int")
        )

    if totals_table.last_batch() is None:
        totals_table.replace(INITIAL_LOAD, aggregate_batch(ingestor.history(), None))
    for batch in ingestor.merge_after(totals_table.last_batch()):
        batch_totals = aggregate_batch(
            ingestor.lines.read([batch.number]), batch.number
        )
        totals_table.merge(
            batch.number,
            batch_totals,
            quantity=F.sum("quantity"),
            last_batch=F.max("last_batch"),
        )
    return totals_table.read()


def refresh_panel(
    spark: SparkSession,
    history_path: str,
    arrivals_path: str,
    table_dir: str,
    *,
    products: int = TOP_PRODUCTS,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Refresh the stored ``panel`` of top products from incoming batches, and return the changes.

    The first run writes an initial panel from the history alone. Later runs do not clean the history again:
    they select top products and backfill newly selected ones from the stored ``daily_sums``. Each refresh
    with changes writes a full new version, so readers always see a complete snapshot, either old or new.
    """
    ingestor = BatchIngestor(spark, history_path, arrivals_path, table_dir, rules)
    sums_table = AppendTable(spark, files.join(table_dir, "daily_sums"), DAILY_SUMS)
    if INITIAL_LOAD not in sums_table.finished_batches():
        sums_table.append(INITIAL_LOAD, daily_demand_partitioned(ingestor.history()))
    panel_table = open_panel_table(spark, table_dir)
    if panel_table.last_batch() is None:
        panel_table.replace(
            0, build_panel_from_daily_demand(sums_table.read([INITIAL_LOAD]), products)
        )

    if merged_batches := ingestor.merge_after(sums_table.last_batch()):
        inserted_lines = ingestor.lines.read([batch.number for batch in merged_batches])
        sums_table.append_next(
            merged_batches[-1].number, daily_demand_partitioned(inserted_lines)
        )
    top_product_sums = filter_top_products(sums_table.read(), products)
    daily_df = materialize(
        top_product_sums.groupBy(*PANEL_KEY).agg(F.sum("quantity").alias("quantity"))
    )

    next_version = panel_table.last_batch() + 1
    current_panel = panel_table.read()
    changes_path = files.join(table_dir, "changes", f"version={next_version}")
    changes = sinks.write_table(
        diff_panels(current_panel, build_panel_from_daily_demand(daily_df, products)),
        changes_path,
    )
    if not changes.isEmpty():
        panel_table.replace(next_version, apply_changes(current_panel, changes))
    return changes


def open_panel_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table maintained by ``refresh_panel``."""
    return KeyedTable(spark, files.join(table_dir, "panel"), DEMAND_PANEL, PANEL_KEY)


def append_feature_days(
    spark: SparkSession, panel_path: str, table_path: str, *, first_run_days: int = 1
) -> DataFrame:
    """Append the panel's new days to a stored feature table, one batch per day, and return the appended rows.

    If the table does not exist, the initial load covers all but the last ``first_run_days`` days. Each batch ID
    is derived from the batch's last date, which prevents a day from being appended twice.
    """
    panel = read_panel(spark, panel_path)
    span = get_date_span(panel)
    table = AppendTable(spark, table_path, FEATURE_TABLE)
    if table.last_batch() is None:
        cutoff_date = span.last - timedelta(first_run_days)
        table.append(
            _date_to_batch_id(cutoff_date),
            feature_table(panel.filter(F.col("sale_date") <= cutoff_date)),
        )

    pending_span = Span(_batch_id_to_date(table.last_batch()) + timedelta(1), span.last)
    features = materialize(build_features_for_span(panel, pending_span))
    for day in pending_span.dates():
        table.append_next(
            _date_to_batch_id(day), features.filter(F.col("sale_date") == day)
        )
    return table.read([_date_to_batch_id(day) for day in pending_span.dates()])


def upsert_forecasts(
    spark: SparkSession, log_path: str, table_path: str, *, loads: int = 3
) -> DataFrame:
    """Upsert the latest forecast for each product and day from a log of possibly out-of-order revisions.

    All unprocessed entries, even those with older IDs, are split by ID into ``loads`` batches of similar size. Each
    batch is staged in ``entries`` before it is merged, so a retry merges exactly the same rows.
    """
    entries = forecast_log.select_valid_forecasts(
        read_arrived_files(spark, log_path, FORECAST_LOG)
    )
    by_month = month_partition("sale_date")
    target_table = KeyedTable(
        spark, table_path, CURRENT_FORECASTS, PANEL_KEY, zone=by_month
    )
    staging_table = AppendTable(
        spark, files.join(table_path, "entries"), dict(entries.dtypes), zone=by_month
    )

    forecast_id = F.col("forecast_id")
    new_entries = materialize(
        unseen(entries.distinct(), staging_table.read_near(entries), ["forecast_id"])
    )
    quantiles = [bucket / loads for bucket in range(1, loads + 1)]
    if boundaries := new_entries.agg(
        F.percentile_approx(forecast_id, quantiles)
    ).first()[0]:
        bucket_col = sum(
            ((forecast_id > boundary).cast("int") for boundary in boundaries[:-1]),
            F.lit(0),
        )
        first_batch_id = (staging_table.last_batch() or 0) + 1
        for bucket in range(loads):
            staging_table.append_next(
                first_batch_id + bucket, new_entries.filter(bucket_col == bucket)
            )

    for batch_id in range(
        (target_table.last_batch() or 0) + 1, (staging_table.last_batch() or 0) + 1
    ):
        latest_df = forecast_log.get_latest_forecasts(staging_table.read([batch_id]))
        target_table.merge(
            batch_id,
            latest_df,
            **forecast_log.latest_entry_aggregates(),
            versions=F.sum("versions"),
        )
    return target_table.read()


def _date_to_batch_id(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def _batch_id_to_date(batch_id: int) -> date:
    return date.fromisoformat(f"{batch_id:08d}")
