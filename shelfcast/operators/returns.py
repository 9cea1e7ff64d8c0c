"""Match cancellations to the purchases they reverse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import sale_date_column
from shelfcast.functions.rules import STANDARD_RULES, CleaningRules
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import materialize

_CUSTOMER_PRODUCT_KEY = ("customer_id", "stock_code")
_CUSTOMER_PRODUCT_DAY_KEY = (*_CUSTOMER_PRODUCT_KEY, "day")


def match_cancellations(
    lines: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Match each return to the customer's latest purchase of the product at or before the return time.

    This as-of join avoids pairing returns with all earlier sales. It partitions by day to mitigate skew,
    spreading a hot customer-product key over many tasks. Each return matches the latest sale up to that
    time on the same day, falling back to the last sale forward-filled from earlier days.
    """
    events = materialize(_build_sale_return_events(lines, rules))
    same_day_window = Window.partitionBy(*_CUSTOMER_PRODUCT_DAY_KEY).orderBy(
        "invoice_ts"
    )
    matched_returns = (
        events.join(
            _last_sale_before_return_days(events), list(_CUSTOMER_PRODUCT_DAY_KEY)
        )
        .withColumn(
            "match",
            F.coalesce(
                F.last("sale", ignorenulls=True).over(same_day_window), "carried"
            ),
        )
        .filter(F.col("returned_qty").isNotNull())
    )
    return matched_returns.select(
        *_CUSTOMER_PRODUCT_KEY,
        F.col("invoice_ts").alias("cancel_ts"),
        "returned_qty",
        "match.*",
        F.datediff("day", F.col("match.sale_ts").cast("date")).alias("days_between"),
    )


def _build_sale_return_events(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Aggregate ``sale`` and ``returned_qty`` per timestamp for customer-product pairs with at least one return."""
    quantity = F.col("quantity")
    is_return = (quantity < 0) & rules.is_cancellation() & rules.is_product()
    valid_lines = lines.filter(
        F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()
    )
    return_keys = materialize(
        valid_lines.filter(is_return).select(*_CUSTOMER_PRODUCT_KEY).distinct()
    )

    sold_qty = F.sum(F.when(quantity > 0, quantity))
    sale = F.struct(F.col("invoice_ts").alias("sale_ts"), sold_qty.alias("sold_qty"))
    return (
        lookup_join(
            valid_lines.filter(rules.is_demand() | is_return),
            return_keys,
            _CUSTOMER_PRODUCT_KEY,
        )
        .groupBy(*_CUSTOMER_PRODUCT_KEY, "invoice_ts")
        .agg(
            F.when(sold_qty.isNotNull(), sale).alias("sale"),
            F.sum(F.when(quantity < 0, -quantity)).alias("returned_qty"),
        )
        .withColumn("day", sale_date_column())
    )


def _last_sale_before_return_days(events: DataFrame) -> DataFrame:
    """For each day with a return, forward-fill the latest sale from any earlier day into ``carried``."""
    prior_days_window = (
        Window.partitionBy(*_CUSTOMER_PRODUCT_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy(*_CUSTOMER_PRODUCT_DAY_KEY)
        .agg(F.max("sale").alias("last_sale"), F.count("returned_qty").alias("returns"))
        .withColumn(
            "carried", F.last("last_sale", ignorenulls=True).over(prior_days_window)
        )
        .filter(F.col("returns") > 0)
        .select(*_CUSTOMER_PRODUCT_DAY_KEY, "carried")
    )
