"""Join strategies for skewed keys and for inputs of very different sizes."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime import materialize

# A narrow table of this many rows takes tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 250_000
# A key is hot when it has more rows than this. The hottest keys are split into salt buckets of this size.
ROWS_PER_PIECE = 20_000
MAX_HOT_KEYS, MAX_PIECES = 1_000, 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table with one narrow row per key. Broadcast it if small, else salt the join."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``left`` to spread them across tasks. ``left`` is read twice.

    The salt is derived from a row's partition ID rather than its values, so exact duplicates are spread too.
    Only rows of ``right`` that match a hot key are replicated, once per salt value. Other keys are joined as
    usual, and each has at most ``ROWS_PER_PIECE`` rows or ``1 / MAX_HOT_KEYS`` of all rows.
    """
    keys = list(keys)
    hot_key_counts = (
        left.groupBy(keys)
        .count()
        .filter(F.col("count") > ROWS_PER_PIECE)
        .orderBy(F.desc("count"))
    )
    required_salts = F.least(F.ceil(F.col("count") / ROWS_PER_PIECE), F.lit(MAX_PIECES))
    hot_keys = F.broadcast(
        materialize(
            hot_key_counts.limit(MAX_HOT_KEYS).select(
                *keys, required_salts.alias("_pieces")
            )
        )
    )

    num_salts = F.coalesce("_pieces", F.lit(1))
    salted = left.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.spark_partition_id(), num_salts)
    )
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def unseen(batch: DataFrame, stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows of a deduplicated batch that are not in ``stored``, using null-safe equality on ``columns``.

    An anti join can broadcast only its right side, which here is the large one, so ``stored`` is first
    semi-joined to the batch. A small batch can then filter ``stored`` without shuffling it, and for a large
    batch the two joins reuse the same shuffles.
    """
    join_condition = reduce(
        and_,
        (F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in columns),
    )
    incoming = batch.alias("new")
    duplicates = (
        stored.select(*columns).alias("old").join(incoming, join_condition, "left_semi")
    )
    return incoming.join(duplicates, join_condition, "left_anti")
