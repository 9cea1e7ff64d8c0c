"""Bloom filters for dropping rows with no matching join key before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each cell is a 64-bit word, which caps a Bloom filter at 16 MB.
MAX_SIEVE_CELLS, KEYS_PER_CELL = 1 << 21, 4


def bit_mask(position: Column) -> Column:
    """Return a long with one bit set, indexed by the lowest six bits of the 32-bit integer ``position``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def build_bitmap(masks: DataFrame, num_cells: int) -> DataFrame:
    """Return one row whose ``cells`` array holds the bitwise OR of ``bits`` at each ``cell`` index."""
    empty_cells = masks.sparkSession.range(num_cells).select(
        F.col("id").alias("cell"), F.lit(0).cast("long").alias("bits")
    )
    merged_cells = (
        empty_cells.unionByName(masks)
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return merged_cells.agg(
        F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"].alias("cells")
    )


def sieve(table: DataFrame, keys: Sequence[str]) -> Column:
    """Build a Bloom filter predicate that matches every key in a materialized table, with few false positives.

    Apply it before a join to avoid shuffling unmatched rows. The filter's size is bounded; exceeding its
    capacity only increases the false positive rate.
    """
    num_cells = min(table.count() // KEYS_PER_CELL + 1, MAX_SIEVE_CELLS)
    key_hash = F.xxhash64(*keys)
    cell_index = F.pmod(key_hash, F.lit(num_cells))
    mask = bit_mask(F.shiftright(key_hash, 58)).bitwiseOR(
        bit_mask(F.shiftright(key_hash, 52))
    )
    bitmap = build_bitmap(
        table.select(cell_index.alias("cell"), mask.alias("bits")), num_cells
    ).scalar()
    return F.get(bitmap, cell_index.cast("int")).bitwiseAND(mask) == mask
