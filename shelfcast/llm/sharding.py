"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard contains the documents that share a hash prefix. A bucket is split on its next bit only when it exceeds the
size limit, so adding documents to a corpus only reassigns documents in shards that overflow. A shard id is its
hash prefix with a leading 1 bit: shard 1 contains everything, and shard n splits into 2n and 2n + 1.

Buckets are planned from hashes and sizes only. Document text is shuffled once, on write.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import Store, scratch_tables, materialize_result
from shelfcast.operators.joins import lookup_join
from shelfcast.sources import files

MAX_SHARD_BYTES = 32 << 20
HASH_BITS = 60
# Number of split levels resolved per pass over the sizes. Two passes cover 16 million shards.
_BITS_PER_PASS = 12


def assign_shards(
    documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with ``shard`` added or replaced, and a manifest (``shard``, ``depth``, ``n_docs``, ``n_bytes``).

    A row's size is the UTF-8 byte length of its text, or 0 if null. No shard exceeds ``max_bytes``, except that a
    single oversized document gets its own shard. The hash covers both ``doc_id`` and ``text``, so null and duplicate
    ids do not cause skew. Duplicate rows share a shard unless their combined size exceeds the limit, in which case
    each copy's hash is salted. The manifest omits empty buckets, and empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("A shard must have room for at least one byte.")
    is_oversized = (F.col("n_bytes") > max_bytes) & (F.col("n_docs") > 1)
    hashed_docs = documents.select(
        F.struct("*").alias("row"),
        _bucket_hash("doc_id", "text"),
        F.lit(1).alias("n_docs"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
    )
    with scratch_tables(documents.sparkSession, "sharding") as materialize:
        sizes = materialize(_aggregate_sizes(hashed_docs, "hash"))
        if not sizes.filter(is_oversized).isEmpty():
            hashed_docs = _salt_duplicates(
                hashed_docs,
                materialize_result(
                    sizes.filter(is_oversized).select("hash"), "flooded-hashes"
                ),
            )
            sizes = materialize(_aggregate_sizes(hashed_docs, "hash"))
        manifest = materialize_result(
            _split_buckets(sizes, is_oversized, materialize), "shard-manifest"
        )
    return _route_to_shards(hashed_docs, manifest), manifest


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> None:
    """Write the output of ``assign_shards`` to a new directory: ``documents`` partitioned by shard, then ``manifest``."""
    sharded, manifest = assign_shards(documents, max_bytes)
    # A partitioned write of an empty DataFrame would not preserve the schema.
    partition_cols = [] if manifest.isEmpty() else ["shard"]
    sharded.hint("rebalance", "shard").write.parquet(
        files.join(path, "documents"), None, partition_cols, "zstd"
    )
    manifest.write.parquet(files.join(path, "manifest"))


def read_shards(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the documents and manifest written by ``write_shards``. Filters on ``shard`` use partition pruning."""
    sharded = spark.read.parquet(files.join(path, "documents")).withColumn(
        "shard", F.col("shard").cast("long")
    )
    return sharded, spark.read.parquet(files.join(path, "manifest"))


def _bucket_hash(*columns: Column | str) -> Column:
    """Hash the columns and prepend a 1 bit, so that right-shifting the result yields a bucket id."""
    return (
        F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)
        .bitwiseOR(1 << HASH_BITS)
        .alias("hash")
    )


def _ancestor_bucket(bucket: Column | str, levels: Column | int) -> Column:
    return F.call_function("shiftright", bucket, F.lit(levels))


def _aggregate_sizes(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")
    )


def _salt_duplicates(df: DataFrame, skewed_hashes: DataFrame) -> DataFrame:
    """Salt skewed hashes with a unique id per row, since bucket splits cannot separate identical hashes.

    The salted rows are materialized because the generated ids are nondeterministic.
    """
    flagged = lookup_join(
        df, skewed_hashes.withColumn("is_flooded", F.lit(True)), ["hash"], "left"
    )
    salted = flagged.filter("is_flooded").withColumn(
        "hash", _bucket_hash("hash", F.monotonically_increasing_id())
    )
    return flagged.filter("is_flooded IS NULL").union(
        materialize_result(salted, "spread-copies")
    )


def _split_buckets(
    sizes: DataFrame, is_oversized: Column, materialize: Store
) -> DataFrame:
    """Split oversized buckets and return the leaves. Each pass reads only the buckets that are still oversized."""
    depth, shard = F.col("depth"), F.col("shard")
    leaves = []
    for min_depth in range(0, HASH_BITS, _BITS_PER_PASS):
        max_depth = min_depth + _BITS_PER_PASS
        sizes = sizes.withColumn(
            "cell", _ancestor_bucket("hash", HASH_BITS - max_depth)
        )
        cells = _aggregate_sizes(sizes, "cell").withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        tree = _aggregate_sizes(
            cells, _ancestor_bucket("cell", max_depth - depth).alias("shard"), "depth"
        )
        tree = materialize(
            tree.withColumn("splits", is_oversized & (depth < HASH_BITS))
        )
        children = tree.filter("splits").select(
            F.explode(F.array(2 * shard, 2 * shard + 1)).alias("shard")
        )
        buckets = tree.filter(depth == 0).union(
            tree.join(children, "shard", "left_semi")
        )
        leaves.append(buckets.filter("NOT splits").drop("splits"))
        oversized_cells = tree.filter(F.col("splits") & (depth == max_depth)).select(
            shard.alias("cell")
        )
        if oversized_cells.isEmpty():
            break
        sizes = materialize(sizes.join(oversized_cells, "cell", "left_semi"))
    return reduce(DataFrame.union, leaves)


def _route_to_shards(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Look up each row's shard in a directory indexed by hash prefix.

    A shallow bucket spans several slots. The few buckets deeper than the directory share slots, so a single deep
    split does not double the directory size. The directory has at most four slots per shard.
    """
    slot_bits = manifest.count().bit_length() + 1
    suffix_bits = F.greatest(slot_bits - F.col("depth"), F.lit(0))
    prefix = _ancestor_bucket("shard", F.greatest(F.col("depth") - slot_bits, F.lit(0)))
    start_slot, end_slot = (
        F.call_function("shiftleft", bucket, suffix_bits)
        for bucket in (prefix, prefix + 1)
    )
    slots = manifest.withColumn("slot", F.explode(F.sequence(start_slot, end_slot - 1)))
    directory = slots.groupBy("slot").agg(
        F.collect_list(F.struct("shard", "depth")).alias("buckets")
    )

    def matches_hash_prefix(bucket: Column) -> Column:
        return bucket["shard"] == _ancestor_bucket("hash", HASH_BITS - bucket["depth"])

    docs_with_slot = df.withColumn(
        "slot", _ancestor_bucket("hash", HASH_BITS - slot_bits)
    )
    docs_with_buckets = lookup_join(
        docs_with_slot, materialize_result(directory, "shard-directory"), ["slot"]
    )
    shard = F.filter("buckets", matches_hash_prefix)[0]["shard"]
    return docs_with_buckets.select(
        F.col("row").withField("shard", shard).alias("row")
    ).select("row.*")
