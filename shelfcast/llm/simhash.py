"""Near-duplicate detection with SimHash, using Golay-code blocking keys to find similar fingerprints.

Clustering reads the text once and never shuffles it. Fingerprints are deduplicated first, so any number of exact
duplicates maps to a single graph node.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_column, map_partitions, to_utf8_bytes
from shelfcast.llm.components import label_components
from shelfcast.llm.golay import fuzzy_keys, segment_choices
from shelfcast.llm.tables import (
    DOC_KEY,
    Store,
    with_doc_key,
    scratch_tables,
    materialize_result,
)

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 3, 2, 42
# Shingle hashes and fingerprints each unpack to 64 values, so they are batched to limit memory use.
_SHINGLES_AT_ONCE = 50_000
_FINGERPRINTS_AT_ONCE = 4_096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters are lowercased.
    Text shorter than one shingle is treated as a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, shift, None) for shift in range(width)), strict=False),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while block := b"".join(islice(hashes, _SHINGLES_AT_ONCE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(block, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, materialize: Store
) -> DataFrame:
    """Find all pairs within Hamming distance ``max_distance`` in a column of distinct fingerprints.

    Similar fingerprints share many blocking keys. A pair is emitted only for keys reached by flipping one of its
    differing bits, so it appears once or twice per combination of segments.
    """
    segment_combinations = segment_choices(max_distance)

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FINGERPRINTS_AT_ONCE):
                yield fuzzy_keys(
                    batch[0].slice(start, _FINGERPRINTS_AT_ONCE).to_numpy(),
                    segment_combinations,
                )

    keys = materialize(
        map_partitions(fingerprints, generate_keys, "node long, key long, flips long")
    )
    differing_bits = F.col("a.node").bitwiseXOR(F.col("b.node"))
    join_condition = (
        (F.col("a.key") == F.col("b.key"))
        & (F.bit_count(differing_bits) <= max_distance)
        & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.flips").bitwiseAND(differing_bits) != 0)
    )
    return (
        keys.alias("a")
        .join(keys.alias("b"), join_condition)
        .select("a.node", F.col("b.node").alias("other"))
    )


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Text is never truncated. Null and empty texts have fingerprint 0 and
    are matched normally. Duplicate rows and ids are preserved. Rows with a null id are also matched;
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    fingerprints, components = _fingerprints_and_components(
        with_doc_key(documents), shingle_words, max_distance
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("node"), 16, "0"))
    return fingerprints.join(components, "node").select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by ``simhash_components``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by the smaller text hash.
    """
    keyed_docs = with_doc_key(documents)
    _, components = _fingerprints_and_components(
        keyed_docs, shingle_words, max_distance
    )
    canonical_keys = (
        components.groupBy("root").agg(F.min("first_key").alias("key")).select("key.*")
    )
    return (
        keyed_docs.select(*DOC_KEY, "row")
        .dropDuplicates(DOC_KEY)
        .join(canonical_keys, DOC_KEY, "left_semi")
        .select("row.*")
    )


def _fingerprints_and_components(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint as ``node``, and the connected component of each distinct fingerprint."""
    spark = keyed_docs.sparkSession

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)],
            pa.int64(),
        )

    node = map_column(spark, F.col("text"), compute_fingerprints, "long")
    fingerprints = materialize_result(
        keyed_docs.select("doc_id", *DOC_KEY, node.alias("node")), "fingerprints"
    )
    with scratch_tables(spark, "simhash") as materialize:
        agg_exprs = F.min("doc_id").alias("first_id"), F.min(F.struct(*DOC_KEY)).alias(
            "first_key"
        )
        nodes = materialize(fingerprints.groupBy("node").agg(*agg_exprs))
        edges = find_similar_fingerprints(
            nodes.select("node"), max_distance, materialize
        )
        return fingerprints, materialize_result(
            label_components(nodes, edges, materialize), "simhash-groups"
        )
