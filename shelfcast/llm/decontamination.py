"""Benchmark contamination detection using greedy string tiling, which also matches reordered passages.

A seed is a word n-gram of the minimum tile length. Documents are joined to benchmark items on seeds, and only
pairs that share enough seeds to reach the threshold are tiled. Both the benchmark and the corpus can be large.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import to_list_array, map_batches, map_column, map_rows
from shelfcast.llm.tables import (
    DOC_KEY,
    Store,
    collect_in_batches,
    with_doc_key,
    scratch_tables,
    prefiltered_anti_join,
    prefiltered_join,
    materialize_result,
)
from shelfcast.llm.tiling import greedy_tiles
from shelfcast.llm.words import Words, window_hashes
from shelfcast.operators.sieves import sieve

MIN_MATCH_WORDS, MIN_COVERAGE = 4, 0.5
_ITEMS_PER_ROW = 256
_TILES = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    threshold: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs with ``coverage`` of at least ``threshold``, and their ``tiles``.

    A tile is a sequence of at least ``min_match`` consecutive words found in both texts, and coverage is the
    fraction of the item's words covered by tiles. Words are case-insensitive alphanumeric sequences, and texts are
    never truncated. Null texts, empty texts and items shorter than ``min_match`` words never match. Null ids are
    treated like any other id, duplicate rows count once, and other columns are ignored.
    """
    return _compute_leaks(
        with_doc_key(documents), benchmark, min_match, threshold
    ).select("doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    threshold: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of items matched by ``find_leaks``.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties broken by the
    smallest id. They are null for uncontaminated documents.
    """
    docs = with_doc_key(documents)
    top_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    ).alias("worst")
    leak_stats = (
        _compute_leaks(docs, benchmark, min_match, threshold)
        .groupBy(DOC_KEY)
        .agg(F.count("*").alias("n_items"), top_match)
    )
    return (
        docs.select("doc_id", *DOC_KEY)
        .join(leak_stats, DOC_KEY, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "worst.item_id",
            "worst.coverage",
            "worst.tiles",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    threshold: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` matches to a benchmark item, preserving all input columns."""
    docs = with_doc_key(documents)
    leaks = _compute_leaks(docs, benchmark, min_match, threshold).select(DOC_KEY)
    return prefiltered_anti_join(docs.select(*DOC_KEY, "row"), leaks, DOC_KEY).select(
        "row.*"
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A tile needs at least one word, and the threshold must be above 0 and at most 1."
        )
    spark = docs.sparkSession

    def match_candidates(
        doc_id: int | None, doc: int, variant: int, text: str, batch: list[dict]
    ) -> Iterator[tuple]:
        word_hashes = Words.folded(pa.array([text])).hashes
        for candidate in batch:
            tiles = greedy_tiles(
                np.array(candidate["words"], np.int64).view(np.uint64),
                word_hashes,
                min_match,
            )
            coverage = sum(tile.length for tile in tiles) / len(candidate["words"])
            if coverage >= threshold:
                yield doc_id, doc, variant, candidate["item_no"], coverage, tiles

    def hash_text(ngram_size: int) -> Column:
        return map_column(
            spark,
            F.col("text"),
            lambda texts: _hash_ngrams(texts, ngram_size),
            "array<long>",
        )

    with scratch_tables(spark, "decontamination") as store:
        items = (
            benchmark.select("item_id", "text")
            .distinct()
            .withColumn("item_no", F.monotonically_increasing_id())
        )
        items = store(
            items.select(
                "item_no",
                "item_id",
                hash_text(1).alias("words"),
                hash_text(min_match).alias("seeds"),
            )
        )
        pairs = _find_candidate_pairs(docs, items, min_match, threshold, store).join(
            items, "item_no"
        )
        candidates = store(
            collect_in_batches(
                pairs, DOC_KEY, F.struct("item_no", "words"), _ITEMS_PER_ROW
            )
        )
        texts = prefiltered_join(
            docs.select("doc_id", *DOC_KEY, "text").dropDuplicates(DOC_KEY),
            candidates,
            DOC_KEY,
        )
        schema = f"doc_id long, doc long, variant long, item_no long, coverage double, tiles {_TILES}"
        matches = map_rows(
            texts.select("doc_id", *DOC_KEY, "text", "batch"), match_candidates, schema
        )
        return materialize_result(
            matches.join(items.select("item_no", "item_id"), "item_no"), "leaks"
        )


def _hash_ngrams(texts: pa.Array, ngram_size: int) -> pa.ListArray:
    """Return the Karp-Rabin hash of every word n-gram in each text. Unigrams use the word's own hash."""
    words = Words.folded(texts)
    starts, _ = words.window_starts(ngram_size)
    return to_list_array(
        window_hashes(words.hashes, ngram_size)[starts].view(np.int64),
        np.searchsorted(starts, words.offsets),
    )


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, min_match: int, threshold: float, store: Store
) -> DataFrame:
    """Return the document-item pairs that share enough seeds to potentially reach the coverage threshold.

    Tiles covering n words contain at least n / ``min_match`` of the item's seeds. The item's most frequent seeds,
    up to half that number, are assumed to match. This keeps common phrases out of the join with no false negatives.
    """

    def compute_seeds(batch: pa.RecordBatch) -> Sequence:
        return batch["doc"], batch["variant"], _hash_ngrams(batch["text"], min_match)

    min_seeds = F.greatest(
        F.floor(F.size("words") * threshold / min_match), F.lit(1)
    ).alias("needed")
    item_seeds = store(
        items.select("item_no", min_seeds, F.explode("seeds").alias("seed"))
    )
    with_seeds = map_batches(
        docs.select(*DOC_KEY, "text"),
        compute_seeds,
        "doc long, variant long, seeds array<long>",
    )
    doc_seeds = with_seeds.select(*DOC_KEY, F.explode("seeds").alias("seed"))
    seed_hits = store(doc_seeds.filter(sieve(item_seeds, ["seed"])).distinct())

    frequency_rank = F.row_number().over(
        Window.partitionBy("item_no").orderBy(F.desc("count"), "seed")
    )
    ranked = item_seeds.join(seed_hits.groupBy("seed").count(), "seed").withColumn(
        "rank", frequency_rank
    )
    n_skipped = F.floor(F.col("needed") / 2)
    rare_seeds = (
        ranked.filter(F.col("rank") > n_skipped)
        .withColumn("rest", F.col("needed") - n_skipped)
        .drop("count")
    )
    overlap_counts = (
        seed_hits.join(rare_seeds, "seed").groupBy(*DOC_KEY, "item_no", "rest").count()
    )
    return overlap_counts.filter("count >= rest").select(*DOC_KEY, "item_no")
