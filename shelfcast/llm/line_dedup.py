"""Near-duplicate line removal using an exact set-similarity join.

The join follows Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). Each line's
words are sorted by ascending frequency. Two similar lines must then share a word in their prefixes (their
first few words), so only prefixes are shuffled. Candidate pairs are pruned by filters that have no false
negatives, and the remaining pairs are verified against their full word sets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_batches, map_partitions, broadcast_model
from shelfcast.llm.line_words import HASH_BITS, Lines
from shelfcast.llm.tables import (
    DOC_KEY,
    Store,
    with_doc_key,
    scratch_tables,
    prefiltered_anti_join,
    prefiltered_join,
    materialize_result,
)
from shelfcast.operators.sieves import bit_mask, build_bitmap, sieve
from shelfcast.runtime import cached, session_setting

JACCARD_THRESHOLD = 0.8
# Words are counted in 2**18 hash buckets. The 1 MB table is sent to every task and fits in the CPU cache.
COUNTER_BITS = 18
# Sizing the aggregate's fast hash map to hold all counters avoids the slower second-level map.
_FAST_MAP_BITS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_FREQUENCY_LEVELS = 1 << 32 - HASH_BITS
_LINE_KEY = [*DOC_KEY, "line_no"]
_OTHER_WHITESPACE = "\t\v\f\r"
# Long lines would saturate a 64-bit bitmap, so they also get a 256-bit one.
_LONG_LINE_WORDS = 96
_QUARTER_BITMAPS = ["quarter_1", "quarter_2", "quarter_3"]
_BITMAPS = ["bitmap", *_QUARTER_BITMAPS]
# Words at this frequency level (2**17 occurrences) are potential hot keys, with too many postings for one task.
_COMMON_LEVEL = 2 * 17
# Tokens with at most this many candidate postings go straight to pairwise comparison.
_SMALL_GROUP_SIZE = 4
# Long lines often share one rare word by chance, so the required number of prefix matches grows with line size.
_WORDS_PER_EXTRA_MATCH, _MAX_EXTRA_MATCHES = 96, 6


def dedup_lines(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    counter_bits: int = COUNTER_BITS,
    jvm_only: bool = True,
) -> DataFrame:
    """Drop each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on line feeds and words on ASCII whitespace. "Earlier" means a smaller ``doc_id`` or a smaller
    line number in the same document, and is evaluated on the input: a dropped line still causes later similar lines
    to be dropped. Returns all rows and columns, with ``text`` rewritten and ``n_lines`` and ``n_removed`` added or
    replaced.

    Blank lines are always retained, and a null text stays null with zero lines. Rows with a null id sort last.
    Texts that share an id are ordered by their hash, and duplicate rows all get the same result. Lines are never
    truncated for comparison. ``counter_bits`` and ``jvm_only`` only affect performance. By default every step is a
    DataFrame operation; with ``jvm_only=False``, Python workers count and sort words in Arrow batches.
    """
    if not (0 < threshold <= 1 and 0 <= counter_bits <= 22):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the counter bits from 0 to 22."
        )
    similarity = _JaccardBounds(
        *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )
    rows = with_doc_key(documents)
    with scratch_tables(documents.sparkSession, "line-dedup") as store:
        get_distinct_lines = (
            _distinct_lines_in_jvm if jvm_only else _distinct_lines_in_batches
        )
        unique_lines = get_distinct_lines(rows, similarity, counter_bits, store)
        candidates = store(_find_candidate_postings(unique_lines, similarity, store))
        retained_lines = materialize_result(
            _retained_line_numbers(
                unique_lines, _find_near_duplicates(rows, candidates, similarity, store)
            ),
            "kept-lines",
        )
    return _rebuild_documents(rows, retained_lines)


@dataclass(frozen=True)
class _JaccardBounds:
    """Filter bounds for a Jaccard threshold of ``shared / total``, in integer arithmetic to avoid rounding errors."""

    shared: int
    total: int

    def prefix_length(self, size: Column) -> Column:
        """Return how many of a line's rarest words are needed to cover its first matches with any similar line."""
        max_mismatches = F.floor(size * (self.total - self.shared) / self.total)
        return (max_mismatches + 1 + self.extra_matches(size)).cast("int")

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets whose sizes add up to ``size_sum``."""
        return overlap * (self.shared + self.total) >= size_sum * self.shared

    def is_early(self, size: Column, position: Column) -> Column:
        """Check whether a posting passes the positional filter even when its line is the shorter of the pair."""
        return self.is_reached(size - position + self.extra_matches(size), 2 * size)

    def is_possible(self, with_quarters: bool = True) -> Column:
        """Build the join condition for postings ``a`` and ``b``: same token, plus bitmap, length and positional filters."""
        (size_a, position_a), (size_b, position_b) = _unpack_slot(
            "a.slot"
        ), _unpack_slot("b.slot")
        size_sum = size_a + size_b
        min_size = F.least(size_a, size_b)
        narrow_diff, *quarter_diffs = (
            F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")) for name in _BITMAPS
        )
        # The narrow bitmap is the XOR of all four quarters, so the fourth can be derived instead of shuffled.
        quarter_diffs.append(
            reduce(lambda acc, diff: acc.bitwiseXOR(diff), quarter_diffs, narrow_diff)
        )

        def passes_bitmap_filter(*diffs: Column) -> Column:
            """Check the Hamming distance bound. Each differing bit implies a word found in only one of the lines."""
            hamming_distance = reduce(add, map(F.bit_count, diffs)).cast("long")
            return hamming_distance * (self.shared + self.total) <= size_sum * (
                self.total - self.shared
            )

        is_short = min_size < _LONG_LINE_WORDS
        bitmap_filters = passes_bitmap_filter(narrow_diff) & (
            is_short | passes_bitmap_filter(*quarter_diffs)
            if with_quarters
            else is_short
        )
        length_filter = self.is_reached(min_size, size_sum)
        remaining_words = F.least(size_a - position_a, size_b - position_b)
        positional_filter = self.is_reached(
            remaining_words + self.extra_matches(min_size), size_sum
        )
        return (
            (F.col("a.token") == F.col("b.token"))
            & bitmap_filters
            & length_filter
            & positional_filter
        )

    @staticmethod
    def extra_matches(size: Column) -> Column:
        """Return the prefix extension, which is also the number of extra prefix words that similar lines must share."""
        return F.least(
            F.floor(size / _WORDS_PER_EXTRA_MATCH), F.lit(_MAX_EXTRA_MATCHES)
        )


def _distinct_lines_in_batches(
    rows: DataFrame, similarity: _JaccardBounds, counter_bits: int, store: Store
) -> DataFrame:
    """Materialize ``_dedup_exact_lines`` in two Arrow passes: one to count words and one to build signatures."""
    n_counters = 1 << counter_bits
    texts = rows.select(*DOC_KEY, "text").dropna(subset="text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros(n_counters, np.int64)
        for batch in batches:
            counts += np.bincount(
                Lines.of(batch["text"]).codes() & n_counters - 1, minlength=n_counters
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    counts = map_partitions(texts.select("text"), count_words, "cell long, count long")
    levels = _frequency_levels(
        counts.groupBy("cell").agg(F.sum("count").alias("count")), counter_bits
    )
    get_levels = broadcast_model(
        rows.sparkSession, levels.toArrow()["levels"][0].values.to_numpy(), np.asarray
    )

    def max_prefix_length(sizes: np.ndarray) -> np.ndarray:
        return (
            sizes * (similarity.total - similarity.shared) // similarity.total
            + 1
            + _MAX_EXTRA_MATCHES
        )

    def compute_signatures(batch: pa.RecordBatch) -> Sequence:
        lines = Lines.of(batch["text"])
        doc_indices, line_numbers = lines.places()
        return (
            *batch.select(DOC_KEY).take(doc_indices).columns,
            line_numbers,
            *lines.signatures(get_levels(), max_prefix_length),
        )

    signature_ddl = ", ".join(f"{name} long" for name in ("digest", "size", *_BITMAPS))
    signatures = map_batches(
        texts,
        compute_signatures,
        f"doc long, variant long, line_no int, {signature_ddl}, prefix array<int>",
    )
    quarter_bitmaps = {
        name: F.when(F.col("size") >= _LONG_LINE_WORDS, F.col(name))
        for name in _QUARTER_BITMAPS
    }
    prefix = F.slice("prefix", 1, similarity.prefix_length(F.col("size")))
    return store(
        _dedup_exact_lines(
            signatures.withColumns({**quarter_bitmaps, "prefix": prefix})
        )
    )


def _distinct_lines_in_jvm(
    rows: DataFrame, similarity: _JaccardBounds, counter_bits: int, store: Store
) -> DataFrame:
    """Materialize ``_dedup_exact_lines`` using only built-in functions. Splitting is slow, so its result is cached."""
    with cached(_hash_lines(rows)) as lines:
        bucket = F.col("code").bitwiseAND((1 << counter_bits) - 1).alias("cell")
        counts = (
            lines.select(F.explode_outer("codes").alias("code"))
            .groupBy(bucket)
            .count()
            .dropna()
        )
        with session_setting(
            lines.sparkSession, _FAST_MAP_BITS, str(min(max(counter_bits + 1, 16), 20))
        ):
            levels = store(_frequency_levels(counts, counter_bits))
        return store(
            _dedup_exact_lines(
                _build_signatures(lines, levels, similarity, counter_bits)
            )
        )


def _explode_lines(rows: DataFrame) -> DataFrame:
    return rows.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "content")
    )


def _pieces(line_col: str) -> Column:
    """Split a line into words, keeping empty strings. Splitting on one literal character bypasses the regex engine."""
    has_other_whitespace = reduce(
        or_, (F.col(line_col).contains(char) for char in _OTHER_WHITESPACE)
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(line_col, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(F.col(line_col))
    return F.split(normalized, " ")


def _hash_lines(rows: DataFrame) -> DataFrame:
    """Compute each line's digest, its distinct word count (``size``) and a truncated hash code per distinct word.

    Code collisions only make lines look more similar to the filters, so they cause no false negatives.
    """
    hashes = F.array_distinct(
        F.transform(_pieces("content"), lambda word: F.xxhash64(word))
    )
    hashes = F.array_remove(hashes, F.xxhash64(F.lit("")))
    codes = F.transform(
        "hashes",
        lambda word_hash: F.shiftrightunsigned(word_hash, 64 - HASH_BITS).cast("int"),
    )
    return (
        _explode_lines(rows)
        # Referencing the hashes twice keeps them in codegen. Inlined into the transform, they would be interpreted.
        .select(
            *_LINE_KEY, F.xxhash64("content").alias("digest"), hashes.alias("hashes")
        ).select(
            *_LINE_KEY,
            "digest",
            F.size("hashes").cast("long").alias("size"),
            codes.alias("codes"),
        )
    )


def _frequency_levels(counts: DataFrame, counter_bits: int) -> DataFrame:
    """Build a single-row lookup of each counter's frequency level, ``2 * log2(count)``, as a token's high bits."""
    level = F.least(F.floor(2 * F.log2("count")), F.lit(_FREQUENCY_LEVELS - 1)).alias(
        "bits"
    )
    levels = build_bitmap(counts.select("cell", level), 1 << counter_bits)
    return levels.select(
        F.transform(
            "cells", lambda level: _min_token_for_level(level).cast("int")
        ).alias("levels")
    )


def _min_token_for_level(level: Column) -> Column:
    return (level - _FREQUENCY_LEVELS // 2) * (1 << HASH_BITS)


def _is_common(token: Column) -> Column:
    return token >= _min_token_for_level(F.lit(_COMMON_LEVEL))


def _build_signatures(
    lines: DataFrame, levels: DataFrame, similarity: _JaccardBounds, counter_bits: int
) -> DataFrame:
    """Convert each line's codes to tokens sorted by ascending frequency, and return its size, bitmaps and prefix."""

    def to_token(code: Column) -> Column:
        return F.coalesce(
            F.get("levels", code.bitwiseAND((1 << counter_bits) - 1)), F.lit(0)
        ).bitwiseOR(code)

    size = F.col("size")
    quarter_bitmaps = (
        F.when(size >= _LONG_LINE_WORDS, _bitmap(quarter)).alias(name)
        for quarter, name in enumerate(_QUARTER_BITMAPS)
    )
    prefix = F.slice("tokens", 1, similarity.prefix_length(size))
    return (
        # Lambdas cannot contain subqueries. This column is referenced once, so Spark inlines it without copying it.
        lines.withColumn("levels", levels.scalar())
        .select(
            *_LINE_KEY,
            "digest",
            size,
            F.sort_array(F.transform("codes", to_token)).alias("tokens"),
        )
        .select(
            *_LINE_KEY,
            "digest",
            size,
            _bitmap().alias("bitmap"),
            *quarter_bitmaps,
            prefix.alias("prefix"),
        )
    )


def _bitmap(quarter: int | None = None) -> Column:
    """Build a 64-bit XOR bitmap from all tokens, or only from those that hash to ``quarter``."""

    def toggle_bit(acc: Column, token: Column) -> Column:
        toggled = acc.bitwiseXOR(bit_mask(token))
        return (
            toggled
            if quarter is None
            else F.when(token.bitwiseAND(3 << 6) == quarter << 6, toggled).otherwise(
                acc
            )
        )

    return F.aggregate("tokens", F.lit(0).cast("long"), toggle_bit)


def _dedup_exact_lines(lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each line and all blank lines, and assign each a unique id in ``line``.

    Duplicates are combined map-side, before the shuffle. The few prefixes that contain a common word are copied to
    ``common_prefix``, so they can be read without scanning all prefixes.
    """
    line_key = F.struct(*_LINE_KEY)
    return (
        lines.groupBy("digest", "size", *_BITMAPS, F.when(F.col("size") == 0, line_key))
        .agg(F.min(line_key).alias("place"), F.first("prefix").alias("prefix"))
        .select(
            F.monotonically_increasing_id().alias("line"),
            "place.*",
            "size",
            *_BITMAPS,
            "prefix",
        )
        .withColumn(
            "common_prefix", F.when(_is_common(F.array_max("prefix")), F.col("prefix"))
        )
    )


def _find_candidate_postings(
    unique_lines: DataFrame, similarity: _JaccardBounds, store: Store
) -> DataFrame:
    """Return the postings, i.e. (line, prefix token) pairs, that may match another line.

    A semi join stops at the first match, so it never enumerates pairs. However, Spark cannot split skewed partitions
    on its right side, so postings of common words bypass the join and are all treated as candidates. Pairs of long
    lines are joined separately, so the other lines do not have to carry wide bitmaps.
    """

    def find_matching_postings(lines: Column, with_quarters: bool) -> DataFrame:
        bitmap_cols = _BITMAPS if with_quarters else ["bitmap"]
        rare_postings = _build_postings(
            unique_lines.filter(lines), "prefix", *bitmap_cols
        ).filter(~_is_common(F.col("token")))
        join_condition = similarity.is_possible(with_quarters) & (
            F.col("a.line") != F.col("b.line")
        )
        return (
            rare_postings.alias("a")
            .join(rare_postings.alias("b").hint("merge"), join_condition, "left_semi")
            .drop(*_BITMAPS)
        )

    short_postings = find_matching_postings(
        F.col("size") * similarity.shared < _LONG_LINE_WORDS * similarity.total,
        with_quarters=False,
    )
    long_postings = find_matching_postings(
        F.col("size") >= _LONG_LINE_WORDS, with_quarters=True
    )
    common_postings = _build_postings(unique_lines, "common_prefix").filter(
        _is_common(F.col("token"))
    )
    return prefiltered_join(
        unique_lines.select("line", *_LINE_KEY, *_BITMAPS),
        store(short_postings.union(long_postings).union(common_postings)),
        ["line"],
    )


def _build_postings(lines: DataFrame, prefix: str, *bitmap_cols: str) -> DataFrame:
    """Explode prefixes into one row per ``token``. ``slot`` packs line size (high bits) and token position (low bits).

    These rows dominate the cost of the join, so they are kept narrow, and non-nullable to avoid null checks.
    """
    columns = (
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("line", "size", *bitmap_cols)
    )
    tokens = lines.select(*columns, F.posexplode(prefix).alias("position", "token"))
    return tokens.select(
        "token",
        "line",
        (F.shiftleft("size", 32) + F.col("position")).alias("slot"),
        *bitmap_cols,
    )


def _unpack_slot(slot_col: str) -> tuple[Column, Column]:
    return F.shiftright(slot_col, 32), F.col(slot_col).bitwiseAND(2**32 - 1)


def _find_near_duplicates(
    rows: DataFrame, candidates: DataFrame, similarity: _JaccardBounds, store: Store
) -> DataFrame:
    """Return the distinct lines that are near duplicates of an earlier line.

    One match is enough to drop a line. When many candidates share a token, each is therefore first compared with the
    earliest one, which resolves most of a near-duplicate cluster. Only the unresolved lines are then compared with
    all of their possible matches.
    """
    line_keys = store(candidates.select("line", *_LINE_KEY).distinct())
    candidate_docs = rows.filter(sieve(line_keys, DOC_KEY))
    contents = store(
        prefiltered_join(
            _explode_lines(candidate_docs).dropDuplicates(_LINE_KEY),
            line_keys,
            _LINE_KEY,
        )
    )

    hot_tokens = store(
        candidates.groupBy("token").count().filter(F.col("count") > _SMALL_GROUP_SIZE)
    )
    first_posting = F.min(F.struct(*_LINE_KEY, "line", "slot", *_BITMAPS)).alias(
        "posting"
    )
    hot_postings = store(
        prefiltered_join(candidates, hot_tokens, ["token"]).drop("count")
    )
    earliest_postings = (
        hot_postings.groupBy("token").agg(first_posting).select("token", "posting.*")
    )
    confirmed_duplicates = store(
        _match_earlier_lines(hot_postings, earliest_postings, contents, similarity)
    )
    unresolved = prefiltered_anti_join(candidates, confirmed_duplicates, ["line"])
    return confirmed_duplicates.union(
        _match_earlier_lines(unresolved, candidates, contents, similarity)
    )


def _match_earlier_lines(
    probes: DataFrame,
    targets: DataFrame,
    contents: DataFrame,
    similarity: _JaccardBounds,
) -> DataFrame:
    """Return the lines in ``probes`` that are similar to an earlier line in ``targets``, verified on the actual words."""
    line_key_a, line_key_b = (
        F.struct(*(f"{side}.{name}" for name in _LINE_KEY)) for side in "ab"
    )
    (size_a, _), (size_b, _) = _unpack_slot("a.slot"), _unpack_slot("b.slot")
    size_sum = size_a + size_b
    extra_matches = similarity.extra_matches(F.least(size_a, size_b))
    # At least one posting must satisfy ``is_early``. The join key enforces this, pruning lines that only share a template.
    is_early = similarity.is_early(*_unpack_slot("slot"))
    probes = probes.withColumn("wants_early", F.explode(F.lit([True, False]))).filter(
        F.col("wants_early") | is_early
    )
    join_condition = (
        similarity.is_possible()
        & (F.col("wants_early") == F.col("is_early"))
        & (line_key_b < line_key_a)
    )
    candidate_pairs = (
        probes.alias("a")
        .join(targets.withColumn("is_early", is_early).alias("b"), join_condition)
        .groupBy(
            "a.line",
            F.col("b.line").alias("earlier"),
            size_sum.alias("sizes"),
            extra_matches.alias("extra"),
        )
        .count()
        .filter(F.col("count") > F.col("extra"))
    )
    # The double space guarantees an empty string among the distinct values, so it can always be subtracted.
    combined_text = F.concat_ws("  ", "content", "original")
    overlap = F.col("sizes") - (F.size(F.array_distinct(_pieces("both"))) - 1)
    return (
        candidate_pairs.join(
            contents.selectExpr("line AS earlier", "content AS original"), "earlier"
        )
        .join(contents, "line")
        .withColumn("both", combined_text)
        .groupBy("line", *_LINE_KEY)
        .agg(
            F.bool_or(similarity.is_reached(overlap, F.col("sizes"))).alias("is_repeat")
        )
        .filter("is_repeat")
    )


def _retained_line_numbers(
    unique_lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return each document's retained line numbers. A first occurrence sets a bit, and a near duplicate clears it."""
    block_start = F.col("line_no").bitwiseAND(-64).alias("start")
    line_keys = unique_lines.select(_LINE_KEY).union(near_duplicates.select(_LINE_KEY))
    flags = F.bit_xor(bit_mask(F.col("line_no"))).alias("flags")
    masks = line_keys.groupBy(*DOC_KEY, block_start).agg(
        flags, F.max("line_no").alias("end")
    )
    line_numbers = F.filter(
        F.sequence("start", "end"),
        lambda line_no: bit_mask(line_no).bitwiseAND(F.col("flags")) != 0,
    )
    return masks.groupBy(DOC_KEY).agg(
        F.sort_array(F.flatten(F.collect_list(line_numbers))).alias("kept")
    )


def _rebuild_documents(rows: DataFrame, retained_lines: DataFrame) -> DataFrame:
    line_numbers = F.coalesce("kept", F.array())
    split_docs = (
        rows.select(*DOC_KEY, "row")
        # Line numbers are far smaller than their texts, so a shuffle hash join is safe and avoids sorting the texts.
        .join(retained_lines.hint("shuffle_hash"), DOC_KEY, "left").select(
            "row", line_numbers.alias("kept"), F.split("row.text", "\n").alias("lines")
        )
    )

    def concat_retained_lines(lines: Column) -> Column:
        return F.array_join(
            F.transform("kept", lambda line_no: F.get(lines, line_no)), "\n"
        )

    # A downstream filter inlines the split. As a lambda argument it is still evaluated once, not once per retained line.
    deduplicated_text = F.transform(F.array("lines"), concat_retained_lines)[0]
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0)).cast("long")
    n_removed = n_lines - F.size("kept")
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.when(n_removed > 0, deduplicated_text).otherwise(F.col("row.text")),
        )
        .withField("n_lines", n_lines)
        .withField("n_removed", n_removed)
    )
    return split_docs.select(updated_row.alias("row")).select("row.*")
