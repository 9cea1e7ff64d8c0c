"""Remove long passages that already occur in an earlier document, using a compacted De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a walk in the graph.

1. Deduplicate identical texts, and use minimizers to prune windows that cannot occur in another document.
2. Convert the remaining windows to edges. For edges shared by several documents, record the first occurrence as
   the source position.
3. Join edge heads to edge tails to find the nodes where no walks diverge or merge, and compact the edges through
   those nodes into paths.
4. Locate each path in all later documents with a single lookup, since a document that contains a path's first edge
   contains the whole path. Merge consecutive paths into spans if they are also consecutive in the source.
5. Keep a span only if its words match the words at its source position.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import to_list_array, map_batches, map_rows
from shelfcast.llm.tables import (
    DOC_KEY,
    Store,
    collect_in_batches,
    with_doc_key,
    scratch_tables,
    prefiltered_join,
    materialize_result,
)
from shelfcast.llm.words import Words, window_hashes

WINDOW_WORDS = 50
_EDGE_KEY = ["tail", "head"]
_SOURCE_KEY = ["source_doc", "source_variant"]
_SPAN_KEY = [*DOC_KEY, "start", "length"]
_SOURCE_SPAN_KEY = [*_SOURCE_KEY, "source_start", "length"]
_SPANS_PER_ROW = 4_096
_SPANS_TYPE = (
    "array<struct<start: int, length: int, source_doc_id: long, source_start: int>>"
)


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and repeats within a single document are kept. For each row, returns ``doc_id``, the remaining ``text``
    with its original spacing, ``n_words``, ``n_removed`` and the removed ``spans``. Each span has a zero-based word
    offset, a length and a source position. Spans may overlap.

    Null text has no words and becomes an empty string. Text is never truncated. Rows that share an id, including
    duplicate rows, are not deduplicated against each other, and null ids sort last. Other columns are ignored.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    keyed_docs = with_doc_key(documents).select("doc_id", *DOC_KEY, "text")
    with scratch_tables(documents.sparkSession, "substring-dedup") as materialize:
        sketches = materialize(_minimizer_sketches(keyed_docs, window_words))
        exact_duplicates = materialize(_find_exact_duplicates(sketches, materialize))
        regions = materialize(
            _find_shared_regions(
                sketches.join(exact_duplicates, DOC_KEY, "left_anti"), materialize
            )
        )
        window_edges = materialize(
            _build_window_edges(_join_text(regions, keyed_docs), window_words)
        )
        paths = materialize(_compact(materialize(_find_repeated_edges(window_edges))))
        spans = materialize(
            _merge_into_spans(
                prefiltered_join(window_edges, paths, _EDGE_KEY), window_words
            ).unionByName(exact_duplicates)
        )
        span = F.struct(
            "start",
            "length",
            F.col("source_doc").alias("source_doc_id"),
            "source_start",
        )
        spans_by_doc = (
            _verify_spans(spans, keyed_docs, materialize)
            .groupBy(DOC_KEY)
            .agg(F.sort_array(F.collect_list(span)))
        )
        spans_to_remove = materialize_result(
            spans_by_doc.toDF(*DOC_KEY, "spans"), "repeated-spans"
        )
    docs_with_spans = keyed_docs.join(spans_to_remove, DOC_KEY, "left").select(
        "doc_id", F.col("text").cast("binary"), "spans"
    )
    return map_rows(
        docs_with_spans,
        _remove_spans,
        f"doc_id long, text string, n_words long, n_removed long, spans {_SPANS_TYPE}",
    )


def _minimizer_sketches(keyed_docs: DataFrame, window_words: int) -> DataFrame:
    """Sketch each text as runs of consecutive windows that share a minimizer, dropping texts shorter than a window.

    A window's minimizer is the smallest hash of its half-length n-grams, so equal windows have equal minimizers.
    """
    ngram_words = (window_words + 1) // 2

    def sketch_batch(batch: pa.RecordBatch) -> Sequence:
        words = Words.verbatim(batch["text"])
        starts, row_indices = words.window_starts(window_words)
        minimizers = _sliding_minimum(
            window_hashes(words.hashes, ngram_words), window_words - ngram_words + 1
        )[starts]
        run_starts = np.flatnonzero(
            (minimizers != np.roll(minimizers, 1))
            | (np.diff(row_indices, prepend=-1) != 0)
        )
        fields = {
            "minimizer": minimizers[run_starts].view(np.int64),
            "start": starts[run_starts] - words.offsets[row_indices[run_starts]],
            "windows": np.diff(run_starts, append=len(starts)),
        }
        offsets = np.searchsorted(
            row_indices[run_starts], np.arange(batch.num_rows + 1)
        )
        runs = to_list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
        )
        return batch["doc"], batch["variant"], batch["digest"], words.counts(), runs

    texts = keyed_docs.select(
        *DOC_KEY, F.unhex(F.sha2("text", 256)).alias("digest"), "text"
    )
    runs_type = "array<struct<minimizer: long, start: int, windows: int>>"
    sketches = map_batches(
        texts,
        sketch_batch,
        f"doc long, variant long, digest binary, length int, runs {runs_type}",
    )
    return sketches.filter(F.col("length") >= window_words).dropDuplicates(DOC_KEY)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_exact_duplicates(sketches: DataFrame, materialize: Store) -> DataFrame:
    """Return one full-length span for each exact duplicate of an earlier text. These add no new edges to the graph."""
    originals = materialize(
        sketches.groupBy("digest").agg(F.min("doc").alias("source_doc"))
    )
    return (
        sketches.join(originals, "digest")
        .filter("doc > source_doc")
        .select(*DOC_KEY, "length", "source_doc")
        .withColumns(
            {
                "start": F.lit(0),
                "source_variant": F.col("variant"),
                "source_start": F.lit(0),
            }
        )
    )


def _find_shared_regions(sketches: DataFrame, materialize: Store) -> DataFrame:
    """Collect each document's runs whose minimizer also occurs in another document."""
    runs = sketches.select(*DOC_KEY, F.inline("runs"))
    minimizer_flags = runs.groupBy("minimizer").agg(
        (F.min("doc") < F.max("doc")).alias("is_shared")
    )
    shared_minimizers = materialize(
        minimizer_flags.filter("is_shared").select("minimizer")
    )
    regions = F.collect_list(F.struct("start", "windows")).alias("regions")
    return (
        prefiltered_join(runs, shared_minimizers, ["minimizer"])
        .groupBy(DOC_KEY)
        .agg(regions)
    )


def _join_text(df: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    return prefiltered_join(
        keyed_docs.select(*DOC_KEY, "text").dropDuplicates(DOC_KEY), df, DOC_KEY
    )


def _build_window_edges(regions: DataFrame, window_words: int) -> DataFrame:
    """Return one row per window in the regions, with its start offset and its edge's tail and head nodes."""

    def build_edges(batch: pa.RecordBatch) -> Sequence:
        words = Words.verbatim(batch["text"])
        nodes = window_hashes(words.hashes, window_words - 1).view(np.int64)
        region_starts, counts = (
            field.to_numpy() for field in batch["regions"].flatten().flatten()
        )
        region_row_indices = np.repeat(
            np.arange(batch.num_rows), batch["regions"].value_lengths()
        )
        row_indices = np.repeat(region_row_indices, counts)
        starts = np.arange(len(row_indices)) + np.repeat(
            region_starts - np.cumsum(counts) + counts, counts
        )
        tails = words.offsets[row_indices] + starts
        return (
            batch["doc"].take(row_indices),
            batch["variant"].take(row_indices),
            starts,
            nodes[tails],
            nodes[tails + 1],
        )

    return map_batches(
        regions, build_edges, "doc long, variant long, start int, tail long, head long"
    )


def _find_repeated_edges(window_edges: DataFrame) -> DataFrame:
    """Find edges shared by several documents, with their first occurrence and a checksum of the walks at each end."""

    def checksum_walks(position: Column) -> Column:
        return F.bit_xor(F.xxhash64(*DOC_KEY, position))

    source = F.struct(
        *(F.col(name).alias(f"source_{name}") for name in (*DOC_KEY, "start"))
    )
    edges = window_edges.groupBy(_EDGE_KEY).agg(
        F.min(source).alias("source"),
        F.max("doc").alias("last_doc"),
        checksum_walks(F.col("start")).alias("tail_walks"),
        checksum_walks(F.col("start") + 1).alias("head_walks"),
    )
    return edges.filter("last_doc > source.source_doc").select(
        *_EDGE_KEY, "source.*", "tail_walks", "head_walks"
    )


def _compact(edges: DataFrame) -> DataFrame:
    """Return the first edge, source position and number of ``windows`` of each maximal non-branching path.

    Two edges are merged if they meet at a node and are traversed by exactly the same walks. A path's edges are
    therefore consecutive in its source document, where each path start is paired with the next path end.
    This requires a single join regardless of path length.
    """
    source_cols = [*_SOURCE_KEY, "source_start"]
    outgoing = edges.select(
        *source_cols,
        F.col("tail").alias("node"),
        F.col("tail_walks").alias("walks"),
        "head",
    )
    incoming = edges.select(
        *_SOURCE_KEY, F.col("source_start") + 1, "head", "head_walks", F.lit(True)
    )
    nodes = outgoing.join(
        incoming.toDF(*source_cols, "node", "walks", "is_reached"),
        ["node", "walks", *source_cols],
        "full",
    )
    endpoints = nodes.filter("head IS NULL OR is_reached IS NULL")
    window_spec = Window.partitionBy(_SOURCE_KEY).orderBy(
        "source_start", F.asc_nulls_first("head")
    )
    n_windows = F.lead("source_start").over(window_spec) - F.col("source_start")
    return endpoints.select(
        F.col("node").alias("tail"), "head", *source_cols, n_windows.alias("windows")
    ).dropna(subset="head")


def _merge_into_spans(path_matches: DataFrame, window_words: int) -> DataFrame:
    """Merge each document's matches to paths from earlier documents into maximal spans from a single source."""
    shift = (F.col("start") - F.col("source_start")).alias("shift")
    alignment_key = [*DOC_KEY, *_SOURCE_KEY, "shift"]
    cumulative_windows = F.sum("windows").over(
        Window.partitionBy(alignment_key).orderBy("start")
    )
    return (
        path_matches.filter("doc > source_doc")
        .select(*DOC_KEY, *_SOURCE_KEY, shift, "start", "windows")
        .withColumn("skipped", F.col("start") + F.col("windows") - cumulative_windows)
        .groupBy(*alignment_key, "skipped")
        .agg(
            F.min("start").alias("start"),
            (F.sum("windows") + window_words - 1).cast("int").alias("length"),
        )
        .select(
            *_SPAN_KEY,
            *_SOURCE_KEY,
            (F.col("start") - F.col("shift")).alias("source_start"),
        )
    )


def _verify_spans(
    spans: DataFrame, keyed_docs: DataFrame, materialize: Store
) -> DataFrame:
    """Keep only spans whose words have the same SHA-256 digest as the words at their source position."""
    spans_to_hash = (
        spans.select(_SPAN_KEY).union(spans.select(_SOURCE_SPAN_KEY)).distinct()
    )
    span_batches = materialize(
        collect_in_batches(
            spans_to_hash, DOC_KEY, F.array("start", "length"), _SPANS_PER_ROW
        )
    )
    texts = _join_text(span_batches, keyed_docs).select(
        *DOC_KEY, F.col("text").cast("binary"), "batch"
    )
    digests = materialize(
        map_rows(
            texts,
            _span_digests,
            "doc long, variant long, start int, length int, digest binary",
        )
    )
    source_join_keys = [*_SOURCE_SPAN_KEY, "digest"]
    return spans.join(digests, _SPAN_KEY).join(
        digests.toDF(*source_join_keys), source_join_keys, "left_semi"
    )


def _span_digests(
    doc: int, variant: int, text: bytes, spans: list[list[int]]
) -> Iterator[tuple]:
    words = text.split()
    for start, length in spans:
        yield doc, variant, start, length, sha256(
            b" ".join(words[start : start + length])
        ).digest()


def _remove_spans(
    doc_id: int | None, text: bytes | None, spans: list[dict] | None
) -> Iterator[tuple]:
    """Remove the words covered by the spans, along with their trailing whitespace."""
    data = np.frombuffer(text or b"", np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.flatnonzero(
        np.diff(in_word.view(np.int8), prepend=np.int8(0)) == 1
    )
    is_removed = np.zeros(len(word_starts), bool)
    for span in spans or ():
        is_removed[span["start"] : span["start"] + span["length"]] = True
    if spans:
        data = data[
            np.repeat(
                np.append(True, ~is_removed),
                np.diff(word_starts, prepend=0, append=len(data)),
            )
        ]
    yield doc_id, data.tobytes(), len(word_starts), np.count_nonzero(
        is_removed
    ), spans or []
