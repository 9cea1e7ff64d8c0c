import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from shelfcast.llm.queries import benchmark_contamination
from shelfcast.llm.tiling import greedy_tiles
from tests.llm.corpora import (
    multiset,
    documents,
    edge_case_documents,
    generate_text,
    read_table_rows,
)

WORD_HASHES = np.random.default_rng(0).integers(0, 2**64, 3, np.uint64)


def brute_force_tiles(item, document, min_match):
    """Compute greedy string tiling by brute force: try all offset pairs, mask the first longest match and repeat."""
    item = [*item, "item end"]
    document = [*document, "document end"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                length = 0
                while item[item_start + length] == document[doc_start + length]:
                    length += 1
                if length > best[2]:
                    best = (item_start, doc_start, length)
        item_start, doc_start, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        (
            item[item_start : item_start + length],
            document[doc_start : doc_start + length],
        ) = ["used"] * length, ["taken"] * length


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").withColumn(
        "doc_id", F.lit("extra")
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=25),
    st.integers(1, 4),
)
def test_greedy_tiles_matches_brute_force(item, document, min_match):
    assert greedy_tiles(
        WORD_HASHES[item], WORD_HASHES[document], min_match
    ) == brute_force_tiles(item, document, min_match)


def test_seed_join_finds_all_matching_pairs(spark):
    rows = [(seed, generate_text(seed, 5 + seed, vocabulary=7)) for seed in range(50)]
    items = [
        (seed, generate_text(100 + seed, 3 + 2 * seed, vocabulary=7))
        for seed in range(15)
    ]
    tilings = (
        (
            doc_id,
            item_id,
            brute_force_tiles(item.split(), text.split(), 3),
            len(item.split()),
        )
        for doc_id, text in rows
        for item_id, item in items
    )
    expected = [
        (*pair, tiles)
        for *pair, tiles, num_words in tilings
        if sum(tile[2] for tile in tiles) >= num_words / 2
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, items), min_match=3)
    assert multiset(leaks.drop("coverage")) == multiset(expected)
    assert 50 < len(expected) < 700


def test_detects_reordered_and_reformatted_items_among_edge_cases(spark):
    words = [f"q{index}" for index in range(20)]
    item = " ".join(words)
    contaminated = [
        (
            1,
            " ".join(
                [*words[15:], "noise", *words[5:10], *words[:5], "more", *words[10:15]]
            ),
        ),
        (2, f"{generate_text(1, 20_000)} “{'—'.join(words).upper()}”"),
        (3, " ".join(words[:10])),
        (3, " ".join(words[:10])),
        (None, item),
    ]
    clean = [
        (4, " ".join(words[:9] * 3)),
        (5, " ".join(reversed(words))),
        (3, "too short"),
        *edge_case_documents(),
    ]
    documents_df = documents(spark, contaminated + clean)
    benchmark_df = benchmark(
        spark,
        [(8, item), (8, item), (7, item), (1, None), (2, ""), (None, "too short")],
    )

    flagged_df = flag_contaminated(documents_df, benchmark_df)

    expected_matches = [
        (1, 2, 7, 1.0),
        (2, 2, 7, 1.0),
        (3, 2, 7, 0.5),
        (3, 2, 7, 0.5),
        (None, 2, 7, 1.0),
    ]
    expected = expected_matches + [(doc_id, 0, None, None) for doc_id, _ in clean]
    assert multiset(
        flagged_df.select("doc_id", "n_items", "item_id", "coverage")
    ) == multiset(expected)
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert multiset(decontaminated_df.select("doc_id", "text")) == multiset(clean)


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, medium_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text) for (text,) in read_table_rows(medium_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert multiset(
        benchmark_contamination(spark, medium_dir).select("doc_id", "contaminated")
    ) == multiset(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, "a b c d")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c d")]), benchmark(spark, [])
        ).count()
        == 1
    )
