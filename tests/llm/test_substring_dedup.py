from unittest.mock import patch

import duckdb
import pyarrow.compute as pc
import pytest

from shelfcast.llm import substring_dedup
from shelfcast.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.words import Words
from tests.llm.corpora import (
    multiset,
    corpus_order,
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    read_table_rows,
    write_documents,
)


def brute_force_substring_dedup(rows, width):
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=corpus_order):
        words, removed_positions, rank = (
            (text or "").encode().split(),
            set(),
            corpus_order((doc_id, text))[0],
        )
        for start in range(len(words) - width + 1):
            if first_seen.setdefault(tuple(words[start : start + width]), rank) < rank:
                removed_positions.update(range(start, start + width))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, retained_words, len(words), len(removed_positions)))
    return multiset(results)


@pytest.mark.parametrize(("width", "vocabulary"), [(2, 60), (7, 4)])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, width, vocabulary):
    rows = [
        (seed // 2, generate_text(seed, seed % 90, vocabulary)) for seed in range(120)
    ]
    rows += [(200 + length, "ha " * length) for length in (6, 7, 30, 8)] + [
        (300, "ha ho " * 20),
        (301, "ho ha " * 9),
    ]
    rows += edge_case_documents()
    result = remove_repeated_passages(documents(spark, rows), width).collect()
    actual = multiset(
        (row.doc_id, row.text.encode().split(), row.n_words, row.n_removed)
        for row in result
    )
    assert actual == brute_force_substring_dedup(rows, width)


def test_compacts_passage_to_one_path_and_span_and_preserves_other_whitespace(spark):
    passage = [f"p{i}" for i in range(400)]
    rows = [
        (1, " ".join(["before", *passage])),
        (2, " own\twords\n" + "  ".join(passage) + "\nthe  end"),
        (3, " ".join(passage[:49])),
    ]
    compact, paths = substring_dedup._compact, []

    def record_paths(edges):
        paths.extend(
            compact(edges).select("source_doc", "source_start", "windows").collect()
        )
        return compact(edges)

    with patch.object(substring_dedup, "_compact", record_paths):
        first, second, third = sorted(
            remove_repeated_passages(documents(spark, rows)).collect()
        )
    assert paths == [(1, 1, 351)]
    assert second == (2, " own\twords\nthe  end", 404, 400, [(2, 400, 1, 1)])
    assert (first.n_removed, third.n_removed) == (0, 0)


def test_hash_collisions_do_not_remove_distinct_words(spark):
    rows = [(1, "a b c d"), (2, "A B C D"), (3, "x a b c d")]

    class CaseInsensitiveWords:
        @staticmethod
        def verbatim(texts):
            return Words.verbatim(pc.utf8_lower(texts))

    with patch.object(substring_dedup, "Words", CaseInsensitiveWords):
        result = remove_repeated_passages(documents(spark, rows), 3)
    assert multiset(result.select("doc_id", "n_removed")) == multiset(
        [(1, 0), (2, 0), (3, 4)]
    )


def test_query_matches_reference_sql(spark, small_dir, tmp_path):
    original = generate_text(1, 300)
    near_duplicates = [
        (5_000 + seed, replace_random_words(original, seed % 30, seed % 3))
        for seed in range(60)
    ]
    rows = (
        read_table_rows(small_dir, "documents", "doc_id", "text")
        + near_duplicates
        + edge_case_documents()
    )
    data_dir = write_documents(tmp_path, rows)
    expected = duckdb.read_parquet(f"{data_dir}/documents.parquet").query(
        "documents", REPEATED_PASSAGES_SQL
    )
    result = repeated_passages(spark, data_dir)
    assert result.columns == expected.columns
    assert multiset(result) == multiset(expected.fetchall())


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
