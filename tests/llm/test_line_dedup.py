import random
from fractions import Fraction
from unittest.mock import patch

import pytest

from shelfcast.llm import line_dedup, tables
from shelfcast.llm.line_dedup import dedup_lines
from shelfcast.llm.queries import deduplicated_lines, read_corpus_table
from tests.llm.corpora import (
    multiset,
    corpus_order,
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    read_table_rows,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def brute_force_line_dedup(rows, threshold=Fraction(4, 5)):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_order):
        lines = [] if text is None else text.split("\n")
        retained = []
        for line in lines:
            words = frozenset(line.encode().split())
            overlaps = ((len(words & other), len(words) + len(other)) for other in seen)
            if not any(
                n_shared and Fraction(n_shared, n_total - n_shared) >= threshold
                for n_shared, n_total in overlaps
            ):
                retained.append(line)
            seen.add(words)
        results[doc_id, text] = (
            doc_id,
            None if text is None else "\n".join(retained),
            len(lines),
            len(lines) - len(retained),
        )
    return multiset(results[row] for row in rows)


def make_near_duplicate_lines():
    """Generate documents whose lines vary in length and have variants on both sides of each similarity threshold."""
    rng, lines = random.Random(3), []
    for seed, length in enumerate([1, 2, 4, 5, 9, 10, 20, 45, 95, 104, 120, 200, 700]):
        words = [f"f{seed}w{i}" for i in range(length)]
        for variant in range(30):
            sampled_words = rng.sample(words, length - rng.randrange(length // 4 + 1))
            lines.append(
                replace_random_words(
                    " ".join(sampled_words), variant % 7, rng.randrange(length // 8 + 2)
                )
            )
    lines += [generate_text(seed, 1 + seed % 9, vocabulary=12) for seed in range(200)]
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
@pytest.mark.parametrize("jvm_only", [False, True], ids=["batches", "jvm"])
def test_candidate_filters_have_no_false_negatives(
    spark, monkeypatch, threshold, jvm_only
):
    # Counters with 45 or more words use the common-word code path; the rest use the rare-word path.
    monkeypatch.setattr(line_dedup, "_COMMON_LEVEL", 11)
    rows = make_near_duplicate_lines() + edge_case_documents()
    df = documents(spark, rows)
    result = dedup_lines(df, float(threshold), counter_bits=10, jvm_only=jvm_only)
    assert result.columns == df.columns
    assert multiset(result.select(*RESULT_COLUMNS)) == brute_force_line_dedup(
        rows, threshold
    )
    assert set(multiset(result.select("kept", "`odd.name`"))) == {("extra", "extra")}


def test_removed_lines_still_match_later_lines_and_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d\n\nd c b a"),
        (2, "a b c d e\n\nk l m"),
        (3, "a b\tc d e f"),
        (4, "k l m n"),
    ]
    result = dedup_lines(documents(spark, rows), counter_bits=4).select(*RESULT_COLUMNS)
    assert multiset(result) == multiset(
        [
            (1, "a b c d\n", 3, 1),
            (2, "\nk l m", 3, 1),
            (3, "", 1, 1),
            (4, "k l m n", 1, 0),
        ]
    )


def test_standard_table_matches_brute_force(spark, small_dir):
    expected = brute_force_line_dedup(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert multiset(deduplicated_lines(spark, small_dir)) == expected


def test_jvm_only_deduplicates_standard_table_without_python_udfs(
    spark, small_dir, capsys
):
    write_and_read = tables._write_and_read

    def explain_and_materialize(df, path):
        df.explain()
        return write_and_read(df, path)

    with patch.object(tables, "_write_and_read", explain_and_materialize):
        result = dedup_lines(
            read_corpus_table(spark, small_dir, "documents").select("doc_id", "text"),
            jvm_only=True,
        )
    result.explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "AS levels")
    )
    assert multiset(result) == brute_force_line_dedup(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )


def test_downstream_filter_does_not_resplit_text_per_line(spark, capsys):
    lines = [f"line{i}" for i in range(5_000)]
    df = documents(spark, [(1, "line0"), (2, "\n".join(lines))]).select(
        "doc_id", "text"
    )
    result = dedup_lines(df, counter_bits=10).filter("text LIKE 'line1%'")
    result.explain()
    assert "lambdafunction(split(" not in capsys.readouterr().out
    assert multiset(result) == multiset([(2, "\n".join(lines[1:]), 5_000, 1)])


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, []), counter_bits=4).count() == 0


def test_query_runs_no_python_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(line_dedup, "map_batches")
    monkeypatch.delattr(line_dedup, "map_partitions")
    documents(spark, [(1, "a b"), (2, "b a\nc")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert multiset(deduplicated_lines(spark, str(tmp_path))) == multiset(
        [(1, "a b", 1, 0), (2, "c", 2, 1)]
    )
