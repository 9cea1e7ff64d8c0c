import shutil
from pathlib import Path

import pytest

import corpus_pipeline
from shelfcast.llm.queries import read_corpus_table
from tests.llm.corpora import (
    multiset,
    documents,
    edge_case_documents,
    generate_text,
    read_table_rows,
    write_documents,
)


def run_stages(spark, docs, data_dir, output_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results.append(docs)
    return results


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_removes_its_target_documents(spark, medium_dir, tmp_path):
    words = [f"own{i}" for i in range(120)]
    (benchmark_text,), *_ = read_table_rows(medium_dir, "benchmark", "text")
    # Synthetic documents: clean text, insults, a reordered line, a rewrapped copy, a benchmark quote, a partial duplicate.
    injected_docs = {
        9_000: " ".join(words),
        9_001: "you stupid pathetic idiot, worthless disgusting moron, trash scum loser clown",
        9_002: " ".join(reversed(words)),
        9_003: " ".join(words[:60]) + "\n" + " ".join(words[60:]),
        9_004: f"{generate_text(1, 150)} {' '.join(benchmark_text.split())}",
        9_005: " ".join(words) + "\nfresh1 fresh2",
    }
    docs = read_corpus_table(spark, medium_dir, "documents")
    injected_rows = [
        (doc_id, text, "en", "test", len(text))
        for doc_id, text in injected_docs.items()
    ]
    docs = docs.union(spark.createDataFrame(injected_rows, docs.schema))

    *filtered_dfs, encoded_df = run_stages(spark, docs, medium_dir, tmp_path)

    assert [
        sorted(set(injected_docs) - collect_doc_ids(df)) for df in filtered_dfs
    ] == [
        [9_001],
        [9_001, 9_002],
        [9_001, 9_002, 9_003],
        [9_001, 9_002, 9_003, 9_004],
    ]
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert filtered_dfs[-1].filter("doc_id = 9005").select(
        "text", "n_chars"
    ).collect() == [("fresh1 fresh2", 13)]
    assert collect_doc_ids(encoded_df.filter("round_trip")) == collect_doc_ids(
        filtered_dfs[-1]
    )
    assert encoded_df.count() > 0.7 * docs.count()


@pytest.fixture
def side_tables(small_dir, tmp_path):
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copyfile(Path(small_dir, name), tmp_path / name)
    return tmp_path


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, side_tables
):
    docs = documents(spark, edge_case_documents())
    *filtered_dfs, encoded_df = run_stages(spark, docs, str(side_tables), side_tables)
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    expected_ids = [9_001, 9_004, 9_005, 9_006, 9_007, 9_008, 9_008, None, -(2**63)]
    assert multiset(encoded_df.select("doc_id")) == multiset(
        (doc_id,) for doc_id in expected_ids
    )


def test_pipeline_completes_on_empty_corpus(spark, side_tables):
    result = corpus_pipeline.run(spark, write_documents(side_tables, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_tokens", "ids", "round_trip"],
        0,
    )


def test_removes_repeated_lines_without_python_on_executors(
    spark, small_dir, monkeypatch
):
    monkeypatch.delattr("shelfcast.llm.line_dedup.map_batches")
    monkeypatch.delattr("shelfcast.llm.line_dedup.map_partitions")
    docs = documents(spark, [(1, "a b"), (2, "b a\nc"), (3, "c")])
    deduplicated_df = corpus_pipeline.remove_repeated_lines(spark, docs, small_dir)
    assert multiset(deduplicated_df.select("doc_id", "text")) == multiset(
        [(1, "a b"), (2, "c")]
    )
