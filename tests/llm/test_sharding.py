from pyspark.sql import functions as F

from shelfcast.llm.queries import document_shards
from shelfcast.llm.sharding import assign_shards, read_shards, write_shards
from tests.llm.corpora import (
    multiset,
    documents,
    edge_case_documents,
    generate_text,
    read_table_rows,
)


def reference_split_shard(entries, max_bytes, shard=1):
    """Recursively split (id, hash, size) entries on the next hash bit until each shard fits or has a single entry."""
    if len(entries) <= 1 or sum(size for _, _, size in entries) <= max_bytes:
        return [(doc_id, shard) for doc_id, _, _ in entries]
    buckets = (
        [entry for entry in entries if entry[1] >> 64 - shard.bit_length() & 1 == bit]
        for bit in (0, 1)
    )
    return [
        assignment
        for bit, bucket in enumerate(buckets)
        for assignment in reference_split_shard(bucket, max_bytes, 2 * shard + bit)
    ]


def test_splits_only_oversized_buckets_at_any_depth(spark):
    df = documents(
        spark,
        [
            (seed, generate_text(seed, 150 if seed % 4 == 0 else seed % 9))
            for seed in range(1_500)
        ],
    )
    entries = df.select(
        "doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text")
    ).collect()
    sharded_df, manifest = assign_shards(df, 500)
    assert multiset(sharded_df.select("doc_id", "shard")) == multiset(
        reference_split_shard(entries, 500)
    )
    assert manifest.agg(F.max("depth")).first()[0] > 12


def test_bucket_exactly_at_size_limit_is_not_split(spark):
    df = documents(spark, [(1, "ab"), (2, "é"), (3, None)])
    assert assign_shards(df, 4)[1].collect() == [(1, 0, 3, 4)]


def test_writes_edge_case_rows_and_many_duplicates_within_size_limit(spark, tmp_path):
    rows = (
        [(seed, generate_text(seed, 40)) for seed in range(60)]
        + [(7, generate_text(0, 50))] * 60
        + edge_case_documents()
    )
    df = documents(spark, rows)
    write_shards(df, str(tmp_path), 3_000)

    sharded_df, manifest = read_shards(spark, str(tmp_path))
    assert set(sharded_df.columns) == set(df.columns)
    assert multiset(sharded_df.select("doc_id", "text")) == multiset(rows)
    shard_sizes = sharded_df.groupBy("shard").agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    )
    assert multiset(shard_sizes) == multiset(manifest.drop("depth"))
    assert multiset(manifest.filter("n_bytes > 3000").select("n_docs")) == {(1,): 2}


def test_query_returns_each_document_once(spark, small_dir):
    expected = [
        (doc_id, len(text.encode()))
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert multiset(
        document_shards(spark, small_dir).select("doc_id", "n_bytes")
    ) == multiset(expected)


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(documents(spark, []), str(tmp_path))
    assert [df.count() for df in read_shards(spark, str(tmp_path))] == [0, 0]
