"""Queries that run each operator with its default settings on the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import flag_contaminated
from shelfcast.llm.embedding_dedup import embedding_components
from shelfcast.llm.line_dedup import dedup_lines
from shelfcast.llm.sentence_pieces import check_round_trip, encode_pieces
from shelfcast.llm.sharding import read_shards, write_shards
from shelfcast.llm.simhash import simhash_components
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.token_store import read_tokens, write_tokens
from shelfcast.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import new_work_dir
from shelfcast.sources.readers import table_path

# DuckDB equivalent of ``repeated_passages``.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words, row_number() OVER () AS row_no
    FROM documents
), places AS (
    SELECT row_no, coalesce(doc_id, 9223372036854775807) AS doc_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place
                                              ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS content
    FROM places
), repeats AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM repeats
)
SELECT texts.doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (row_no)
GROUP BY row_no, texts.doc_id
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split, excluding the 20% held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and score every document, flagging those in the held-out split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, train_toxicity(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids as directly addressable codes, then read them back and checksum them."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read_corpus_table(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to size-bounded shards, and return each document's shard assignment."""
    path = new_work_dir(spark, "shards")
    write_shards(read_corpus_table(spark, data_dir, "documents"), path)
    sharded, manifest = read_shards(spark, path)
    assignments = sharded.select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")
    )
    shard_stats = manifest.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    return lookup_join(assignments, shard_stats, ["shard"]).select(
        *assignments.columns, "depth", "shard_docs", "shard_bytes"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and check whether it round-trips to the original text."""
    return check_round_trip(
        encode_pieces(read_corpus_table(spark, data_dir, "documents"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, dropping lines whose word-level Jaccard similarity with an earlier line is at least 0.8."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking documents within a Hamming distance of 2."""
    return simhash_components(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component, linking same-label vectors with cosine similarity >= 0.93."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))
