"""Corpus preprocessing pipeline: toxicity filtering, line dedup, near-dedup, decontamination and tokenization.

Each stage reads the full output of the previous stage. All but the last preserve the input columns, so extra
columns pass through regardless of name. Rows with null or empty text are retained, except that they count as
near-duplicates of each other. Rows with a null id sort last. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.line_dedup import dedup_lines
from shelfcast.llm.queries import read_corpus_table, training_labels
from shelfcast.llm.sentence_pieces import check_round_trip, encode_pieces
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.tables import materialize_result
from shelfcast.llm.toxicity import drop_toxic, train_toxicity
from shelfcast.runtime import new_work_dir
from shelfcast.sources import files, sinks


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop documents classified as toxic."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result."""
    deduped = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    updated = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated = updated.withField(
            "n_chars",
            F.when(deduped.n_removed > 0, length).otherwise(deduped.original.n_chars),
        )
    should_keep = (deduped.n_removed == 0) | deduped.text.rlike(r"[^\x20\x09-\x0D]")
    return deduped.filter(should_keep).select(updated.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster. Also removes duplicate rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    # Materialize between the two steps so that a task needs one Python worker instead of two.
    return check_round_trip(materialize_result(encode_pieces(docs), "piece-ids"))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory for the next stage to read."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = sinks.write_table(stage(spark, docs, sf_dir), files.join(work_dir, name))
    return docs
