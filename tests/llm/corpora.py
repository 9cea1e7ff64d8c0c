"""Small synthetic test corpora with random words, injected duplicates and edge-case rows."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc variant row node root line lines kept start spans hash shard slot n_bytes n_lines n_removed "
    "score toxic draw part ids original count odd.name"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text from synthetic words, sampling lower-numbered words more often."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Replace randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"new{seed}x{edit}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return rows covering nulls, empty and long texts, unusual whitespace, extreme IDs, and duplicate IDs and rows."""
    duplicate_text = generate_text(901, 70)
    return [
        (9_001, None),
        (9_002, ""),
        (9_003, " \t\r\n\n\v\f "),
        (9_004, "One"),
        (9_005, "  Ünï çödé İ 漢字 🙂\x00\x1c\x85 TAB\tbed\r\nend\n"),
        (9_006, generate_text(902, 30_000)),
        (9_007, "x" * 20_000),
        (9_008, duplicate_text),
        (9_008, duplicate_text),
        (9_008, generate_text(903, 60)),
        (None, duplicate_text),
        (None, generate_text(904, 55)),
        (None, None),
        (-(2**63), generate_text(905, 52)),
        (2**63 - 2, generate_text(905, 52)),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(_to_arrow_table(rows)).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_documents(data_dir: Path, rows: Sequence[Document]) -> str:
    """Write the rows as the documents table in ``data_dir`` and return the directory path."""
    pq.write_table(_to_arrow_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a standard table without Spark."""
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns), strict=True))


def corpus_order(document: Document) -> tuple[int, int]:
    """Return a sort key that orders by ID (nulls last), then by the signed hash of the text."""
    doc_id, text = document
    text_hash = (
        42
        if text is None
        else int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
    )
    return 2**63 - 1 if doc_id is None else doc_id, text_hash


def multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in local_rows
    )


def _to_arrow_table(rows: Sequence[Document]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], _SCHEMA
    )
