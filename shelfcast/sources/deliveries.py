"""Parse CSV exports delivered to a landing directory, one text file per delivery::

    #{"file_id": 7, "file_name": "north/monday.csv", "delivered_ts": "2011-03-07T18:00:00", "expected_rows": 2}
    Invoice,StockCode,Description,Quantity,InvoiceDate,Price,CustomerID,Country
    ...

The first line is the sender's manifest and the second is the header. Senders should move a file into the
directory only when it is complete, and under a new path; the manifest's ``file_name`` identifies a redelivered
file. Files are read line by line, so Spark can split a large one across tasks.

A large delivery may also be split into several such files. Each repeats the header and the manifest, which then
has two extra fields: ``parts``, the total part count, and ``part``, the file's sequence number.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import materialize
from shelfcast.schemas import EXPORT_FILES, EXPORT_LINES, Schema, to_ddl

TEXT: Schema = {"value": "string"}
MANIFEST_PREFIX = "#"
MANIFEST: Schema = {
    name: dtype for name, dtype in EXPORT_FILES.items() if name != "header_line"
}
PART_FIELDS: Schema = {"part": "bigint", "parts": "bigint"}
NUMBERED_ROWS: Schema = {"path": "string", "value": "string", "row": "bigint"}

_MANIFEST_ROW, _HEADER_ROW = 1, 2
_SPLIT_KEY = ["path", "split_start"]


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a batch or streaming text scan."""
    return text_df.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def add_file_row_numbers(text_df: DataFrame) -> DataFrame:
    """Number each file's rows from 1 and materialize the result.

    ``text_df`` must come from ``with_file_metadata`` and still be in scan order. A row's number is its position
    within its split plus the row count of the file's preceding splits.
    """
    prior_splits = (
        Window.partitionBy("path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.coalesce(F.sum(F.count("*")).over(prior_splits), F.lit(0))
    indexed_df = materialize(
        text_df.withColumn("sequence", F.monotonically_increasing_id())
    )
    offsets_df = materialize(
        indexed_df.groupBy(_SPLIT_KEY).agg(
            (rows_before - F.min("sequence") + 1).alias("offset")
        )
    )
    row_number = (F.col("sequence") + F.col("offset")).alias("row")
    return materialize(
        lookup_join(indexed_df, offsets_df, _SPLIT_KEY).select(
            "path", "value", row_number
        )
    )


def parse_delivery_parts(numbered_df: DataFrame) -> DataFrame:
    """Return each part's ``path``, ``EXPORT_FILES`` columns, position (``place``) and delivery completeness flag.

    Duplicate parts are deduplicated by keeping the first path. A file without a parseable manifest is named after
    its path and has no expected row count, so it is rejected downstream.
    """
    row_number, value = F.col("row"), F.col("value")
    manifest_json = F.substr(value, F.lit(len(MANIFEST_PREFIX) + 1))
    manifest_ddl = to_ddl({**MANIFEST, **PART_FIELDS})
    headers_df = (
        numbered_df.groupBy("path")
        .agg(
            F.from_json(
                F.max(F.when(row_number == _MANIFEST_ROW, manifest_json)), manifest_ddl
            ).alias("manifest"),
            F.max(F.when(row_number == _HEADER_ROW, value)).alias("header_line"),
            F.count_if(row_number > _HEADER_ROW).alias("lines"),
        )
        .select("path", "manifest.*", "header_line", "lines")
        .fillna(1, list(PART_FIELDS))
        .withColumn("file_id", F.coalesce("file_id", F.xxhash64("path")))
        .withColumn("file_name", F.coalesce("file_name", "path"))
    )
    deduped_df = (
        headers_df.groupBy("file_id", "part")
        .agg(F.min(F.struct(*headers_df.columns)).alias("head"))
        .select("head.*")
    )
    by_delivery = Window.partitionBy("file_id")
    return deduped_df.withColumns(
        {
            "place": F.row_number().over(by_delivery.orderBy("part")),
            "lines_before": F.sum("lines").over(by_delivery.orderBy("part"))
            - F.col("lines"),
            "is_complete": F.count("*").over(by_delivery)
            >= F.max("parts").over(by_delivery),
            # Set the header to null when parts have different headers, so that the delivery is rejected.
            "header_line": F.when(
                F.size(F.collect_set("header_line").over(by_delivery)) == 1,
                F.col("header_line"),
            ),
        }
    )


def get_delivered_files(parts_df: DataFrame) -> DataFrame:
    """Return one ``EXPORT_FILES`` row per complete delivery, with the ``path`` of its first part."""
    return parts_df.filter(F.col("is_complete") & (F.col("place") == 1)).select(
        "path", *EXPORT_FILES
    )


def get_delivered_lines(numbered_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Return ``EXPORT_LINES`` rows for complete deliveries, given materialized ``parse_delivery_parts`` output."""
    offsets_df = parts_df.filter("is_complete").select(
        "path", "file_id", "lines_before"
    )
    return (
        lookup_join(
            numbered_df.filter(F.col("row") > _HEADER_ROW), offsets_df, ["path"]
        )
        .withColumns(
            {
                "line_no": F.col("lines_before") + F.col("row") - _HEADER_ROW,
                "line_text": F.col("value"),
            }
        )
        .select(*EXPORT_LINES)
    )
