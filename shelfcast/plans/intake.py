"""Batch ingestion into the ``clean_lines`` table, shared by the incremental jobs."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import IntegrityError
from shelfcast.functions.rules import CleaningRules
from shelfcast.operators import cleaning
from shelfcast.operators.grouping import aggregate_in_parts
from shelfcast.runtime import materialize, run_concurrently
from shelfcast.schemas import INVOICE_ARRIVALS, LINE_COLUMNS, Schema
from shelfcast.sources import files
from shelfcast.sources.batch_tables import INITIAL_LOAD, AppendTable
from shelfcast.sources.line_store import LineStore
from shelfcast.sources.readers import read_arrived_files, read_stored_lines

BATCH_RECEIPTS: Schema = {
    "batch_no": "int",
    "received": "bigint",
    "rejected": "bigint",
    "checksum": "bigint",
}


class BatchReceipt(NamedTuple):
    """Row counts and checksum recorded when a batch is first received."""

    number: int
    received: int
    rejected: int
    checksum: int


class BatchIngestor:
    """Validates incoming batches and initializes ``lines`` from the history. Failed checks raise before any write."""

    def __init__(
        self,
        spark: SparkSession,
        history_path: str,
        arrivals_path: str,
        table_dir: str,
        rules: CleaningRules,
    ):
        self.arrivals = read_arrived_files(spark, arrivals_path, INVOICE_ARRIVALS)
        self.lines = LineStore(spark, files.join(table_dir, "clean_lines"))
        self._rules = rules
        self._receipts = AppendTable(
            spark, files.join(table_dir, "receipts"), BATCH_RECEIPTS
        )
        history = read_stored_lines(spark, history_path)

        agg_exprs = (
            F.count("*"),
            F.count_if(~rules.is_demand()),
            F.sum(F.hash(*INVOICE_ARRIVALS)),
        )
        batch_stats = materialize(
            self.arrivals.groupBy("batch_no").agg(*agg_exprs).toDF(*BATCH_RECEIPTS)
        )
        self._batches = sorted(map(BatchReceipt._make, batch_stats.collect()))
        if new_batch_ids := self._check_against_receipts():
            self._receipts.append_next(
                new_batch_ids[-1],
                batch_stats.filter(F.col("batch_no") >= new_batch_ids[0]),
            )
        self.lines.append(INITIAL_LOAD, cleaning.clean_lines(history, rules))

    def history(self) -> DataFrame:
        """Return the cleaned lines from the initial load."""
        return self.lines.read([INITIAL_LOAD])

    def merge_after(self, last_batch_id: int | None) -> list[BatchReceipt]:
        """Merge the batches after ``last_batch_id`` into ``lines`` and return their receipts in order.

        Each line is assigned to the earliest batch that contains it. This allows a single lookup against the
        large stored table for all pending batches, and makes them disjoint so they can be written concurrently.
        """
        batches = [
            batch
            for batch in self._batches
            if last_batch_id is None or batch.number > last_batch_id
        ]
        if not batches:
            return []
        valid_lines = cleaning.demand_lines(
            self.arrivals.filter(F.col("batch_no") >= batches[0].number), self._rules
        )
        deduplicated_lines = materialize(
            aggregate_in_parts(valid_lines, cleaning.ORDER_KEY, _deduplicate_arrivals)
        )
        new_lines = materialize(self.lines.unseen(deduplicated_lines))

        def append_batch(batch: BatchReceipt) -> None:
            self.lines.append(
                batch.number, new_lines.filter(F.col("batch_no") == batch.number)
            )

        run_concurrently(
            new_lines.sparkSession, *(partial(append_batch, batch) for batch in batches)
        )
        self.lines.compact()
        return batches

    def _check_against_receipts(self) -> list[int]:
        """Return the IDs of batches with no stored receipt. Raise if a batch was modified or arrived out of order."""
        receipts_by_id = {
            row.batch_no: BatchReceipt._make(row)
            for row in self._receipts.read().collect()
        }
        for batch in self._batches:
            receipt = receipts_by_id.get(batch.number, batch)
            if (receipt.received, receipt.checksum) != (batch.received, batch.checksum):
                raise IntegrityError(
                    f"Batch {batch.number} has changed since it was taken in: it had {receipt.received} rows and has "
                    f"{batch.received}. Deliver further rows as a new batch."
                )
        new_batch_ids = [
            batch.number
            for batch in self._batches
            if batch.number not in receipts_by_id
        ]
        if new_batch_ids and receipts_by_id and new_batch_ids[0] < max(receipts_by_id):
            raise IntegrityError(
                f"Batch {new_batch_ids[0]} came after batch {max(receipts_by_id)}; give it a higher number."
            )
        return new_batch_ids


def _deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*LINE_COLUMNS).agg(F.min("batch_no").alias("batch_no"))
