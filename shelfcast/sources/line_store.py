"""Persistent store of clean invoice lines, used by incremental jobs to deduplicate across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import sale_date_column
from shelfcast.operators import joins
from shelfcast.operators.sieves import sieve
from shelfcast.schemas import INVOICE_LINES, LINE_COLUMNS
from shelfcast.sources.batch_tables import AppendTable, month_partition

# Sentinel day for lines with a null sale date.
_UNDATED_PARTITION = -(2**31)


class LineStore(AppendTable):
    """A table of distinct lines. Duplicates share a sale month, so deduplication scans only the matching months."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, INVOICE_LINES, zone=month_partition(sale_date_column())
        )

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the lines that are not yet stored.

        ``lines`` must be deduplicated. It is read several times, so materialize or cache it first.

        Lines whose sale date is not in the table are always new, so they bypass the anti-join and the ``sieve``
        prefilter, which has limited capacity. A few late lines can span every month, so stored lines are
        prefiltered against them before the join.
        """
        stored_df = self.read_near(lines)
        epoch_day = F.coalesce(
            F.unix_date(sale_date_column()), F.lit(_UNDATED_PARTITION)
        )
        is_late = epoch_day.isin(stored_df.agg(F.collect_set(epoch_day)).first()[0])
        late_df = lines.filter(is_late)
        typed_df = late_df.select(
            *(late_df[name].cast(dtype) for name, dtype in INVOICE_LINES.items())
        )
        new_late_df = joins.unseen(
            late_df, stored_df.filter(sieve(typed_df, LINE_COLUMNS)), LINE_COLUMNS
        )
        return new_late_df.unionByName(lines.filter(~is_late))
