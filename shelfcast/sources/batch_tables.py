"""Parquet tables that incremental and streaming jobs update one numbered batch at a time.

Each batch is written to its own subdirectory and is committed once Spark writes the success marker.
An interrupted write is invisible to readers and is retried on the next run, while a committed batch is never
rewritten. Earlier directories are immutable, so write cost scales with the change rather than the table.

A table may define a ``zone``: a clustering expression with bounded cardinality, such as a month or a hash bucket,
by which its files are sorted. Lookups filter on the zones they need, and Parquet statistics skip the other pages.
Unlike directory partitioning, this needs no extra shuffle and does not split a small batch into many files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.errors import IntegrityError
from shelfcast.runtime import cached
from shelfcast.schemas import Schema, to_ddl
from shelfcast.sources import files, sinks

# Batch ID and path label of a table's initial load. The ID sorts before every regular batch.
INITIAL_LOAD = -(2**63)
_INITIAL_LABEL = "initial"
MAX_BATCHES = 24
KEY_BUCKETS = 16_384

_BATCH = "batch"
_SNAPSHOT = "snapshot"
_MERGED = "_merged"
_VERSION, _ZONE = "_version", "_zone"


def month_partition(date_col: Column | str) -> Column:
    """Return the calendar month as a ``yyyyMM`` zone value, or 0 for null dates."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(0))


def hash_bucket(*key: str) -> Column:
    """Hash the key columns into one of ``KEY_BUCKETS`` buckets."""
    return F.pmod(F.hash(*key), KEY_BUCKETS)


class _Folder(NamedTuple):
    batch: int
    kind: str

    @classmethod
    def parse(cls, name: str) -> "_Folder":
        kind, label = name.split("=")
        return cls(INITIAL_LOAD if label == _INITIAL_LABEL else int(label), kind)

    @property
    def name(self) -> str:
        return f"{self.kind}={_INITIAL_LABEL if self.batch == INITIAL_LOAD else self.batch}"


class _CompactedDir(NamedTuple):
    first: int
    last: int
    batches: int

    @property
    def name(self) -> str:
        return files.join(_MERGED, "_".join(map(str, self)))


class _BatchTable:
    """Base class for tables stored as one directory per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        max_batches: int = MAX_BATCHES,
        zone: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.max_batches = max_batches
        self.zone = zone

    def finished_batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [folder.batch for folder in self._finished_folders()]

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, or ``None`` if nothing has been committed."""
        return max(self.finished_batches(), default=None)

    def _finished_folders(self) -> list[_Folder]:
        return sorted(
            map(_Folder.parse, files.list_committed_subdirs(self.spark, self.path))
        )

    def _location(self, folder: _Folder | _CompactedDir) -> str:
        return files.join(self.path, folder.name)

    def _scan(
        self, folders: Sequence[_Folder | _CompactedDir], near: DataFrame | None = None
    ) -> DataFrame:
        """Read all stored columns, filtered to the zones present in ``near`` if it is given."""
        schema = to_ddl({**self.schema, _VERSION: "bigint", _ZONE: "int"})
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(*map(self._location, folders))
        if near is None or self.zone is None:
            return df
        # Data written without a zone is always scanned.
        return df.filter(
            F.col(_ZONE).isin(near.agg(F.collect_set(self.zone)).first()[0])
            | F.col(_ZONE).isNull()
        )

    def _save(self, folder: _Folder | _CompactedDir, df: DataFrame) -> None:
        if self.zone is not None:
            df = df.withColumn(_ZONE, self.zone).sortWithinPartitions(_ZONE)
        sinks.save(df, self._location(folder))


class AppendTable(_BatchTable):
    """An append-only table that writes each batch exactly once.

    ``compact`` merges small directories into larger ones of doubling size. A full read therefore opens at most
    ``max_batches`` directories plus a logarithmic number of compacted ones, and compacted batches can be archived.
    """

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed. Different batches may be appended concurrently."""
        folder = _Folder(batch_id, _BATCH)
        if not files.has_success_marker(self.spark, self._location(folder)):
            if any(
                INITIAL_LOAD < batch_id <= compacted.last
                for compacted in self._merged_folders()
            ):
                raise IntegrityError(
                    f"Batch {batch_id} comes too late: {self.path} is compacted beyond it."
                )
            self._save(folder, df.select(*self.schema))

    def append_next(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, then ``compact``. Batches must be written in order."""
        self.append(batch_id, df)
        self.compact()

    def compact(self) -> None:
        """Merge all uncompacted batches but the latest if there are too many. No earlier batch may be pending."""
        compacted = self._merged_folders()
        candidates = [
            folder
            for folder in self._unmerged_folders(compacted)
            if folder.batch != INITIAL_LOAD
        ][:-1]
        if len(candidates) >= self.max_batches:
            target = _CompactedDir(
                candidates[0].batch, candidates[-1].batch, len(candidates)
            )
            sources = [*candidates]
            while compacted and compacted[-1].batches <= target.batches:
                sources.append(previous := compacted.pop())
                target = _CompactedDir(
                    previous.first, target.last, previous.batches + target.batches
                )
            self._save(target, self._scan(sources).select(*self.schema))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given committed batches, or the whole table by default."""
        folders = (
            self._live_folders()
            if batch_ids is None
            else [_Folder(batch_id, _BATCH) for batch_id in batch_ids]
        )
        return self._scan(folders).select(*self.schema)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows in the zones present in ``df``."""
        return self._scan(self._live_folders(), near=df).select(*self.schema)

    def _live_folders(self) -> list[_Folder | _CompactedDir]:
        compacted = self._merged_folders()
        return [*compacted, *self._unmerged_folders(compacted)]

    def _merged_folders(self) -> list[_CompactedDir]:
        """Return the compacted directories not superseded by a larger one, in batch order."""
        names = files.list_committed_subdirs(self.spark, files.join(self.path, _MERGED))
        committed = [_CompactedDir(*map(int, name.split("_"))) for name in names]
        live = []
        for folder in sorted(
            committed, key=lambda folder: (folder.first, -folder.last)
        ):
            if not live or folder.first > live[-1].last:
                live.append(folder)
        return live

    def _unmerged_folders(self, compacted: Sequence[_CompactedDir]) -> list[_Folder]:
        last_compacted_id = compacted[-1].last if compacted else INITIAL_LOAD
        return [
            folder
            for folder in self._finished_folders()
            if not INITIAL_LOAD < folder.batch <= last_compacted_id
        ]


class KeyedTable(_BatchTable):
    """A merge-on-read table. Each batch stores only changed rows, and reads return the latest version per key.

    Once ``max_batches`` deltas have accumulated, the next batch is written as a full snapshot. Readers start
    at the latest snapshot, so earlier directories can be archived. Keys must not be null, and the zone
    must be derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        max_batches: int = MAX_BATCHES,
        zone: Column | None = None,
    ):
        super().__init__(spark, path, schema, max_batches, zone)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return the current row for each key by applying the deltas to the base batch."""
        folders = self._live_folders()
        base_df = self._scan(folders[:1]).select(*self.schema)
        if len(folders) < 2:
            return base_df
        deltas_df = self._scan(folders[1:])
        return self._newest(deltas_df).unionByName(
            base_df.join(deltas_df, self.key, "left_anti")
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, scanning only their zones."""
        return self._newest(
            self._scan(self._live_folders(), near=keys_df).join(
                keys_df, self.key, "left_semi"
            )
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Replace the table contents with ``df`` unless the batch is already committed."""
        if self._is_due(batch_id):
            self._write(_Folder(batch_id, _SNAPSHOT), df)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, unless the batch is already committed."""
        if len(self._live_folders()) > self.max_batches:
            df = df.select(*self.schema)
            self.replace(
                batch_id, self.read().join(df, self.key, "left_anti").unionByName(df)
            )
        elif self._is_due(batch_id):
            self._write(_Folder(batch_id, _BATCH), df)

    def merge(self, batch_id: int, df: DataFrame, **aggs: Column) -> None:
        """Aggregate ``df`` with the matching stored rows and upsert the result. Pass one aggregate per value column."""
        with cached(df.select(*self.schema)) as changes_df:
            combined_df = self.lookup(changes_df).unionByName(changes_df)
            self.upsert(
                batch_id,
                combined_df.groupBy(self.key).agg(
                    *(expr.alias(name) for name, expr in aggs.items())
                ),
            )

    def _is_due(self, batch_id: int) -> bool:
        committed_ids = self.finished_batches()
        if (
            committed_ids
            and batch_id < committed_ids[-1]
            and batch_id not in committed_ids
        ):
            raise IntegrityError(
                f"Batch {batch_id} comes too late: {self.path} is at batch {committed_ids[-1]}."
            )
        return batch_id not in committed_ids

    def _write(self, folder: _Folder, df: DataFrame) -> None:
        self._save(
            folder,
            df.select(*self.schema, F.lit(folder.batch).cast("bigint").alias(_VERSION)),
        )

    def _live_folders(self) -> list[_Folder]:
        folders = self._finished_folders()
        snapshot_indices = [
            index for index, folder in enumerate(folders) if folder.kind == _SNAPSHOT
        ]
        return folders[max(snapshot_indices, default=0) :]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc(_VERSION))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .select(*self.schema)
        )
