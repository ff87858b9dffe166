"""Merge-on-read Parquet tables whose append and upsert costs scale with the change, not the table size.

Each change is written to its own ``revision=N`` folder and committed by adding a marker file next to the
data. Data files are immutable, so a job that fails mid-write leaves the table unchanged. Concurrent writers
are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from factward.operators.frames import empty_frame
from factward.operators.key_filters import cannot_match, may_match
from factward.sources.filesystem import Location

REVISION = "revision"
MAX_REVISIONS = 30
_COMMIT_MARKER = "_committed"
_SNAPSHOT_POINTER = "_last_snapshot.json"
_SNAPSHOT = "snapshot"
_APPEND = "append"
_UPSERT = "upsert"

# Spark automatically broadcasts the keys of upserts up to this size.
_SMALL_UPSERT_BYTES = 256 << 10


class Revision(NamedTuple):
    number: int
    kind: str
    label: str


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``path`` whose upserts replace rows by ``key``.

    By default, the latest upsert wins. If ``sequence`` columns are given, they determine which row is newer, so a
    late-arriving row cannot replace a newer one. Rows without those columns are treated as the oldest.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    sequence: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Readers see the previous data until the write commits."""
        self._commit(df, _SNAPSHOT, "")

    def adopt_first_revision(self) -> None:
        """Mark an externally written revision 0 as committed."""
        self._mark(0, _SNAPSHOT, "")

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` without checking for existing keys."""
        self._commit(df, _APPEND, label)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, replacing all existing rows with matching keys."""
        self._commit(df, _UPSERT, label)

    def exists(self) -> bool:
        return bool(self.live_revisions())

    def has_label(self, label: str) -> bool:
        """Return whether any live revision has this label. A compacted snapshot inherits the last label."""
        return any(revision.label == label for revision in self.live_revisions())

    def compact(self, above: int = 0) -> list[str]:
        """Compact the table into a single snapshot if it has more than ``above`` live revisions.

        Return the revision folders that the compaction made obsolete.
        """
        revisions = self.live_revisions()
        if len(revisions) <= above:
            return []
        # Carry over the last label so a stream can still detect a replay of its last batch without the old folders.
        self._commit(self.read(), _SNAPSHOT, revisions[-1].label)
        return [self._folder(revision.number) for revision in revisions]

    def live_revisions(self) -> list[Revision]:
        """Return the revisions needed to read the table: the latest snapshot and all subsequent changes.

        Older folders are not listed. The snapshot pointer is written after the snapshot, so it may be stale.
        """
        folder, live = Location(self.spark, self.path), []
        pointer = folder / _SNAPSHOT_POINTER
        for number in count(pointer.read_json() if pointer.exists() else 0):
            if not (markers := folder.glob(f"{REVISION}={number}/{_COMMIT_MARKER}.*")):
                # Revision 0 is the initial load, which is optional.
                if number:
                    return live
                continue
            _, kind, label = markers[0].split(".", 2)
            live = [*(() if kind == _SNAPSHOT else live), Revision(number, kind, label)]

    def read(self) -> DataFrame:
        """Read the current state of the table. Later appends and upserts do not affect the returned DataFrame."""
        live = self.live_revisions()
        if not live:
            return empty_frame(self.spark, self.schema)
        df = self._scan(live)
        upserts = [revision for revision in live if revision.kind == _UPSERT]
        if not upserts:
            return df.drop(REVISION)
        updates = self._scan(upserts)
        if self.sequence and (
            non_upserts := [revision for revision in live if revision.kind != _UPSERT]
        ):
            updates = updates.union(
                self._scan(non_upserts).filter(col(self.sequence[0]).isNotNull())
            )
        if (
            sum(
                Location(self.spark, self._folder(upsert.number)).size()
                for upsert in upserts
            )
            <= _SMALL_UPSERT_BYTES
        ):
            return self._without_replaced(df, updates).drop(REVISION)

        # Shuffle only rows that may be superseded. Without sequence columns, rows from the last upsert on are final.
        is_final = lit(False) if self.sequence else col(REVISION) >= upserts[-1].number
        candidates = may_match(df.filter(~is_final), updates, self.key)
        if not self.sequence:
            # Most candidates are superseded and can be pruned using only their keys.
            candidates = may_match(
                candidates, self._without_replaced(candidates, updates), self.key
            )
        unaffected = cannot_match(df.filter(~is_final), updates, self.key).union(
            df.filter(is_final)
        )
        return unaffected.union(self._without_replaced(candidates, updates)).drop(
            REVISION
        )

    def _without_replaced(self, df: DataFrame, updates: DataFrame) -> DataFrame:
        join_key = struct(*self.key)
        version = struct(*self.sequence, REVISION)
        latest_versions = updates.groupBy(*self.key).agg(
            F.max(version).alias("_newest")
        )
        latest_versions = latest_versions.select(join_key.alias("_key"), "_newest")
        return df.join(
            latest_versions,
            (join_key == col("_key")) & (version < col("_newest")),
            "left_anti",
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/{REVISION}={number}"

    def _scan(self, revisions: Sequence[Revision]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(REVISION, LongType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[self._folder(revision.number) for revision in revisions]
        )

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        number = max(
            (revision.number + 1 for revision in self.live_revisions()),
            default=int(kind != _SNAPSHOT),
        )
        missing_cols = {
            name: lit(None).cast(self.schema[name].dataType)
            for name in {*self.sequence} - {*df.columns}
        }
        writer = (
            df.withColumns(missing_cols)
            .select(*self.schema.names)
            .write.options(**self.write_options)
        )
        writer.mode("overwrite").parquet(self._folder(number))
        self._mark(number, kind, label)
        if kind == _SNAPSHOT and number:
            Location(self.spark, f"{self.path}/{_SNAPSHOT_POINTER}").write_json(number)

    def _mark(self, number: int, kind: str, label: str) -> None:
        Location(
            self.spark, f"{self._folder(number)}/{_COMMIT_MARKER}.{kind}.{label}"
        ).write_bytes(b"")
