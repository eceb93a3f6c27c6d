"""Versioned tables: a change record beside a keyed table.

Every committed change appends the rows it inserted, updated or deleted to
``<name>__changes`` with ``_version`` and ``_op``, and one summary row to
``<name>__commits`` (version, delivery, operation, counts, commit time).
History is a read of the commits; the table as of a version is the latest
change per key up to that version, minus deletions: one hash aggregation,
however many versions there are.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from paddock.operators.keyed import latest_per_key
from paddock.operators.tables import TableStore, WriteStats

COMMIT_SCHEMA = StructType(
    [
        StructField("version", LongType()),
        StructField("file_date", StringType()),
        StructField("operation", StringType()),
        StructField("rows_inserted", LongType()),
        StructField("rows_updated", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)


class VersionError(LookupError):
    """A version or instant outside the table's history."""


def _utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


@dataclass
class VersionedTable:
    """The change record of one keyed table in a :class:`TableStore`."""

    store: TableStore
    name: str
    keys: Sequence[str]

    @property
    def changes_name(self) -> str:
        return f"{self.name}__changes"

    @property
    def commits_name(self) -> str:
        return f"{self.name}__commits"

    def has_history(self) -> bool:
        return self.store.exists(self.commits_name)

    def history(self) -> DataFrame:
        """One row per version: delivery, operation, rows changed, commit time."""
        return self.store.read(self.commits_name)

    def next_version(self) -> int:
        """The number the next commit gets (commits are few: one per delivery)."""
        if not self.has_history():
            return 0
        last = self.history().agg(F.max("version")).first()[0]
        return 0 if last is None else int(last) + 1

    def record(self, changed: DataFrame, ops: DataFrame | None, file_date: str | None, operation: str,
               stats: WriteStats, committed_at: _dt.datetime | None = None) -> int | None:
        """Append one version: ``changed`` rows with an ``_op`` column.

        A change that touched no rows records nothing and returns None.
        """
        if stats.rows_written + stats.rows_deleted == 0 and operation not in ("CREATE", "CONVERT"):
            return None
        version = self.next_version()
        when = committed_at or _utc_now()
        rows = changed if ops is None else ops
        rows = rows.withColumn("_version", F.lit(version).cast("bigint"))
        if self.store.exists(self.changes_name):
            self.store.append(rows, self.changes_name)
        else:
            self.store.create(rows, self.changes_name, partition="_version")
        commit = self.store.spark.createDataFrame(
            [(version, file_date, operation, stats.rows_inserted, stats.rows_updated, when)], COMMIT_SCHEMA
        )
        if self.has_history():
            self.store.append(commit, self.commits_name)
        else:
            self.store.create(commit, self.commits_name)
        return version

    def as_of_version(self, version: int) -> DataFrame:
        """The table exactly as after ``version``; deleted rows are absent."""
        last = self.next_version() - 1
        if version < 0 or version > last:
            raise VersionError(f"{self.name}: version {version} is outside 0..{last}")
        changes = self.store.read(self.changes_name).where(F.col("_version") <= version)
        current = latest_per_key(changes, self.keys, "_version")
        return current.where(F.col("_op") != "delete").drop("_version", "_op")

    def as_of_timestamp(self, instant: _dt.datetime) -> DataFrame:
        """The table after the latest version committed at or before ``instant``."""
        found = self.history().where(F.col("committed_at") <= F.lit(instant)).agg(F.max("version")).first()[0]
        if found is None:
            raise VersionError(f"{self.name}: {instant} is before the first version")
        return self.as_of_version(int(found))


def with_ops(batch: DataFrame, existing_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tag batch rows ``insert`` or ``update`` by whether their key was stored."""
    flagged = existing_keys.select(*keys).distinct().withColumn("_seen", F.lit(True))
    tagged = batch.join(flagged, list(keys), "left")
    op = F.when(F.col("_seen"), F.lit("update")).otherwise(F.lit("insert"))
    return tagged.withColumn("_op", op).drop("_seen").select(*batch.columns, "_op")


def adopt(store: TableStore, source_path: str, name: str, keys: Sequence[str],
          committed_at: _dt.datetime | None = None) -> VersionedTable:
    """Make a plain Parquet table a versioned one holding the same rows as version 0.

    The plain files are only read, so they stay readable where they are.
    """
    rows = store.spark.read.parquet(source_path)
    table = VersionedTable(store, name, keys)
    n = rows.count()
    table.record(rows, rows.withColumn("_op", F.lit("insert")), None, "CONVERT",
                 WriteStats(rows_inserted=n), committed_at)
    return table
