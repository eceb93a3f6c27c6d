"""Keyed changes to partitioned Parquet tables.

There is no transactional table format here, so row-level changes (upsert,
replace, update, delete) are DataFrame jobs that rewrite only the partitions
they touch, with dynamic partition overwrite:

* find the touched partition values from the batch or the condition,
* read only those partitions of the target (a semi join on the partition
  column, which dynamic partition pruning turns into a partition filter),
* merge with joins, and write back with ``partitionOverwriteMode=dynamic``,
  so every other partition keeps its files.

One writer at a time per table; a crash during the final commit of a write
can leave some touched partitions old and some new, and is repaired by
reloading the table (see :func:`paddock.plans.pipeline.rebuild_layers`).

Each table's declared schema is kept beside its data (``_schema``, ignored
by Parquet readers), so partition values read back with their declared
types instead of inferred ones.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchError(ValueError):
    """A batch that must not be written: duplicate or NULL merge keys."""


@dataclass
class WriteStats:
    """What one keyed write did."""

    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    partitions: int = 0

    @property
    def rows_written(self) -> int:
        return self.rows_inserted + self.rows_updated


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, ascending."""
    p, fs = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def list_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Partition directory values under a table path (a file listing)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def check_keys(batch: DataFrame, keys: Sequence[str]) -> int:
    """Raise before any write if a merge key is NULL or repeated; return the batch size.

    One aggregation answers both questions.
    """
    null_key = None
    for k in keys:
        term = F.col(k).isNull()
        null_key = term if null_key is None else null_key | term
    per_key = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    summary = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("_n"), F.lit(0)).alias("most"),
        F.count(F.when(null_key, F.lit(1))).alias("nulls"),
    ).first()
    if summary["most"] > 1 or summary["nulls"] > 0:
        raise BatchError(f"batch holds a NULL or repeated merge key ({tuple(keys)})")
    return int(summary["rows"])


def fitting_block(rows: DataFrame, column: str, folders: int) -> int | None:
    """How many consecutive values share a block, so that at most ``folders`` blocks hold all rows.

    None where every value can have a folder of its own. Blocks without rows
    take no folder, so gaps between the values don't matter.
    """
    size = 1
    while (found := rows.select(F.floor(F.col(column) / F.lit(size))).distinct().count()) > folders:
        # Doubling a block at best halves their number, so no smaller size would do.
        size *= 2 ** math.ceil(math.log2(found / folders))
    return None if size == 1 else size


@dataclass
class TableStore:
    """A folder of Parquet tables, one sub-folder per table.

    ``blocks`` maps a partition column to a block size. A table partitioned
    on such a column is stored in blocks of consecutive values
    (``<column>_block = floor(column / size)``) instead of one folder per
    value, so a table keyed by race has a bounded number of folders however
    many races it holds. The block column is physical only: reads return the
    declared columns, and every change still rewrites only the blocks it
    touches.

    ``folders`` maps a partition column to the most folders a table shall have.
    The block size is then chosen from the rows when the table is written new:
    one value a folder where they are few, more where they are many.
    """

    spark: SparkSession
    root: str
    blocks: dict = field(default_factory=dict)
    database: str | None = None  # where tables of this store may be published
    folders: dict = field(default_factory=dict)
    _schemas: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def refresh(self, name: str) -> None:
        """Drop cached file listings of a table after its files changed."""
        self.spark.catalog.refreshByPath(self.path(name))
        if self.database and self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_schema")

    # -- layout ------------------------------------------------------------
    def _save_layout(self, name: str, schema: StructType, partition: str | None, block: int | None) -> None:
        doc = json.dumps({"schema": schema.jsonValue(), "partition": partition, "block": block})
        self.spark.createDataFrame([(doc,)], "doc string").coalesce(1).write.mode("overwrite").text(
            f"{self.path(name)}/_schema"
        )
        self._schemas[name] = (schema, partition, block)

    def _layout(self, name: str) -> tuple[StructType, str | None, int | None]:
        if name not in self._schemas:
            doc = json.loads(self.spark.read.text(f"{self.path(name)}/_schema").first()[0])
            self._schemas[name] = (StructType.fromJson(doc["schema"]), doc["partition"], doc.get("block"))
        return self._schemas[name]

    def layout(self, name: str) -> tuple[StructType, str | None]:
        """The declared schema and (logical) partition column of a stored table."""
        schema, partition, _ = self._layout(name)
        return schema, partition

    def _part(self, name: str) -> tuple[str | None, Column | None]:
        """The physical partition column of a table and how it is computed."""
        _, partition, block = self._layout(name)
        if partition is None:
            return None, None
        if block:
            return f"{partition}_block", F.floor(F.col(partition) / F.lit(int(block))).cast("bigint")
        return partition, F.col(partition)

    def _with_part(self, df: DataFrame, name: str) -> DataFrame:
        _, partition, block = self._layout(name)
        pcol, expr = self._part(name)
        return df.withColumn(pcol, expr) if block else df

    def physical_layout(self, name: str) -> tuple[StructType, str | None]:
        """The columns as stored, with that of blocks where there are any, and the one that names the folders."""
        schema, _, block = self._layout(name)
        part = self._part(name)[0]
        return StructType(schema.fields + [StructField(part, LongType())]) if block else schema, part

    def _physical(self, name: str) -> DataFrame:
        """The stored rows with the physical partition column."""
        return self.spark.read.schema(self.physical_layout(name)[0]).parquet(self.path(name))

    def stored(self, name: str) -> DataFrame:
        """The stored rows as files are now, with the physical partition column.

        Creating it lists the table's files once; pass it to the keyed changes
        of one step so they share that listing.
        """
        return self._physical(name)

    def read(self, name: str) -> DataFrame:
        """The table with its declared column order and types."""
        schema, _ = self.layout(name)
        return self._physical(name).select(*schema.fieldNames())

    # -- whole-table writes ----------------------------------------------------
    def create(self, df: DataFrame, name: str, partition: str | None = None, if_absent: bool = False) -> bool:
        """Write a new table; fail (or skip with ``if_absent``) when it exists."""
        if self.exists(name):
            if if_absent:
                return False
            raise FileExistsError(f"table {name!r} already exists at {self.path(name)}")
        self._write_new(df, name, partition)
        return True

    def replace(self, df: DataFrame, name: str, partition: str | None = None, values: DataFrame | None = None) -> None:
        """Replace a table whole with ``df`` (which must not read the table itself).

        ``values`` holds the partition column's values where they are cheaper to read than from ``df``.
        """
        self._write_new(df, name, partition, values)

    def _write_new(self, df: DataFrame, name: str, partition: str | None, values: DataFrame | None = None) -> None:
        block = self.blocks.get(partition) if partition else None
        if not block and partition in self.folders:
            block = fitting_block(df if values is None else values, partition, self.folders[partition])
        self._schemas[name] = (df.schema, partition, block)
        pcol, _ = self._part(name)
        out = self._with_part(df, name)
        # Static: the session's dynamic mode would keep old partitions that the new rows don't name.
        if pcol:
            # Blocks are alike in size. Other partitions, such as versions, needn't be, and large ones are split over tasks.
            out = out.repartition(pcol) if partition in self.folders else out.hint("rebalance", pcol)
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if pcol:
            writer = writer.partitionBy(pcol)
        writer.parquet(self.path(name))
        self._save_layout(name, df.schema, partition, block)
        self.refresh(name)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows, binding columns by position to the stored schema."""
        schema, _ = self.layout(name)
        pcol, _ = self._part(name)
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{name}: expected {len(schema.fields)} columns, got {len(df.columns)}")
        bound = df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
        writer = self._with_part(bound, name).write.mode("append")
        if pcol:
            writer = writer.partitionBy(pcol)
        writer.parquet(self.path(name))
        self.refresh(name)

    def _overwrite_partitions(self, df: DataFrame, name: str) -> None:
        pcol, _ = self._part(name)
        (
            self._with_part(df, name)
            .repartition(pcol)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(pcol)
            .parquet(self.path(name))
        )
        self.refresh(name)

    def _clear_partitions(self, name: str, values: list) -> None:
        """Leave the given partitions without rows, through Spark's overwrite."""
        schema, partition, block = self._layout(name)
        pcol, _ = self._part(name)
        data_schema = schema if block else StructType([f for f in schema.fields if f.name != partition])
        empty = self.spark.createDataFrame([], data_schema)
        for v in values:
            folder = "__HIVE_DEFAULT_PARTITION__" if v is None else v
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{pcol}={folder}")
        self.refresh(name)

    # -- keyed changes -----------------------------------------------------------
    def _touched_parts(self, name: str, parts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """Stored rows of the listed physical partitions (a one-column frame)."""
        schema, _ = self.layout(name)
        pcol, _ = self._part(name)
        base = self._physical(name) if stored is None else stored
        return base.join(parts.distinct(), pcol, "left_semi").select(*schema.fieldNames())

    def _parts_of(self, rows: DataFrame, name: str) -> DataFrame:
        _, partition = self.layout(name)
        pcol, _ = self._part(name)
        return self._with_part(rows.select(partition).distinct(), name).select(pcol).distinct()

    def touched(self, name: str, partitions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """The stored rows sharing a partition with the given rows."""
        return self._touched_parts(name, self._parts_of(partitions, name), stored)

    def upsert(self, batch: DataFrame, name: str, keys: Sequence[str], partition: str,
               stored: DataFrame | None = None) -> WriteStats:
        """Replace stored rows with the batch's keys, insert new keys, keep the rest.

        The partition column must be part of ``keys`` so that a key can only
        live in the batch row's own partition.
        """
        if partition not in keys:
            raise ValueError("the partition column must be part of the merge key")
        n_batch = check_keys(batch, keys)
        if not self.exists(name):
            self._write_new(batch, name, partition)
            return WriteStats(rows_inserted=n_batch)
        schema, _ = self.layout(name)
        batch = batch.select(*schema.fieldNames())
        if n_batch == 0:
            return WriteStats()
        stored = self._physical(name) if stored is None else stored
        if stored.isEmpty():  # nothing to keep, so the layout can suit the batch
            self._write_new(batch, name, partition)
            return WriteStats(rows_inserted=n_batch)
        current = self.touched(name, batch, stored)
        updated = current.join(batch.select(*keys), list(keys), "left_semi").count()
        merged = current.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)
        self._overwrite_partitions(merged, name)
        return WriteStats(rows_inserted=n_batch - updated, rows_updated=updated)

    def replace_partitions(self, batch: DataFrame, name: str) -> WriteStats:
        """Replace whole partitions present in the batch; others keep their files.

        With a block layout the batch's values replace theirs inside the block.
        """
        schema, partition, block = self._layout(name)
        if block:
            return self.replace_by_key(batch, name, partition)
        n = batch.count()
        if n:
            self._overwrite_partitions(batch.select(*schema.fieldNames()), name)
        return WriteStats(rows_inserted=n)

    def replace_listed(self, batch: DataFrame, name: str, listed: DataFrame) -> WriteStats:
        """Replace the listed partitions with the batch; one that the batch has no rows for is left without rows.

        ``listed`` has the partition column, and names every partition of the batch.
        """
        _, partition, block = self._layout(name)
        if block:
            return self._replace_in_blocks(batch, name, listed)
        stored = self.read(name).select(partition).intersect(listed.select(partition))
        # Only partitions that lose all their rows are listed on the driver.
        emptied = [r[0] for r in stored.subtract(batch.select(partition)).collect()]
        stats = self.replace_partitions(batch, name)
        self._clear_partitions(name, emptied)
        stats.partitions = len(emptied)
        return stats

    def _replace_in_blocks(self, batch: DataFrame, name: str, listed: DataFrame) -> WriteStats:
        """:meth:`replace_listed` where a folder also holds values that aren't listed."""
        schema, partition = self.layout(name)
        kept = self.touched(name, listed).join(listed.select(partition).distinct(), partition, "left_anti")
        rows = kept.select(*schema.fieldNames()).unionByName(batch.select(*schema.fieldNames()))
        # Only a block without new rows can lose all it has. Blocks are few, and only the emptied ones are listed on the driver.
        losing, emptied = self._parts_of(listed, name).subtract(self._parts_of(batch, name)), []
        if not losing.isEmpty():
            stored = self._parts_of(self.read(name), name).intersect(losing)
            emptied = [r[0] for r in stored.subtract(self._parts_of(kept, name)).collect()]
        n = batch.count()
        self._overwrite_partitions(rows, name)
        self._clear_partitions(name, emptied)
        return WriteStats(rows_inserted=n, partitions=len(emptied))

    def replace_by_key(self, batch: DataFrame, name: str, column: str) -> WriteStats:
        """Delete every stored row whose ``column`` value is in the batch, then append it."""
        schema, partition, block = self._layout(name)
        batch = batch.select(*schema.fieldNames())
        if batch.limit(1).count() == 0:
            return WriteStats()
        if column == partition and not block:
            return self.replace_partitions(batch, name)
        values = batch.select(column).distinct()
        pcol, _ = self._part(name)
        stored = self._physical(name)
        hit = stored.join(values, column, "left_semi").select(pcol).distinct()
        parts = hit.unionByName(self._parts_of(batch, name)).distinct()
        current = self._touched_parts(name, parts)
        kept = current.join(values, column, "left_anti")
        self._overwrite_partitions(kept.unionByName(batch), name)
        return WriteStats(rows_inserted=batch.count())

    def update_where(self, name: str, condition: Column, assignments: Mapping[str, Column]) -> WriteStats:
        """Set columns on rows where ``condition`` is TRUE, rewriting only their partitions."""
        schema, _ = self.layout(name)
        pcol, _ = self._part(name)
        parts = self._physical(name).where(condition).select(pcol).distinct()
        current = self._touched_parts(name, parts)
        cond = F.coalesce(condition, F.lit(False))
        changed = current.withColumns(
            {c: F.when(cond, expr.cast(schema[c].dataType)).otherwise(F.col(c)) for c, expr in assignments.items()}
        )
        n = current.where(cond).count()
        if n:
            self._overwrite_partitions(changed, name)
        return WriteStats(rows_updated=n)

    def delete_where(self, name: str, condition: Column) -> WriteStats:
        """Remove rows where ``condition`` is TRUE (NULL keeps the row).

        Touched partitions are rewritten with their remaining rows; a
        partition left with none is cleared as well.
        """
        pcol, _ = self._part(name)
        cond = F.coalesce(condition, F.lit(False))
        parts = self._physical(name).where(cond).select(pcol).distinct()
        current = self._touched_parts(name, parts)
        n = current.where(cond).count()
        if n == 0:
            return WriteStats()
        remaining = current.where(~cond)
        left = self._parts_of(remaining, name)
        emptied = parts.join(left, pcol, "left_anti")
        # The emptied partitions are listed on the driver: only the ones this delete empties.
        empty_values = [r[0] for r in emptied.collect()]
        self._overwrite_partitions(remaining, name)
        self._clear_partitions(name, empty_values)
        return WriteStats(rows_deleted=n, partitions=len(empty_values))
