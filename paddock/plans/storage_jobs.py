"""Storage-level jobs: incremental loads, partition rewrites, versions and catalog tables.

Each job works in a :class:`~paddock.plans.ingest.Warehouse` under a given
root. Where a job needs the tables as they stood before a delivery, it first
backfills them with the closed-form replay (one write per table), then runs
the real incremental step for the delivery itself, so the steps under test
(upsert, touched-partition rewrite, version record) run on real files.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.versions import VersionedTable
from paddock.plans.audits import control_totals
from paddock.plans.backlog import write_processed, write_results_versions
from paddock.plans.datasets import DATASETS, clean_batches, stamp
from paddock.plans.ingest import Warehouse, ingest_one
from paddock.plans.pipeline import ingest_delivery
from paddock.plans.replay import Replay
from paddock.sources.raw import RawFeed
from paddock.sources.schemas import DATASETS as DATASET_ORDER


def delivery_dates_of(feed: RawFeed, name: str) -> list[str]:
    """Delivery dates holding rows of one dataset, ascending (bounded by the calendar)."""
    return feed.dates_of(name)


def _pick_date(dates: Sequence[str], file_date: str | None, default_index: int = -1) -> str | None:
    if file_date is not None:
        return file_date
    return dates[default_index] if dates else None


def backfill(wh: Warehouse, feed: RawFeed, name: str, before: str | None) -> None:
    """Write a processed table, and the rows left out of it, as after every delivery before ``before``."""
    dates = [d for d in delivery_dates_of(feed, name) if before is None or d < before]
    if not dates:
        return
    write_processed(wh, Replay(feed, upto=dates[-1], data_source=wh.data_source, now=wh.now), name)


def load_table(wh: Warehouse, feed: RawFeed, name: str, file_date: str | None = None) -> DataFrame:
    """A processed table after every delivery up to ``file_date`` (default: the last).

    Deliveries before it are backfilled; the delivery itself runs the
    incremental load (replace for dimensions, keyed upsert for facts).
    """
    target = _pick_date(delivery_dates_of(feed, name), file_date)
    if target is None:
        raise ValueError(f"no deliveries of {name}")
    if DATASETS[name].mode == "upsert":
        backfill(wh, feed, name, target)
    ingest_one(wh, feed, name, target)
    if not wh.processed.exists(name):  # a first delivery that was rejected leaves no table
        spec = DATASETS[name]
        return stamp(spec.project(feed.delivery(name, target)), spec, wh.data_source, wh.now).limit(0)
    return wh.processed.read(name)


def load_deliveries(wh: Warehouse, feed: RawFeed, file_date: str) -> DataFrame:
    """Load all eight datasets up to one delivery: earlier ones at once, the delivery itself step by step."""
    for name in DATASET_ORDER:
        if DATASETS[name].mode == "upsert":
            backfill(wh, feed, name, file_date)
    return ingest_delivery(wh, feed, file_date)


def processed_totals(wh: Warehouse) -> DataFrame:
    """Control totals of every stored column of the processed tables, but for those that stamp the load."""
    found = [control_totals(wh.processed.read(name), name, [c for c, _ in DATASETS[name].columns])
             for name in DATASET_ORDER if wh.processed.exists(name)]
    return reduce(DataFrame.unionByName, found)


def cleaned_batch(wh: Warehouse, feed: RawFeed, name: str, file_date: str) -> DataFrame:
    """One delivery cleaned as its load cleans it: deduped, renamed, stamped."""
    spec = DATASETS[name]
    batch, _ = clean_batches(spec, feed.delivery(name, file_date))
    return wh.stage(stamp(batch, spec, wh.data_source, wh.now), f"{name}_replace", file_date)


def replace_results_by_race(wh: Warehouse, feed: RawFeed, file_date: str | None = None,
                            by_partition: bool = False) -> DataFrame:
    """Delete every stored result of the delivery's races, then append the delivery.

    With ``by_partition`` the same change is a dynamic overwrite of the
    delivery's race_id partitions; other partitions keep their files.
    """
    target = _pick_date(delivery_dates_of(feed, "results"), file_date)
    backfill(wh, feed, "results", target)
    batch = cleaned_batch(wh, feed, "results", target)
    if not wh.processed.exists("results"):
        wh.processed.create(batch, "results", "race_id")
    elif by_partition:
        wh.processed.replace_partitions(batch, "results")
    else:
        wh.processed.replace_by_key(batch, "results", "race_id")
    return wh.processed.read("results")


def rescore_top_ten(wh: Warehouse, feed: RawFeed) -> DataFrame:
    """Set points to 11 - position for results placed tenth or better."""
    backfill(wh, feed, "results", None)
    wh.processed.update_where("results", F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    return wh.processed.read("results")


def delete_top_ten(wh: Warehouse, feed: RawFeed) -> DataFrame:
    """Delete results placed tenth or better; NULL positions stay."""
    backfill(wh, feed, "results", None)
    wh.processed.delete_where("results", F.col("position") <= 10)
    return wh.processed.read("results")


def versioned_results(wh: Warehouse, feed: RawFeed) -> VersionedTable:
    """The results after every delivery, with one version recorded per delivery.

    Earlier deliveries and their versions are written at once; the last delivery is loaded as a new version.
    """
    dates = delivery_dates_of(feed, "results")
    if dates[:-1]:
        backfill(wh, feed, "results", dates[-1])
        write_results_versions(wh, Replay(feed, upto=dates[-2], data_source=wh.data_source, now=wh.now))
    for d in dates[-1:]:
        ingest_one(wh, feed, "results", d)
    return wh.versions("results")


def results_history(wh: Warehouse, feed: RawFeed) -> DataFrame:
    return versioned_results(wh, feed).history()


def results_as_of_version(wh: Warehouse, feed: RawFeed, version: int = 1) -> DataFrame:
    return versioned_results(wh, feed).as_of_version(version)


def results_as_of_time(wh: Warehouse, feed: RawFeed, instant: _dt.datetime | None = None) -> DataFrame:
    """The results as of an instant; by default the commit time of version 1."""
    table = versioned_results(wh, feed)
    if instant is None:
        row = table.history().where(F.col("version") == 1).select("committed_at").first()
        if row is None:
            row = table.history().where(F.col("version") == 0).select("committed_at").first()
        instant = row[0]
    return table.as_of_timestamp(instant)


def create_table_once(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Save rows as a new catalog-managed table; fail, changing nothing, if it exists."""
    if spark.catalog.tableExists(table):
        raise FileExistsError(f"table {table} already exists")
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return spark.table(table)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def external_table(spark: SparkSession, table: str, location: str, schema: StructType,
                   partition: str | None = None) -> DataFrame:
    """Register files at ``location`` as an external table with a declared schema.

    Partitions already on disk are discovered with RECOVER PARTITIONS; the
    partition column keeps its declared type. Dropping the table keeps the files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    parted = f" PARTITIONED BY (`{partition}`)" if partition else ""
    spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet{parted} LOCATION '{location}'")
    if partition:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def write_partitioned_counts(df: DataFrame, path: str, column: str) -> DataFrame:
    """Replace ``path`` with ``df`` partitioned by ``column``; rows per partition, read back."""
    # Static: the session's dynamic mode would keep old partitions that ``df`` doesn't name.
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).parquet(path)
    df.sparkSession.catalog.refreshByPath(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
