"""Weekly incremental jobs: load one delivery into the stored layers.

A :class:`Warehouse` holds the processed and presentation layers as
partitioned Parquet tables under one root. Dimensions are replaced whole per
delivery; facts are upserted by key into race partitions, rewriting only the
partitions the delivery touches. Results keep a version record, so their
history and past states can be read back.

Each cleaned batch is first written under ``_batches/<dataset>/<date>``:
the later steps (key checks, counts, the merge) read that stored copy, so a
lost executor never recomputes the raw scan and the batch stays auditable.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import run_time
from paddock.operators.merge import merge_columns
from paddock.operators.tables import BatchError, TableStore, WriteStats, path_exists
from paddock.operators.versions import VersionedTable, with_ops
from paddock.plans import audits
from paddock.plans import presentation as P
from paddock.plans.datasets import DATASETS, RACE_FOLDERS, clean_batches, set_aside_rows, stamp
from paddock.plans.replay import DEFAULT_SOURCE
from paddock.sources.raw import RawFeed

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")


@dataclass
class LoadStatus:
    dataset: str
    file_date: str
    rows_read: int
    rows_written: int
    status: str
    detail: str = ""
    rows_inserted: int = 0  # keys new to the table
    table_rows: int | None = None  # the table's size after the step, when measured


@dataclass
class Warehouse:
    """The processed and presentation layers stored under ``root``.

    Race-keyed tables get one partition per race id, or per block of consecutive
    race ids where there are many races. That bounds the number of folders, while
    upserts still rewrite only the partitions a delivery touches. ``race_block``
    fixes the size of the blocks.
    """

    spark: SparkSession
    root: str
    data_source: str = DEFAULT_SOURCE
    now: _dt.datetime | None = None
    versioned: tuple[str, ...] = ("results",)
    race_block: int | None = None  # store race-keyed tables in blocks of this many race ids
    processed: TableStore = field(init=False)
    presentation: TableStore = field(init=False)
    staging: TableStore = field(init=False)

    def __post_init__(self) -> None:
        base = self.root.rstrip("/")
        blocks = {"race_id": self.race_block, "result_race_id": self.race_block} if self.race_block else {}
        self.processed = TableStore(self.spark, f"{base}/processed", blocks, "processed", RACE_FOLDERS)
        self.presentation = TableStore(self.spark, f"{base}/presentation", blocks, "presentation", RACE_FOLDERS)
        self.staging = TableStore(self.spark, f"{base}/_batches")

    def versions(self, name: str) -> VersionedTable:
        return VersionedTable(self.processed, name, DATASETS[name].keys)

    def stage(self, df: DataFrame, dataset: str, file_date: str) -> DataFrame:
        """Write a cleaned batch once and continue from the stored copy."""
        path = self.staging.path(f"{dataset}/delivery-{file_date}")
        df.write.mode("overwrite").parquet(path)
        self.spark.catalog.refreshByPath(path)
        staged = self.spark.read.schema(df.schema).parquet(path)
        # True for every row; as a filter on the batch it lets a join with a stored table prune that table's partitions.
        return staged.where(F.col("file_date") == F.lit(file_date)) if "file_date" in df.columns else staged

    def stage_history(self, df: DataFrame, dataset: str) -> DataFrame:
        """Write rows of many deliveries once and continue from the stored copy."""
        path = self.staging.path(f"{dataset}_history")
        df.write.mode("overwrite").parquet(path)
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def set_aside(self, df: DataFrame, dataset: str, file_date: str) -> int:
        """Store rows that a load leaves out, for a later look; returns how many there are."""
        path = self.staging.path(f"{dataset}_set_aside/delivery-{file_date}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).count()

    def set_aside_history(self, df: DataFrame, dataset: str) -> None:
        """Store rows that loading many deliveries at once leaves out, partitioned by their delivery."""
        path = self.staging.path(f"{dataset}_set_aside_history")
        # Static: a second load of history replaces the rows of every delivery.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("file_date").parquet(path)


# -- processed layer ---------------------------------------------------------------

def ingest_dimension(wh: Warehouse, feed: RawFeed, name: str, file_date: str) -> LoadStatus:
    """Replace a processed dimension with one delivery's snapshot."""
    spec = DATASETS[name]
    raw = feed.delivery(name, file_date)
    rows = stamp(spec.project(raw), spec, wh.data_source, wh.now)
    wh.processed.replace(rows, name)
    n = wh.processed.read(name).count()
    return LoadStatus(name, file_date, n, n, "Success", table_rows=n)


def ingest_fact(wh: Warehouse, feed: RawFeed, name: str, file_date: str) -> LoadStatus:
    """Upsert one delivery of a fact into its race partitions.

    Results keep the lowest result id per (race, driver); other facts reject
    the whole delivery when one key holds two different rows. Rows with a
    NULL merge key are set aside, also those of a rejected delivery.
    """
    spec = DATASETS[name]
    raw = feed.delivery(name, file_date)
    rows_read = raw.count()
    if rows_read == 0:
        return LoadStatus(name, file_date, 0, 0, "Success")
    left_out = set_aside_rows(spec, raw)
    if left_out is not None:
        wh.set_aside(left_out, name, file_date)
    batch, rejected = clean_batches(spec, raw)
    if rejected.limit(1).count():
        return LoadStatus(name, file_date, rows_read, 0, "Failed", "two different rows for one key")
    staged = wh.stage(stamp(batch, spec, wh.data_source, wh.now), name, file_date)
    try:
        stats, detail = upsert_fact(wh, name, staged, file_date)
    except BatchError as exc:
        return LoadStatus(name, file_date, rows_read, 0, "Failed", str(exc))
    return LoadStatus(name, file_date, rows_read, stats.rows_written, "Success", detail,
                      rows_inserted=stats.rows_inserted)


def upsert_fact(wh: Warehouse, name: str, batch: DataFrame, file_date: str) -> tuple[WriteStats, str]:
    """Upsert a stamped batch; record a version for versioned tables.

    The stored table is listed once and shared by the insert/update tagging,
    the duplicate-key audit (computed on the merged rows before the write)
    and the upsert itself.
    """
    spec = DATASETS[name]
    versioned = name in wh.versioned
    first = wh.versions(name).next_version() == 0 if versioned else not wh.processed.exists(name)
    stored = wh.processed.stored(name) if wh.processed.exists(name) else None
    current = wh.processed.touched(name, batch, stored) if stored is not None else None
    ops = None
    if versioned and not first and current is not None:
        # Tag inserts and updates against the stored keys before they are rewritten.
        tagged = with_ops(batch, current.select(*spec.keys), spec.keys)
        ops = wh.stage(tagged, f"{name}_ops", file_date)
    detail = ""
    if name == "results":
        merged = batch if current is None else current.join(
            batch.select(*spec.keys), list(spec.keys), "left_anti").unionByName(batch.select(*current.columns))
        repeated = audits.duplicate_result_keys(merged).count()
        detail = f"{repeated} (race, driver) pairs hold more than one result"
    stats = wh.processed.upsert(batch, name, spec.keys, spec.partition, stored)
    if versioned:
        if ops is None:
            ops = batch.withColumn("_op", F.lit("insert"))
        wh.versions(name).record(batch, ops, file_date, "CREATE" if first else "MERGE", stats)
    return stats, detail


def ingest_one(wh: Warehouse, feed: RawFeed, name: str, file_date: str) -> LoadStatus:
    if DATASETS[name].mode == "snapshot":
        return ingest_dimension(wh, feed, name, file_date)
    return ingest_fact(wh, feed, name, file_date)


# -- presentation layer --------------------------------------------------------------

def _delivery_dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.processed.read(n) for n in ("races", "circuits", "drivers", "constructors")}


def build_race_results(wh: Warehouse, file_date: str) -> LoadStatus:
    """Upsert the delivery's enriched results into race_results."""
    if not wh.processed.exists("results"):
        return LoadStatus("race_results", file_date, 0, 0, "Success")
    results = wh.processed.read("results").where(F.col("file_date") == F.lit(file_date))
    d = _delivery_dims(wh)
    enriched = P.enrich_results(results, d["races"], d["circuits"], d["drivers"], d["constructors"])
    accepted, rejected = P.race_results_batches(enriched)
    staged = wh.stage(accepted.select(*P.RACE_RESULTS_COLUMNS), "race_results", file_date)
    n = staged.count()
    wh.set_aside(P.unnamed_results(enriched), "race_results", file_date)
    if rejected.limit(1).count():
        return LoadStatus("race_results", file_date, n, 0, "Failed", "two rows for one driver and race")
    if n == 0:
        return LoadStatus("race_results", file_date, 0, 0, "Success")
    if wh.presentation.exists("race_results"):
        # Seasons of the rows this upsert replaces also change (a race can move season).
        current = wh.presentation.touched("race_results", staged)
        replaced = current.join(staged.select(*P.RACE_RESULTS_KEY), list(P.RACE_RESULTS_KEY), "left_semi")
        wh.stage(replaced.select("race_year").distinct(), "replaced_seasons", file_date)
    stats = wh.presentation.upsert(staged, "race_results", P.RACE_RESULTS_KEY, "result_race_id")
    return LoadStatus("race_results", file_date, n, stats.rows_written, "Success",
                      rows_inserted=stats.rows_inserted)


def build_standings(wh: Warehouse, file_date: str, kind: str) -> LoadStatus:
    """Recompute driver or team standings of the seasons the delivery touched."""
    table = f"{kind}_standings"
    if not wh.presentation.exists("race_results"):
        return LoadStatus(table, file_date, 0, 0, "Success")
    rr = wh.presentation.read("race_results")
    seasons = P.touched_seasons(rr, file_date)
    replaced = wh.staging.path(f"replaced_seasons/delivery-{file_date}")
    if path_exists(wh.spark, replaced):
        seasons = seasons.unionByName(wh.spark.read.parquet(replaced).select("race_year")).distinct()
    rows = P.in_seasons(rr, seasons)
    build = P.driver_standings if kind == "driver" else P.constructor_standings
    standings = build(rows)
    if not wh.presentation.exists(table):
        wh.presentation.create(standings, table, partition="race_year")
        n = wh.presentation.read(table).count()
        return LoadStatus(table, file_date, 0, n, "Success", table_rows=n)
    # A season that has lost its last race loses its standings too.
    stats = wh.presentation.replace_listed(standings, table, seasons)
    n = wh.presentation.read(table).count()
    return LoadStatus(table, file_date, 0, stats.rows_written, "Success", table_rows=n)


def build_calculated(wh: Warehouse, file_date: str) -> LoadStatus:
    """Merge the delivery's scored top-ten finishes, updating only scores on a match."""
    table = "calculated_race_results"
    if not wh.processed.exists("results"):
        return LoadStatus(table, file_date, 0, 0, "Success")
    d = _delivery_dims(wh)
    scored = P.scored_rows_sql(wh.spark, wh.processed.read("results"), d["races"], d["drivers"], d["constructors"],
                               file_date).drop("file_date")
    stamp_time = run_time(wh.now)
    batch = scored.withColumns({"created_date": stamp_time, "updated_date": F.lit(None).cast("timestamp")})
    batch = wh.stage(batch.select(*P.CALCULATED_COLUMNS), table, file_date)
    n = batch.count()
    if n == 0:
        return LoadStatus(table, file_date, 0, 0, "Success")
    if not wh.presentation.exists(table) or wh.presentation.read(table).isEmpty():
        wh.presentation.replace(batch, table, partition="race_id")
        return LoadStatus(table, file_date, n, n, "Success", rows_inserted=n)
    current = wh.presentation.touched(table, batch)
    inserted = batch.join(current.select(*P.CALCULATED_KEY), list(P.CALCULATED_KEY), "left_anti").count()
    merged, _ = merge_columns(
        current, batch, P.CALCULATED_KEY, ["position", "points", "calculated_points"],
        on_update={"updated_date": stamp_time}, on_insert={"created_date": stamp_time},
    )
    wh.presentation._overwrite_partitions(merged, table)
    return LoadStatus(table, file_date, n, n, "Success", rows_inserted=inserted)


def build_presentation(wh: Warehouse, file_date: str) -> list[LoadStatus]:
    return [
        build_race_results(wh, file_date),
        build_standings(wh, file_date, "driver"),
        build_standings(wh, file_date, "constructor"),
        build_calculated(wh, file_date),
    ]
