"""Every version of a circuit, race, team and driver across deliveries.

Each delivery brings a full snapshot of the dimensions. A version is an unbroken run
of deliveries in which a record is present with equal values, so the history says
what a record looked like on any date, and a snapshot's size is only paid for changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.tables import TableStore
from paddock.plans.datasets import DATASETS, Dataset
from paddock.sources.raw import RawFeed, deliveries

DIMENSIONS = ("circuits", "races", "constructors", "drivers")


def record_versions(spec: Dataset, snapshots: DataFrame) -> DataFrame:
    """Versions of every record, with their stored columns, from the raw snapshots of all deliveries.

    ``valid_from`` is the first delivery of a version and ``valid_to`` the first after it,
    NULL while it holds. ``changed`` names the columns that differ from the version before:
    NULL for the first, empty for a record that was only absent in between.
    """
    (key,) = spec.keys
    rows = spec.project(snapshots)
    values = sorted(c for c in rows.columns if c not in (key, "file_date"))
    in_order = Window.orderBy("file_date")  # over the delivery calendar alone: one row a week
    calendar = deliveries(snapshots).select(
        "file_date", F.row_number().over(in_order).alias("_place"), F.lead("file_date").over(in_order).alias("_next"))
    of_record = Window.partitionBy(key).orderBy("_place")
    before = rows.join(F.broadcast(calendar), "file_date").withColumns({
        "_before": F.lag(F.struct(*values)).over(of_record), "_gap": F.col("_place") - F.lag("_place").over(of_record)})
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]
    marked = before.withColumn("changed", F.when(F.col("_gap").isNotNull(), F.concat_ws(",", *differing)))
    starts = F.col("_gap").isNull() | (F.col("_gap") > 1) | (F.col("changed") != "")
    numbered = marked.withColumn("version", F.sum(starts.cast("int")).over(of_record).cast("int"))
    first = F.min_by(F.struct("changed", *values), "_place").alias("_first")
    runs = numbered.groupBy(key, "version").agg(F.min("file_date").alias("valid_from"), F.max_by("_next", "_place").alias("valid_to"), first)
    columns = [c for c in rows.columns if c not in (key, "file_date")]
    return runs.select(key, "version", "valid_from", "valid_to", "_first.changed", *[f"_first.{c}" for c in columns])


def store_versions(store: TableStore, feed: RawFeed) -> None:
    """Write the versions of each dimension to a table ``<dimension>_versions``."""
    for name in DIMENSIONS:
        store.replace(record_versions(DATASETS[name], feed.table(name)), f"{name}_versions")


def snapshot_on(store: TableStore, name: str, date: str) -> DataFrame:
    """A dimension as the delivery of ``date`` brought it, read from the stored versions."""
    held = (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))
    return store.read(f"{name}_versions").where(held).drop("version", "valid_from", "valid_to", "changed")


def version_log(store: TableStore) -> DataFrame:
    """All versions of all dimensions: when each held and what changed."""
    logs = [
        store.read(f"{name}_versions").select(
            F.lit(name).alias("dimension"), F.col(DATASETS[name].keys[0]).alias("id"), "version", "valid_from", "valid_to", "changed")
        for name in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, logs)
