"""Catch up a backlog of deliveries in one pass.

Applying deliveries d1..dn one by one leaves the same tables as the
closed-form replay up to dn, so a backlog (a new warehouse, or a rebuild)
is written once per table from :class:`~paddock.plans.replay.Replay`. The
per-date record still needs every table's size after each date; those sizes
are computed declaratively too:

* a dimension holds its delivery's snapshot;
* a keyed table (facts, race_results, scored results) never loses a key, so
  its size after D is the number of keys first written on or before D;
* a standings table holds one row per group (season and driver, or season
  and team) present in race_results, and a group's presence changes only
  where one of its race_results rows gets a new version. The sizes follow
  from those change points, without expanding rows over dates.

Rows that the loads leave out are stored too, once per table for all deliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import run_time
from paddock.operators.versions import COMMIT_SCHEMA, _utc_now
from paddock.plans import presentation as P
from paddock.plans.datasets import DATASETS, accepted_rows, set_aside_rows
from paddock.plans.ingest import Warehouse
from paddock.plans.replay import Replay
from paddock.sources.raw import deliveries
from paddock.sources.schemas import DATASETS as DATASET_ORDER


def _dates_frame(spark: SparkSession, dates: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "file_date string")


def _cumulative(spark: SparkSession, deltas: DataFrame, dates: Sequence[str], table: str) -> DataFrame:
    """Sizes per date from per-date changes (``file_date``, ``delta``).

    Changes on dates outside the list count from the next listed date on.
    """
    per_date = deltas.groupBy("file_date").agg(F.sum("delta").alias("delta"))
    listed = _dates_frame(spark, dates)
    # Both sides hold at most one row per delivery date.
    joined = listed.alias("l").join(F.broadcast(per_date).alias("p"), F.col("p.file_date") <= F.col("l.file_date"),
                                     "left")
    sizes = joined.groupBy(F.col("l.file_date").alias("file_date")).agg(
        F.coalesce(F.sum("p.delta"), F.lit(0)).cast("bigint").alias("row_count")
    )
    return sizes.select("file_date", F.lit(table).alias("table_name"), "row_count")


def _first_writes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    first = rows.groupBy(*keys).agg(F.min("file_date").alias("file_date"))
    return first.groupBy("file_date").agg(F.count(F.lit(1)).alias("delta"))


def _group_changes(versions: DataFrame, key: Sequence[str], group: Sequence[str]) -> DataFrame:
    """+1/-1 per date where a group starts or stops being present."""
    w = Window.partitionBy(*key).orderBy("file_date")
    v = versions.withColumn("_end", F.lead("file_date").over(w))
    starts = v.select(*group, F.col("file_date").alias("d"), F.lit(1).alias("cover"))
    ends = v.where(F.col("_end").isNotNull()).select(*group, F.col("_end").alias("d"), F.lit(-1).alias("cover"))
    per = starts.unionByName(ends).groupBy(*group, "d").agg(F.sum("cover").alias("cover"))
    wg = Window.partitionBy(*group).orderBy("d")
    per = per.withColumn("now", F.sum("cover").over(wg.rowsBetween(Window.unboundedPreceding, 0)))
    per = per.withColumn("before", F.coalesce(F.lag("now").over(wg), F.lit(0)))
    change = (
        F.when((F.col("before") <= 0) & (F.col("now") > 0), F.lit(1))
        .when((F.col("before") > 0) & (F.col("now") <= 0), F.lit(-1))
        .otherwise(F.lit(0))
    )
    return per.select(F.col("d").alias("file_date"), change.alias("delta"))


def backlog_sizes(rp: Replay, dates: Sequence[str]) -> DataFrame:
    """Each stored table's size after each listed date, for a replay up to the last one."""
    spark = rp.feed.spark
    out = []
    for name in DATASET_ORDER:
        spec = DATASETS[name]
        if spec.mode == "snapshot":
            deltas = rp.raw(name).groupBy("file_date").agg(F.count(F.lit(1)).alias("n"))
            listed = _dates_frame(spark, dates).join(F.broadcast(deltas), "file_date", "left")
            out.append(listed.select("file_date", F.lit(name).alias("table_name"),
                                     F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")))
        else:
            out.append(_cumulative(spark, _first_writes(accepted_rows(spec, rp.raw(name)), spec.keys), dates, name))
    accepted, _ = P.race_results_batches(rp.enriched_results())
    out.append(_cumulative(spark, _first_writes(accepted, P.RACE_RESULTS_KEY), dates, "race_results"))
    driver_group = ["race_year", "driver_name", "driver_nationality"]
    out.append(_cumulative(spark, _group_changes(accepted, P.RACE_RESULTS_KEY, driver_group), dates,
                           "driver_standings"))
    out.append(_cumulative(spark, _group_changes(accepted, P.RACE_RESULTS_KEY, ["race_year", "team"]), dates,
                           "constructor_standings"))
    scored = P.scored_rows(rp.fact_batches("results"), rp.dimension_snapshots("races"),
                           rp.dimension_snapshots("drivers"), rp.dimension_snapshots("constructors"))
    out.append(_cumulative(spark, _first_writes(scored, P.CALCULATED_KEY), dates, "calculated_race_results"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def write_processed(wh: Warehouse, rp: Replay, name: str) -> None:
    """Write a processed table as of the replay, and the rows that its deliveries leave out."""
    spec = DATASETS[name]
    races = rp.raw(name).select(F.col("raceId").alias(spec.partition)) if spec.partition else None
    wh.processed.replace(rp.processed(name), name, spec.partition, races)
    left_out = set_aside_rows(spec, rp.raw(name)) if spec.mode == "upsert" else None
    if left_out is not None:
        wh.set_aside_history(left_out, name)


def write_backlog(wh: Warehouse, rp: Replay) -> None:
    """Write all twelve tables, the rows left out of them, and the results version record, as of the replay."""
    for name in DATASET_ORDER:
        write_processed(wh, rp, name)
    races = wh.processed.read("results").select("race_id")
    wh.presentation.replace(rp.race_results(), "race_results", "result_race_id", races.toDF("result_race_id"))
    wh.set_aside_history(P.unnamed_results(rp.enriched_results()), "race_results")
    stored = wh.presentation.read("race_results")  # so that the standings needn't join every delivery again
    wh.presentation.replace(P.driver_standings(stored), "driver_standings", "race_year")
    wh.presentation.replace(P.constructor_standings(stored), "constructor_standings", "race_year")
    wh.presentation.replace(rp.calculated_race_results(), "calculated_race_results", "race_id", races)
    if "results" in wh.versioned:
        write_results_versions(wh, rp)


def write_results_versions(wh: Warehouse, rp: Replay) -> None:
    """One version per results delivery, as the one-by-one loads record them.

    The versions are committed in order, a microsecond apart, so that a moment tells them apart too.
    """
    spec = DATASETS["results"]
    batches = rp.fact_batches("results")
    dates = sorted(r[0] for r in deliveries(rp.raw("results")).collect())
    number = {d: i for i, d in enumerate(dates)}
    version_of = wh.spark.createDataFrame(list(number.items()), "file_date string, _version bigint")
    first = batches.groupBy(*spec.keys).agg(F.min("file_date").alias("_first"))
    tagged = batches.join(first, list(spec.keys)).join(F.broadcast(version_of), "file_date")
    op = F.when(F.col("file_date") == F.col("_first"), F.lit("insert")).otherwise(F.lit("update"))
    changes = tagged.withColumns({
        "_op": op, "data_source": F.lit(wh.data_source), "ingestion_date": run_time(wh.now),
    }).select(*spec.output_columns, "_op", "_version")
    table = wh.versions("results")
    wh.processed.replace(changes, table.changes_name, "_version")
    counts = wh.processed.read(table.changes_name).groupBy("_version", "file_date").agg(
        F.count(F.when(F.col("_op") == "insert", F.lit(1))).alias("ins"),
        F.count(F.when(F.col("_op") == "update", F.lit(1))).alias("upd"),
    ).collect()
    when = _utc_now()
    commits = [(int(r["_version"]), r["file_date"], "CREATE" if r["_version"] == 0 else "MERGE",
                int(r["ins"]), int(r["upd"]), when + dt.timedelta(microseconds=r["_version"])) for r in counts]
    wh.processed.replace(wh.spark.createDataFrame(commits, COMMIT_SCHEMA), table.commits_name)
