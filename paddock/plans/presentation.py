"""Presentation tables built from processed rows.

Each builder is a pure ``DataFrame -> DataFrame`` function. The weekly job
feeds it one delivery; the replay feeds it every delivery at once, joined on
``file_date`` so each result meets the dimension snapshot of its own
delivery.

Joins are plain equi-joins without hints. Circuits and teams do not grow
with the data, so adaptive execution broadcasts them after measuring their
size; races and drivers grow and are shuffle-joined, and a driver who enters
most races is split by adaptive skew-join handling.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import position_score, run_time, wins_count
from paddock.operators.keyed import drop_versions, duplicate_versions, latest_per_key
from paddock.operators.ranking import rank_by_levels

RACE_RESULTS_COLUMNS = (
    "race_year",
    "race_name",
    "race_date",
    "circuit_location",
    "driver_name",
    "driver_number",
    "driver_nationality",
    "team",
    "grid",
    "fastest_lap",
    "race_time",
    "points",
    "position",
    "result_race_id",
    "file_date",
)
RACE_RESULTS_KEY = ("driver_name", "result_race_id")

CALCULATED_COLUMNS = (
    "race_year",
    "team_name",
    "driver_id",
    "driver_name",
    "race_id",
    "position",
    "points",
    "calculated_points",
    "created_date",
    "updated_date",
)
CALCULATED_KEY = ("driver_id", "race_id")


def enrich_results(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Results with race, circuit, driver and team attributes (15 columns).

    Every input carries ``file_date``; rows meet dimension rows of the same
    delivery. A result lacking any match is dropped (inner joins).
    """
    r = results.select("file_date", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       "time", "points", "position")
    ra = races.select("file_date", "race_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"), "circuit_id")
    ci = circuits.select("file_date", "circuit_id", F.col("location").alias("circuit_location"))
    dr = drivers.select("file_date", "driver_id", F.col("name").alias("driver_name"),
                        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"))
    te = constructors.select("file_date", "constructor_id", F.col("name").alias("team"))
    joined = (
        r.join(ra, ["file_date", "race_id"])
        .join(ci, ["file_date", "circuit_id"])
        .join(dr, ["file_date", "driver_id"])
        .join(te, ["file_date", "constructor_id"])
    )
    return joined.select(
        "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
        "driver_nationality", "team", "grid", "fastest_lap", F.col("time").alias("race_time"), "points",
        "position", F.col("race_id").alias("result_race_id"), "file_date",
    )


def race_results_batches(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split enriched rows into accepted upsert rows and rejected deliveries.

    Rows with a NULL driver name are set aside. A delivery holding two rows
    for one (driver_name, result_race_id) is rejected whole.
    """
    keyed = enriched.where(F.col("driver_name").isNotNull())
    rejected = duplicate_versions(keyed, RACE_RESULTS_KEY)
    return drop_versions(keyed, rejected), rejected


def unnamed_results(enriched: DataFrame) -> DataFrame:
    """Enriched rows set aside because they have no driver name."""
    return enriched.where(F.col("driver_name").isNull())


def race_results_state(enriched: DataFrame) -> DataFrame:
    """race_results after upserting every delivery in date order."""
    accepted, _ = race_results_batches(enriched)
    return latest_per_key(accepted, RACE_RESULTS_KEY).select(*RACE_RESULTS_COLUMNS)


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Per (season, driver name, nationality): points, wins and rank in the season."""
    totals = race_results.groupBy("race_year", "driver_name", "driver_nationality").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"), wins_count("position").alias("wins")
    )
    return rank_by_levels(totals, ["race_year"], ["total_points", "wins"], "rank")


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Per (season, team): points of every car, wins and rank in the season."""
    totals = race_results.groupBy("race_year", "team").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"), wins_count("position").alias("wins")
    )
    return rank_by_levels(totals, ["race_year"], ["total_points", "wins"], "rank")


def touched_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Seasons holding a race_results row written by one delivery."""
    return race_results.where(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()


def in_seasons(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Rows of the listed seasons; a NULL season matches a listed NULL season.

    The season list holds one row per season, a set bounded by the calendar.
    """
    listed = F.broadcast(seasons.select(F.col("race_year").alias("_season")).distinct())
    return df.join(listed, df["race_year"].eqNullSafe(listed["_season"]), "left_semi")


def scored_rows(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Top-ten finishes scored ``11 - position``; points truncated to int.

    Inputs carry ``file_date`` and meet on it, as in :func:`enrich_results`.
    """
    top = results.where(F.col("position") <= 10).select(
        "file_date", "race_id", "driver_id", "constructor_id", "position", "points"
    )
    dr = drivers.select("file_date", "driver_id", F.col("name").alias("driver_name"))
    te = constructors.select("file_date", "constructor_id", F.col("name").alias("team_name"))
    ra = races.select("file_date", "race_id", "race_year")
    joined = top.join(dr, ["file_date", "driver_id"]).join(te, ["file_date", "constructor_id"]).join(
        ra, ["file_date", "race_id"]
    )
    return joined.select(
        "file_date", "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"), position_score("position").alias("calculated_points"),
    )


SCORED_ROWS_SQL = """
SELECT r.file_date, ra.race_year, te.name AS team_name, r.driver_id, dr.name AS driver_name, r.race_id,
       r.position, CAST(r.points AS INT) AS points, CAST(11 - r.position AS INT) AS calculated_points
FROM {results} r
JOIN {drivers} dr ON dr.file_date = r.file_date AND dr.driver_id = r.driver_id
JOIN {constructors} te ON te.file_date = r.file_date AND te.constructor_id = r.constructor_id
JOIN {races} ra ON ra.file_date = r.file_date AND ra.race_id = r.race_id
WHERE r.file_date = :file_date AND r.position <= 10
"""


def scored_rows_sql(spark: SparkSession, results: DataFrame, races: DataFrame, drivers: DataFrame,
                    constructors: DataFrame, file_date: str, prefix: str = "scoring") -> DataFrame:
    """:func:`scored_rows` for one delivery as SQL over named views.

    The delivery date is a bound parameter, never pasted into the text.
    """
    names = {}
    for role, df in (("results", results), ("races", races), ("drivers", drivers), ("constructors", constructors)):
        names[role] = f"{prefix}_{role}"
        df.createOrReplaceTempView(names[role])
    return spark.sql(SCORED_ROWS_SQL.format(**names), args={"file_date": file_date})


def calculated_race_results_state(scored: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Scored results after merging every delivery in date order.

    A key's descriptive columns come from its first delivery; position,
    points and calculated_points from its last. ``updated_date`` is set when
    a later delivery matched the key, else NULL. One hash aggregation.
    """
    stamped = run_time(now)
    merged = scored.groupBy(*CALCULATED_KEY).agg(
        F.min(F.struct("file_date", "race_year", "team_name", "driver_name")).alias("_first"),
        F.max(F.struct("file_date", "position", "points", "calculated_points")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    return merged.select(
        F.col("_first.race_year").alias("race_year"),
        F.col("_first.team_name").alias("team_name"),
        "driver_id",
        F.col("_first.driver_name").alias("driver_name"),
        "race_id",
        F.col("_last.position").alias("position"),
        F.col("_last.points").alias("points"),
        F.col("_last.calculated_points").alias("calculated_points"),
        stamped.alias("created_date"),
        F.when(F.col("_n") > 1, stamped).otherwise(F.lit(None).cast("timestamp")).alias("updated_date"),
    )
