"""Reports over the presentation tables: dominance, trends and season views.

Each report is a function of the tables it reads, so it runs the same over
stored tables or over a :class:`~paddock.plans.replay.Replay`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_by_levels, top_k_with_ties


def dominance(calculated: DataFrame, entity: str, first: int | None = None, last: int | None = None,
              min_races: int = 50) -> DataFrame:
    """Per ``entity`` (driver_name or team_name) over seasons first..last.

    total_races counts top-ten finishes (each car for teams), total_points
    sums calculated_points, avg_points is their ratio. Groups below
    ``min_races`` are dropped.
    """
    rows = calculated
    if first is not None:
        rows = rows.where(F.col("race_year") >= first)
    if last is not None:
        rows = rows.where(F.col("race_year") <= last)
    agg = rows.groupBy(entity).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    )
    agg = agg.withColumn("avg_points", F.col("total_points").cast("double") / F.col("total_races"))
    return agg.where(F.col("total_races") >= min_races)


def dominant_drivers(calculated: DataFrame, first: int = 2011, last: int = 2020, min_races: int = 50) -> DataFrame:
    """Drivers by average scored points per top-ten finish, best first."""
    return dominance(calculated, "driver_name", first, last, min_races).orderBy(F.desc("avg_points"))


def dominant_teams(calculated: DataFrame, first: int | None = None, last: int | None = None,
                   min_races: int = 100) -> DataFrame:
    """Teams by average scored points per top-ten finish, best first."""
    return dominance(calculated, "team_name", first, last, min_races).orderBy(F.desc("avg_points"))


def ranked_drivers(calculated: DataFrame, min_races: int = 50) -> DataFrame:
    """All-time driver dominance with ``driver_rank`` by average (ties share)."""
    kept = dominance(calculated, "driver_name", min_races=min_races)
    return rank_by_levels(kept, [], ["avg_points"], "driver_rank")


def ranked_teams(calculated: DataFrame, min_races: int = 100) -> DataFrame:
    """All-time team dominance with ``team_rank`` by average (ties share)."""
    kept = dominance(calculated, "team_name", min_races=min_races)
    return rank_by_levels(kept, [], ["avg_points"], "team_rank")


def trend(calculated: DataFrame, entity: str, k: int, min_races: int) -> DataFrame:
    """Season-by-season scoring of the all-time top ``k`` (ties included).

    Membership is SQL ``IN``: a NULL name is never part of the top set.
    """
    kept = dominance(calculated, entity, min_races=min_races)
    top = top_k_with_ties(kept, ["avg_points"], k).select(entity)
    rows = calculated.alias("_c").join(
        top.alias("_t"), F.col(f"_c.{entity}") == F.col(f"_t.{entity}"), "left_semi"
    )
    agg = rows.groupBy("race_year", entity).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    )
    agg = agg.withColumn("avg_points", F.col("total_points").cast("double") / F.col("total_races"))
    return agg.orderBy("race_year", F.desc("avg_points"))


def top_driver_trend(calculated: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    return trend(calculated, "driver_name", k, min_races)


def top_team_trend(calculated: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    return trend(calculated, "team_name", k, min_races)


def season_points_rank(race_results: DataFrame, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Drivers ranked within each listed season by total points alone."""
    rows = race_results.where(F.col("race_year").isin(list(years))) if years else race_results.limit(0)
    totals = rows.groupBy("race_year", "driver_name").agg(F.sum(F.col("points").cast("double")).alias("total_points"))
    return rank_by_levels(totals, ["race_year"], ["total_points"], "rank")


def season_totals(race_results: DataFrame, year: int = 2020) -> DataFrame:
    """One row for a season: distinct race names, distinct drivers, all points."""
    rows = race_results.where(F.col("race_year") == F.lit(year))
    return rows.agg(
        F.count_distinct("race_name").alias("race_count"),
        F.count_distinct("driver_name").alias("driver_count"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
    ).select(F.lit(year).cast("int").alias("race_year"), "race_count", "driver_count", "total_points")


def driver_season_totals(race_results: DataFrame, year: int = 2020, driver_name: str | None = None) -> DataFrame:
    """Per driver in one season: total points and distinct races entered."""
    rows = race_results.where(F.col("race_year") == F.lit(year))
    if driver_name is not None:
        rows = rows.where(F.col("driver_name") == F.lit(driver_name))
    return rows.groupBy("driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )


def season_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Every rank-1 standings row: champion drivers and teams per season."""
    drivers = driver_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"), "total_points", "wins"
    )
    teams = constructor_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"), "total_points", "wins"
    )
    return drivers.unionByName(teams)


SEASON_RACE_RESULTS_SQL = "SELECT * FROM {view} WHERE race_year = :year"


def season_race_results(spark: SparkSession, race_results: DataFrame, year: int = 2020,
                        view: str = "race_results_view") -> DataFrame:
    """One season's race results through a named view and a bound parameter.

    The year is bound, never pasted into the query text; it must be an int.
    """
    if isinstance(year, bool) or not isinstance(year, int):
        raise TypeError(f"year must be an integer, got {year!r}")
    if not view.isidentifier():
        raise ValueError(f"view name must be an identifier, got {view!r}")
    race_results.createOrReplaceTempView(view)
    return spark.sql(SEASON_RACE_RESULTS_SQL.format(view=view), args={"year": year})


def season_calendar(races: DataFrame, circuits: DataFrame, year: int = 2019) -> DataFrame:
    """One season's races with their circuit's name, location and country."""
    r = races.where(F.col("race_year") == F.lit(year)).select("race_id", "circuit_id", "name", "round")
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"), "location", "country")
    return r.join(c, "circuit_id").select("race_id", "circuit_name", "location", "country", "name", "round")


def round_circuit_races(races: DataFrame, round_: int = 1, circuit_id: int = 3) -> DataFrame:
    """Races of one round at one circuit (a NULL in either never matches)."""
    return races.where((F.col("round") == F.lit(round_)) & (F.col("circuit_id") == F.lit(circuit_id)))


def drivers_by_nationality(drivers: DataFrame, nationality: str, n: int = 10) -> DataFrame:
    """Up to ``n`` drivers of one exact nationality, smallest ids first.

    ``orderBy().limit()`` plans a top-k: each task keeps ``n`` rows.
    """
    return drivers.where(F.col("nationality") == F.lit(nationality)).orderBy("driver_id").limit(n)


def driver_points_by_circuit(race_results: DataFrame) -> DataFrame:
    """Per (driver, circuit location): races entered, points and wins over all seasons.

    Shows where a driver scores; circuits are few, so the groups stay small.
    """
    return race_results.groupBy("driver_name", "circuit_location").agg(
        F.count_distinct("result_race_id").alias("races"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count(F.when(F.col("position") == 1, F.lit(1))).cast("bigint").alias("wins"),
    )


def team_reliability(race_results: DataFrame) -> DataFrame:
    """Per (season, team): cars entered, cars classified and the classified share.

    A car is classified when it has a finishing position.
    """
    agg = race_results.groupBy("race_year", "team").agg(
        F.count(F.lit(1)).alias("cars"),
        F.count("position").alias("classified"),
    )
    return agg.withColumn("classified_share", F.col("classified") / F.col("cars"))
