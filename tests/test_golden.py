"""A hand-built season of two races with ties, NULL positions and half points."""

from pyspark.sql import functions as F

from paddock.plans import presentation as P
from paddock.plans import reports

# Made-up results: one season, two races, four drivers in two teams.
ROWS = [
    # driver, team, race, position, points
    ("D1", "Red", 1, 1, 10.0),
    ("D2", "Blue", 1, 2, 6.0),
    ("D3", "Blue", 1, 3, 4.5),
    ("D4", "Red", 1, None, 0.0),
    ("D1", "Red", 2, 11, 0.0),
    ("D2", "Blue", 2, 4, 4.0),
    ("D3", "Blue", 2, None, 0.0),
    ("D4", "Red", 2, 3, 4.5),
]


def race_results(spark):
    df = spark.createDataFrame(ROWS, "driver_name string, team string, result_race_id bigint, position int, points float")
    return df.withColumns({"race_year": F.lit(2020), "driver_nationality": F.lit("X"),
                           "race_name": F.concat(F.lit("Race "), F.col("result_race_id").cast("string"))})


def calculated(spark):
    rr = race_results(spark).where(F.col("position") <= 10)
    return rr.select(
        "race_year", F.col("team").alias("team_name"), "driver_name",
        (F.lit(11) - F.col("position")).alias("calculated_points"),
    )


def test_driver_standings_break_point_ties_on_wins(spark):
    got = {(r.driver_name, r.total_points, r.wins, r.rank) for r in P.driver_standings(race_results(spark)).collect()}
    assert got == {("D1", 10.0, 1, 1), ("D2", 10.0, 0, 2), ("D3", 4.5, 0, 3), ("D4", 4.5, 0, 3)}


def test_team_standings_count_every_car(spark):
    got = {(r.team, r.total_points, r.wins, r.rank) for r in P.constructor_standings(race_results(spark)).collect()}
    assert got == {("Red", 14.5, 1, 1), ("Blue", 14.5, 0, 2)}


def test_ranked_drivers_share_ranks_on_equal_averages(spark):
    got = {(r.driver_name, r.total_races, r.total_points, r.avg_points, r.driver_rank)
           for r in reports.ranked_drivers(calculated(spark), min_races=1).collect()}
    assert got == {("D1", 1, 10, 10.0, 1), ("D2", 2, 16, 8.0, 2), ("D3", 1, 8, 8.0, 2), ("D4", 1, 8, 8.0, 2)}


def test_top_two_with_ties_returns_all_four(spark):
    trend = reports.top_driver_trend(calculated(spark), k=2, min_races=1)
    assert {r.driver_name for r in trend.collect()} == {"D1", "D2", "D3", "D4"}


def test_top_one_keeps_only_the_leader(spark):
    trend = reports.top_driver_trend(calculated(spark), k=1, min_races=1)
    assert {r.driver_name for r in trend.collect()} == {"D1"}


def test_season_totals_of_an_empty_season(spark):
    row = reports.season_totals(race_results(spark), year=1999).first()
    assert (row.race_year, row.race_count, row.driver_count, row.total_points) == (1999, 0, 0, None)


def test_scored_rows_sql_equals_dataframe_form(spark, data_dir):
    import os

    from paddock.plans.replay import Replay
    from paddock.sources.raw import RawFeed

    rp = Replay(RawFeed(spark, os.path.join(data_dir, "sf0.001")))
    args = (rp.fact_batches("results"), rp.dimension_snapshots("races"), rp.dimension_snapshots("drivers"),
            rp.dimension_snapshots("constructors"))
    first = rp.fact_batches("results").agg(F.min("file_date")).first()[0]
    want = P.scored_rows(*args).where(F.col("file_date") == first)
    got = P.scored_rows_sql(spark, *args, file_date=first)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() > 0
