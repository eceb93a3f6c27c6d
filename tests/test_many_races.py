"""Tables of more races than may have a folder of their own: few folders, and the same rows."""

import pytest
from pyspark.sql import functions as F

from paddock.operators.tables import list_folders
from paddock.plans import storage_jobs
from paddock.plans.datasets import RACE_FOLDERS
from paddock.plans.ingest import Warehouse
from paddock.sources.raw import RawFeed
from paddock.sources.schemas import raw_schema

FOLDERS, RACES = 6, 30
FIRST, LAST = "2024-01-07", "2024-01-14"


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Two deliveries made up for the tests: one row of every race, then another car's in the last race."""
    root = str(tmp_path_factory.mktemp("raw"))
    race = F.when(F.col("id") > RACES, RACES).otherwise(F.col("id"))
    car = F.when(F.col("id") > RACES, 2).otherwise(1)
    facts = {"raceId": race, "driverId": car, "constructorId": F.lit(1), "resultId": F.col("id"), "qualifyId": F.col("id"),
             "stop": F.lit(1), "lap": F.lit(1), "position": F.nullif(F.col("id") % 20, F.lit(0)), "points": F.lit(0),
             "file_date": F.when(F.col("id") > RACES, LAST).otherwise(FIRST)}
    for name in ("results", "pit_stops", "lap_times", "qualifying"):
        write(spark.range(1, RACES + 2), facts, root, name)
    snapshots = spark.range(1, RACES + 1).crossJoin(spark.createDataFrame([(FIRST,), (LAST,)], "day string"))
    person = F.struct(F.lit("Driver").alias("forename"), F.col("id").cast("string").alias("surname"))
    for name, key, size in (("races", "raceId", RACES), ("circuits", "circuitId", 1), ("drivers", "driverId", 2), ("constructors", "constructorId", 1)):
        values = {"circuitId": F.lit(1), "year": F.lit(2024), "round": F.col("id"), "file_date": F.col("day"),
                  "name": person if name == "drivers" else F.lit("name"), key: F.col("id")}
        write(snapshots.where(F.col("id") <= size), values, root, name)
    return RawFeed(spark, root)


def write(rows, values, root, name):
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in raw_schema(name)]
    rows.select(*columns).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture
def wh(spark, tmp_path, monkeypatch):
    for column in RACE_FOLDERS:
        monkeypatch.setitem(RACE_FOLDERS, column, FOLDERS)
    return Warehouse(spark, str(tmp_path / "wh"))


def folders(store, name):
    return sum("=" in f for f in list_folders(store.spark, store.path(name)))


def results_in_few_folders(wh, table):
    assert 1 < folders(wh.processed, "results") <= FOLDERS
    return {r.result_id: (r.position, r.points) for r in table.collect()}


def loaded_in_few_folders(wh, feed, name):
    table = storage_jobs.load_table(wh, feed, name)
    assert 1 < folders(wh.processed, name) <= FOLDERS
    return table.count() == RACES + 1 and table.select("race_id").distinct().count() == RACES


def test_results(wh, feed):
    assert loaded_in_few_folders(wh, feed, "results")


def test_qualifying(wh, feed):
    assert loaded_in_few_folders(wh, feed, "qualifying")


def test_pit_stops(wh, feed):
    assert loaded_in_few_folders(wh, feed, "pit_stops")


def test_lap_times(wh, feed):
    assert loaded_in_few_folders(wh, feed, "lap_times")


def test_reloading_a_race_keeps_the_others_of_its_folder(wh, feed):
    rows = results_in_few_folders(wh, storage_jobs.replace_results_by_race(wh, feed))
    assert set(rows) == set(range(1, RACES)) | {RACES + 1}


def test_overwriting_a_race_keeps_the_others_of_its_folder(wh, feed):
    rows = results_in_few_folders(wh, storage_jobs.replace_results_by_race(wh, feed, by_partition=True))
    assert set(rows) == set(range(1, RACES)) | {RACES + 1}


def test_rescoring_changes_only_the_top_ten(wh, feed):
    rows = results_in_few_folders(wh, storage_jobs.rescore_top_ten(wh, feed))
    assert len(rows) == RACES + 1
    assert all(points == (11 - position if position and position <= 10 else 0) for position, points in rows.values())


def test_deleting_the_top_ten_keeps_all_others(wh, feed):
    rows = results_in_few_folders(wh, storage_jobs.delete_top_ten(wh, feed))
    assert set(rows) == {i for i in range(1, RACES + 2) if not 1 <= i % 20 <= 10}


def test_history_lists_every_delivery(wh, feed):
    history = storage_jobs.results_history(wh, feed).orderBy("version").collect()
    assert [(r.file_date, r.rows_inserted, r.rows_updated) for r in history] == [(FIRST, RACES, 0), (LAST, 1, 0)]
    assert folders(wh.processed, "results") <= FOLDERS


def test_an_earlier_version_lacks_later_results(wh, feed):
    rows = results_in_few_folders(wh, storage_jobs.results_as_of_version(wh, feed, 0))
    assert set(rows) == set(range(1, RACES + 1))
