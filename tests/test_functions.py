"""Column rules of the loads on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.columns import full_name, race_timestamp
from paddock.plans.datasets import DATASETS, clean_batches
from paddock.sources.schemas import raw_schema


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", "Lund "), (None, "Ode"), ("Bo", None)], "f string, s string")
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == ["Ana Lund ", None, None]


def test_race_timestamp_keeps_rows_with_unparseable_times(spark):
    rows = [("2024-03-03", "15:00:00"), ("2024-03-03", "TBC"), ("2024-03-03", "25:30:00"),
            ("2024-03-03", "12:00"), ("2024-03-03", "\\N"), ("1999-07-01", None)]
    df = spark.createDataFrame(rows, "date string, time string").select(race_timestamp("date", "time").alias("ts"))
    assert [r.ts for r in df.collect()] == [dt.datetime(2024, 3, 3, 15, 0), None, None, None, None, None]


def test_results_batch_keeps_lowest_result_per_race_and_driver(spark):
    schema = raw_schema("results")
    base = dict(constructorId=1, number=1, grid=1, position=1, positionText="1", positionOrder=1, points=25.0,
                laps=50, time="\\N", milliseconds=None, fastestLap=None, rank=None, fastestLapTime="\\N",
                fastestLapSpeed="", statusId=1)

    def row(result_id, race_id, driver_id, file_date):
        return {**base, "resultId": result_id, "raceId": race_id, "driverId": driver_id, "file_date": file_date}

    # Made-up deliveries: a repeated row, and a second result id for one race and driver.
    data = [row(7, 1, 1, "d1"), row(7, 1, 1, "d1"), row(5, 1, 1, "d1"), row(8, 1, 2, "d1"), row(9, 1, 1, "d2")]
    raw = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in data], schema)
    rows, rejected = clean_batches(DATASETS["results"], raw)
    got = sorted((r.file_date, r.result_id, r.driver_id, r.time, r.fastest_lap_speed) for r in rows.collect())
    assert got == [("d1", 5, 1, "\\N", ""), ("d1", 8, 2, "\\N", ""), ("d2", 9, 1, "\\N", "")]
    assert rejected.count() == 0


def test_conflicting_delivery_is_rejected_and_null_keys_set_aside(spark):
    schema = raw_schema("qualifying")
    data = [
        (1, 10, 1, 1, 1, 1, "1:20.000", None, None, "d1"),
        (1, 10, 1, 1, 1, 1, "1:20.000", None, None, "d1"),  # an exact repeat counts once
        (2, None, 2, 1, 2, 2, "1:21.000", None, None, "d1"),  # NULL race: set aside
        (3, 11, 1, 1, 1, 1, "1:19.000", None, None, "d2"),
        (3, 11, 1, 1, 1, 2, "1:19.500", None, None, "d2"),  # two different rows for one key
    ]
    rows, rejected = clean_batches(DATASETS["qualifying"], spark.createDataFrame(data, schema))
    assert [r.file_date for r in rejected.collect()] == ["d2"]
    assert [(r.qualify_id, r.race_id) for r in rows.collect()] == [(1, 10)]
    assert rows.where(F.col("race_id").isNull()).count() == 0
