"""Stored versions give back every snapshot, and rows that aren't stored keep their reason."""

import os

from pyspark.sql import functions as F

from paddock.operators.tables import TableStore
from paddock.plans.datasets import DATASETS
from paddock.plans.dimension_history import record_versions, snapshot_on, store_versions
from paddock.plans.reconciliation import row_outcomes, rows_left_out
from paddock.sources.raw import RawFeed
from paddock.sources.schemas import RAW_SCHEMAS


def test_versions_hold_every_snapshot(spark, data_dir, tmp_path):
    feed, store = RawFeed(spark, os.path.join(data_dir, "odd")), TableStore(spark, str(tmp_path))
    store_versions(store, feed)
    for name in ("drivers", "races"):
        dates = feed.dates_of(name)
        for date in (dates[0], dates[len(dates) // 2], dates[-1]):
            want = DATASETS[name].project(feed.delivery(name, date)).drop("file_date").distinct()
            got = snapshot_on(store, name, date)
            assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_an_absence_starts_a_version(spark):
    # Made-up teams: one renamed, one absent from the second delivery.
    rows = [(1, "a", "Red", None, "", "1"), (1, "a", "Red ", None, "", "2"), (1, "a", "Red ", None, "", "3"),
            (2, "b", "Blue", "X", "", "1"), (2, "b", "Blue", "X", "", "3")]
    got = record_versions(DATASETS["constructors"], spark.createDataFrame(rows, RAW_SCHEMAS["constructors"]))
    assert {tuple(r)[:5] for r in got.collect()} == {
        (1, 1, "1", "2", None), (1, 2, "2", None, "name"), (2, 1, "1", "2", None), (2, 2, "3", None, "")}


def test_rows_left_out_keep_their_reason(spark):
    # Made-up qualifying: a repeat, a row without a race, and a delivery with two rows for one key.
    schema = RAW_SCHEMAS["qualifying"]
    row = lambda i, race, q1, date: tuple({"qualifyId": i, "raceId": race, "driverId": 1, "constructorId": 1, "q1": q1, "file_date": date}.get(c) for c in schema.names)
    rows = [row(1, 1, "a", "1"), row(1, 1, "a", "1"), row(2, None, "a", "1"), row(1, 1, "a", "2"), row(1, 1, "b", "2"), row(3, None, "a", "2")]
    left_out = rows_left_out(row_outcomes(DATASETS["qualifying"], spark.createDataFrame(rows, schema)))
    got = {(r.file_date, r.reason): r.n for r in left_out.groupBy("file_date", "reason").agg(F.sum("rows").alias("n")).collect()}
    assert got == {("1", "repeated"): 1, ("1", "set_aside"): 1, ("2", "rejected"): 2, ("2", "set_aside"): 1}
