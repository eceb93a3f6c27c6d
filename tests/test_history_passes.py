"""Loading a long history reads, sorts and joins its rows no more often than it must."""

from pyspark.sql import functions as F
from paddock.plans.datasets import DATASETS, clean_batches, set_aside_rows
from paddock.plans.replay import Replay
from tests.test_many_races import FIRST, feed, wh

__all__ = ["feed", "wh"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_laps_are_sorted_once_to_find_conflicts_and_once_to_pick_rows(feed):
    assert plan(Replay(feed).fact("lap_times")).count("Sort [") == 2


def test_results_left_out_are_found_in_one_read(feed):
    raw = feed.table("results")
    assert plan(set_aside_rows(DATASETS["results"], raw)).count("FileScan") == 1
    # Made up for the test: every race's only result again, as that of another driver.
    twins = raw.unionByName(raw.where(F.col("file_date") == FIRST).withColumn("driverId", F.lit(7).cast("bigint")))
    found = {(r.result_id, r.driver_id) for r in set_aside_rows(DATASETS["results"], twins).collect()}
    loaded = {(r.result_id, r.driver_id) for r in clean_batches(DATASETS["results"], twins)[0].collect()}
    every = {(r.resultId, r.driverId) for r in twins.collect()}
    assert found and not found & loaded and found | loaded == every
