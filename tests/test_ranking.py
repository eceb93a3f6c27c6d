"""Level-based ranking equals SQL RANK() on generated rows with ties and NULLs."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_by_levels, top_k_with_ties


def generated(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        season = rng.choice([2019, 2020, 2021, None])
        points = rng.choice([None, 0.0, 0.5, 1.0, 4.5, 10.0, 25.0, float(rng.randint(0, 60))])
        wins = rng.randint(0, 3)
        rows.append((i, season, points, wins))
    return spark.createDataFrame(rows, "id int, race_year int, total_points double, wins int")


def test_rank_by_levels_matches_window_rank(spark):
    for seed in range(3):
        df = generated(spark, seed)
        w = Window.partitionBy("race_year").orderBy(F.desc_nulls_last("total_points"), F.desc_nulls_last("wins"))
        want = sorted(tuple(r) for r in df.withColumn("rank", F.rank().over(w)).collect())
        got = sorted(tuple(r) for r in rank_by_levels(df, ["race_year"], ["total_points", "wins"]).collect())
        assert got == want


def test_rank_over_the_whole_table_matches_window_rank(spark):
    df = generated(spark, 5)
    want = sorted(tuple(r) for r in df.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("total_points")))).collect())
    assert sorted(tuple(r) for r in rank_by_levels(df, [], ["total_points"]).collect()) == want


def test_top_k_with_ties_matches_window_rank(spark):
    df = generated(spark, 7)
    w = Window.orderBy(F.desc_nulls_last("total_points"))
    for k in (1, 3, 10):
        want = sorted(r.id for r in df.withColumn("r", F.rank().over(w)).where(F.col("r") <= k).collect())
        got = sorted(r.id for r in top_k_with_ties(df, ["total_points"], k).collect())
        assert got == want
