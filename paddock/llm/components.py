"""Connected components of links between long ids, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write to the shared folder and read back, so that what follows neither repeats the work nor needs its executors."""
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has ``a`` and ``b``. Each round points every node at the smallest of its neighbours, then links
    those neighbours to it (a large star, then a small star), until nothing changes. Paths shrink by a
    factor each round, and a node with many links only ever takes part in a minimum.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = edges.select("b", "a").toDF("node", "far").join(least, F.col("node") == F.col("a")).select(F.col("far").alias("a"), F.col("least").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").union(down.select("a", "least"))
        edges = stored(small.distinct(), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
