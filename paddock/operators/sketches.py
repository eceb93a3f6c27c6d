"""Approximate aggregates: quantiles, distinct counts and heavy hitters.

All are mergeable aggregates that Spark combines map-side, so their cost is
one pass and a shuffle of one small sketch per group per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Greenwald-Khanna accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# HLL sketch size (log2 of buckets): relative standard error about 0.8%;
# small sets stay in the exact coupon list of the sketch.
HLL_LG_CONFIG_K = 14


def approx_quantiles(df: DataFrame, by: Sequence[str], column: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact row count of non-NULL ``column`` and its approximate quantiles."""
    values = df.where(F.col(column).isNotNull())
    agg = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(column, list(probs), accuracy).alias("_q"),
    )
    return agg.select(*by, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(*cols: str | Column) -> Column:
    """Estimated distinct count of one or more columns (an HLL sketch)."""
    # One column is sketched as is; several are sketched through a 64-bit hash.
    key = (F.col(cols[0]) if isinstance(cols[0], str) else cols[0]) if len(cols) == 1 else F.xxhash64(*cols)
    return F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_CONFIG_K))


def heavy_hitters(df: DataFrame, key: str, share: float, count_col: str = "est_rows") -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their row counts.

    Counting is a hash aggregation with map-side combining, so a key with a
    third of the rows costs one partial count per task. The total comes from
    a scalar subquery in the same plan; no rows reach the driver.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.where(F.col(count_col) > total * F.lit(share)).orderBy(F.desc(count_col))
