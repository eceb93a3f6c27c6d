"""Ranking without sorting whole partitions.

``rank()`` over a window sorts every row of a partition in one task; with a
season (or the whole table) as the partition, a hot season becomes one huge
task. Here the rank is computed over *levels*, the distinct values of the
ordering columns per partition, which are few compared with the rows
(standings points and wins take a small set of values). Each row's rank is
one plus the number of rows in its partition with a strictly better level,
which is exactly SQL ``RANK()``: ties share a rank and leave a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _order(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in cols]


def _join_levels(df: DataFrame, levels: DataFrame, on: Sequence[str], extra: Sequence[str]) -> DataFrame:
    cond = None
    for c in on:
        term = F.col(f"_l.`{c}`").eqNullSafe(F.col(f"_d.`{c}`"))
        cond = term if cond is None else cond & term
    joined = df.alias("_d").join(levels.alias("_l"), cond, "inner")
    return joined.select(*[F.col(f"_d.`{c}`") for c in df.columns], *[F.col(f"_l.`{c}`") for c in extra])


def rank_by_levels(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    rank_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Add ``rank_col``: SQL RANK() within ``partition_by`` by ``order_by``, whose first column is numeric.

    Levels are counted in bands of similar values, each in a task of its own;
    the rows of better bands are added from a table with one row per band.
    """
    keys = list(partition_by) + list(order_by)
    within = [*partition_by, "_band"]
    levels = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_band", _band(order_by[0]))
    bands = levels.groupBy(*within).agg(F.sum("_n").alias("_n"))
    better_bands = _rows_before(Window.partitionBy(*partition_by).orderBy(*_order(["_band"], descending)))
    bands = bands.withColumn("_in_better_bands", better_bands).drop("_n")
    better_levels = _rows_before(Window.partitionBy(*within).orderBy(*_order(order_by, descending)))
    levels = _join_levels(levels.withColumn("_better", better_levels), bands, within, ["_in_better_bands"])
    levels = levels.withColumn(rank_col, (F.col("_in_better_bands") + F.col("_better") + 1).cast("int"))
    return _join_levels(df, levels, keys, [rank_col])


def _band(column: str) -> Column:
    """A number that never falls as the value grows; values of one sign share at most some 180,000 of them."""
    value = F.col(column).cast("double")
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * 256)


def _rows_before(window: WindowSpec) -> Column:
    return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def top_k_with_ties(
    df: DataFrame, order_by: Sequence[str], k: int, rank_col: str = "rank", descending: bool = True
) -> DataFrame:
    """Rows whose RANK() over the whole table by ``order_by`` is at most ``k``.

    Only the best ``k`` levels can hold such a rank, so they are found with
    a top-k (each task keeps k candidates), ranked among themselves, and
    joined back; ties can return more than ``k`` rows.
    """
    levels = df.groupBy(*order_by).agg(F.count(F.lit(1)).alias("_n"))
    best = levels.orderBy(*_order(order_by, descending)).limit(k)
    w = Window.orderBy(*_order(order_by, descending)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = best.withColumn(rank_col, (F.sum("_n").over(w) - F.col("_n") + 1).cast("int")).drop("_n")
    best = best.where(F.col(rank_col) <= k)
    return _join_levels(df, best, order_by, [rank_col])
