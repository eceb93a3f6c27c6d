"""Keyed row selection: dedupe, last-write-wins and conflict detection.

Each helper is one hash aggregation over the key with a ``min``/``max`` of a
struct. Spark combines partial aggregates map-side, so a key holding a large
share of the rows collapses to one row per task before the shuffle; no
window sort is needed and the choice is deterministic (the struct carries
every column, so ties are broken by the remaining values and exact repeats
collapse).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    agg = F.max if largest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*ordered)).alias("_row"))
    return picked.select(*[F.col(c) for c in keys], *[F.col(f"_row.`{c}`").alias(c) for c in rest]).select(
        *df.columns
    )


def lowest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` values."""
    return _pick(df, keys, order, largest=False)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """One row per key: the one from the greatest ``version`` (last write wins).

    Applying versioned batches in order with a whole-row upsert on ``keys``
    leaves exactly these rows, so this is the closed form of a replay.
    """
    return _pick(df, keys, [version], largest=True)


def split_conflicts(
    df: DataFrame, keys: Sequence[str], version: str = "file_date"
) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats per (version, key) and find conflicting versions.

    Returns ``(rows, bad_versions)``: one row per (version, key), and the
    versions in which some key holds two different rows. A batch with such a
    key is rejected whole by the loads, so callers drop ``bad_versions``.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c != version]
    # With the version last, the groups come in the order that picking each key's latest row needs, so rows are sorted once.
    grouped = df.groupBy(*keys, version).agg(
        F.min(F.struct(*payload)).alias("_lo"), F.max(F.struct(*payload)).alias("_hi")
    )
    # Both outputs read the same min/max aggregate (rows also filter on it), so
    # the plan shuffles the input once and reuses that exchange for both.
    same = F.col("_lo") == F.col("_hi")
    bad = grouped.where(~same).select(version).distinct()
    rows = grouped.where(same).select(version, *keys, *[F.col(f"_lo.`{c}`").alias(c) for c in payload])
    return rows.select(*df.columns), bad


def conflicting_versions(df: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """Versions holding two or more rows for one key (after exact repeats)."""
    return split_conflicts(df, keys, version)[1]


def drop_versions(df: DataFrame, versions: DataFrame, version: str = "file_date") -> DataFrame:
    """Rows whose ``version`` is not listed in ``versions``.

    ``versions`` holds distinct delivery dates, a set bounded by the delivery
    calendar (one per week), so it is broadcast: joining on ``file_date``
    by shuffle would send a whole delivery, possibly all history, to one task.
    """
    return df.join(F.broadcast(versions), version, "left_anti")


def duplicate_versions(df: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """Versions holding two or more rows for one key, repeats included."""
    return (
        df.groupBy(version, *keys)
        .count()
        .where(F.col("count") > 1)
        .select(version)
        .distinct()
    )
