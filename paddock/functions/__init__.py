"""Column expressions shared by the jobs."""

from paddock.functions.columns import (
    full_name,
    position_score,
    race_timestamp,
    stamp_lineage,
    stamp_ingestion_time,
    upper_case,
    wins_count,
)

__all__ = [
    "full_name",
    "position_score",
    "race_timestamp",
    "stamp_lineage",
    "stamp_ingestion_time",
    "upper_case",
    "wins_count",
]
