"""Day-by-day driver merges into a versioned table, and copies of the result.

A day's source rows (driver id, date of birth, forename, surname) are merged
into a target keyed on ``driver_id``: a match updates the three attributes
and ``updated_date``; a new id is inserted with ``created_date`` and a NULL
``updated_date``. Every day's merge is one version of the target.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from paddock.operators.merge import merge_columns
from paddock.operators.tables import TableStore, WriteStats
from paddock.operators.versions import VersionedTable

MERGED_DRIVER_SCHEMA = StructType(
    [
        StructField("driver_id", LongType()),
        StructField("dob", DateType()),
        StructField("forename", StringType()),
        StructField("surname", StringType()),
        StructField("created_date", DateType()),
        StructField("updated_date", DateType()),
    ]
)

# The typed plain copy uses the feed's camelCase names, bound by position.
DRIVER_COPY_SCHEMA = StructType(
    [
        StructField("driverId", LongType()),
        StructField("dob", DateType()),
        StructField("forename", StringType()),
        StructField("surname", StringType()),
        StructField("createdDate", DateType()),
        StructField("updatedDate", DateType()),
    ]
)


def merge_driver_days(store: TableStore, name: str, days: Sequence[tuple[_dt.date, DataFrame]]) -> VersionedTable:
    """Merge each day's source rows in order; version 0 is the empty target."""
    spark = store.spark
    table = VersionedTable(store, name, ["driver_id"])
    empty = spark.createDataFrame([], MERGED_DRIVER_SCHEMA)
    if not table.has_history():
        table.record(empty, empty.withColumn("_op", F.lit("insert")), None, "CREATE", WriteStats())
    for day, source in days:
        current = table.as_of_version(table.next_version() - 1)
        src = source.select(
            F.col("driver_id").cast("bigint"), "dob", "forename", "surname",
            F.lit(None).cast("date").alias("created_date"), F.lit(None).cast("date").alias("updated_date"),
        )
        day_lit = F.lit(day).cast("date")
        _, changed = merge_columns(
            current, src, ["driver_id"], ["dob", "forename", "surname"],
            on_update={"updated_date": day_lit},
            on_insert={"created_date": day_lit, "updated_date": F.lit(None).cast("date")},
        )
        staged_name = f"{name}__day-{day.isoformat()}"
        store.replace(changed, staged_name)
        changed = store.read(staged_name)
        n_upd = changed.where(F.col("_op") == "update").count()
        n_ins = changed.where(F.col("_op") == "insert").count()
        table.record(changed.drop("_op"), changed, day.isoformat(), "MERGE",
                     WriteStats(rows_inserted=n_ins, rows_updated=n_upd))
    return table


def copy_by_position(store: TableStore, df: DataFrame, name: str, schema: StructType = DRIVER_COPY_SCHEMA) -> DataFrame:
    """Create a typed plain table if absent, then append ``df`` binding columns by position."""
    store.create(store.spark.createDataFrame([], schema), name, if_absent=True)
    store.append(df, name)
    return store.read(name)
