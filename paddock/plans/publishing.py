"""Stored tables under names in the catalog, for analysts who query them in SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.tables import TableStore
from paddock.plans.ingest import PRESENTATION_TABLES, Warehouse
from paddock.sources.schemas import DATASETS

#: Lets a table find its partitions in its folders, where loads add them, instead of in a list that each load would have to extend.
PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"


def _publish(store: TableStore, name: str) -> None:
    spark, table = store.spark, f"{store.database}.{name}"
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise FileExistsError(f"{table} holds data of its own")
        spark.sql(f"DROP TABLE {table}")  # the name alone; the files stay
    schema, partition = store.physical_layout(name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parted = f"PARTITIONED BY (`{partition}`)" if partition else ""
    before = spark.conf.get(PARTITIONS_IN_CATALOG)
    spark.conf.set(PARTITIONS_IN_CATALOG, "false")
    try:
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parted} LOCATION '{store.path(name)}'")
    finally:
        spark.conf.set(PARTITIONS_IN_CATALOG, before)


def publish_tables(wh: Warehouse) -> list[str]:
    """Give each stored table its name in the databases ``processed`` and ``presentation``; returns the names.

    The names follow later loads: a table reads its folder as it is, and a load tells the catalog that files have changed.
    """
    names = []
    for store, tables in ((wh.processed, DATASETS), (wh.presentation, PRESENTATION_TABLES)):
        wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {store.database}")
        for name in tables:
            if store.exists(name):
                _publish(store, name)
                names.append(f"{store.database}.{name}")
    return names


def published_sizes(wh: Warehouse, names: list[str]) -> DataFrame:
    """Rows of each named table and the newest delivery among them, read through the names."""
    found = []
    for name in names:
        table, (database, short) = wh.spark.table(name), name.split(".")
        newest = F.max("file_date") if "file_date" in table.columns else F.lit(None).cast("string")
        found.append(table.agg(F.count(F.lit(1)).alias("row_count"), newest.alias("last_file_date")).select(F.lit(database).alias("database_name"), F.lit(short).alias("table_name"), "row_count", "last_file_date"))
    return reduce(DataFrame.unionByName, found)
