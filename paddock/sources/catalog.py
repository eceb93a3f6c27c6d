"""Raw tables in the session catalog, registered over one delivery's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from paddock.sources.files import DELIVERY_LAYOUT
from paddock.sources.schemas import DATASETS, raw_schema


def raw_table_schema(dataset: str) -> StructType:
    """Declared raw-table columns; the races table reads ``date`` as DATE."""
    schema = raw_schema(dataset, with_file_date=False)
    if dataset == "races":
        return StructType([StructField(f.name, DateType()) if f.name == "date" else f for f in schema.fields])
    return schema


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_raw_tables(spark: SparkSession, delivery_dir: str, database: str = "raw") -> DataFrame:
    """Drop and re-register the eight raw tables over a delivery folder; rows per table.

    Idempotent: a second run replaces the registrations. Tables are external,
    so dropping them never touches the delivery files.
    """
    if not database.isidentifier():
        raise ValueError(f"database must be an identifier, got {database!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = None
    for dataset in DATASETS:
        rel, fmt, options = DELIVERY_LAYOUT[dataset]
        table = f"{database}.{dataset}"
        opts = ", ".join(f"{k} '{v}'" for k, v in {**options, "path": f"{delivery_dir.rstrip('/')}/{rel}"}.items())
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({_ddl(raw_table_schema(dataset))}) USING {fmt} OPTIONS ({opts})")
        n = spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(dataset).alias("table_name"), "row_count"
        )
        counts = n if counts is None else counts.unionByName(n)
    return counts
