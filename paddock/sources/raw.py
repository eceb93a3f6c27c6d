"""Reading raw deliveries with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class RawFeed:
    """The raw layer: one Parquet table per dataset under ``root``.

    Each table holds every delivery; ``file_date`` names the delivery. Reads
    always use the declared schema, never inference.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """All deliveries of one dataset."""
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def dates_of(self, name: str) -> list[str]:
        """Delivery dates holding rows of one dataset, ascending (bounded by the calendar)."""
        return sorted(r[0] for r in deliveries(self.table(name)).collect())

    def delivery(self, name: str, file_date: str | Column) -> DataFrame:
        """One delivery of one dataset; the filter reaches the Parquet scan."""
        return self.table(name).where(F.col("file_date") == file_date)

    def upto(self, name: str, file_date: str | None) -> DataFrame:
        """Every delivery up to and including ``file_date`` (all when None)."""
        df = self.table(name)
        return df if file_date is None else df.where(F.col("file_date") <= F.lit(file_date))


@dataclass(frozen=True)
class FeedWithout(RawFeed):
    """The raw feed as if one delivery had never come."""

    withdrawn: str = ""

    def table(self, name: str) -> DataFrame:
        return super().table(name).where(F.col("file_date") != self.withdrawn)


def deliveries(df: DataFrame) -> DataFrame:
    """The distinct delivery dates of a raw or processed table."""
    return df.select("file_date").where(F.col("file_date").isNotNull()).distinct()


def last_delivery(df: DataFrame) -> Column:
    """The newest ``file_date`` of a table, as a lazy scalar subquery."""
    return df.select(F.max("file_date")).scalar()
