"""Data-quality audits of the raw, processed and presentation layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def duplicate_result_keys(results: DataFrame) -> DataFrame:
    """(race, driver) pairs holding more than one processed result."""
    return (
        results.groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .orderBy(F.asc("race_id"), F.desc("driver_id"))
    )


def rows_per_race(race_results: DataFrame) -> DataFrame:
    """race_results rows per race, newest race id first."""
    return (
        race_results.groupBy("result_race_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("result_race_id"))
    )


def delivery_row_counts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct whole rows and repeats per dataset and delivery.

    Distinct rows are counted by grouping on every column (NULLs compare
    equal), then summing per delivery: two hash aggregations with map-side
    combining, no collection of rows.
    """
    out = None
    for name, df in raw_tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        counts = per_row.groupBy("file_date").agg(
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        counts = counts.select(
            F.lit(name).alias("dataset"), "file_date", "row_count", "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Processed results the presentation joins would drop, and why.

    ``missing`` lists the lacking parts among race, circuit, driver and team,
    in that order; a result whose race is missing also lacks its circuit.
    """
    r = results.select("result_id", "race_id", "driver_id", "constructor_id")
    ra = races.select("race_id", "circuit_id", F.lit(True).alias("_race"))
    ci = circuits.select("circuit_id", F.lit(True).alias("_circuit"))
    dr = drivers.select("driver_id", F.lit(True).alias("_driver"))
    te = constructors.select("constructor_id", F.lit(True).alias("_team"))
    j = (
        r.join(ra, "race_id", "left")
        .join(ci, "circuit_id", "left")
        .join(dr, "driver_id", "left")
        .join(te, "constructor_id", "left")
    )
    missing = F.concat_ws(
        ",",
        F.when(F.col("_race").isNull(), F.lit("race")),
        F.when(F.col("_circuit").isNull(), F.lit("circuit")),
        F.when(F.col("_driver").isNull(), F.lit("driver")),
        F.when(F.col("_team").isNull(), F.lit("team")),
    )
    return j.select("result_id", "race_id", "driver_id", "constructor_id", missing.alias("missing")).where(
        F.col("missing") != ""
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max per numeric or text column.

    ``describe()`` is one global aggregation with partial aggregates; it
    skips timestamps and prints every value as text. Text that looks like
    numbers has no mean or stddev.
    """
    of_numbers = F.col("summary").isin("mean", "stddev")
    text = [name for name, kind in df.dtypes if kind == "string"]
    return df.describe().withColumns({c: F.when(~of_numbers, F.col(f"`{c}`")) for c in text})


def control_totals(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: rows, values present, the sum of numbers and the code points of texts.

    Two copies of a table agree in all of them, so a load can be checked against its source column by column.
    """
    measures = []
    for c in columns:
        kind = df.schema[c].dataType
        total = F.sum(F.col(c).cast("double")) if isinstance(kind, NumericType) else F.lit(None).cast("double")
        characters = F.sum(F.char_length(c)) if isinstance(kind, StringType) else F.lit(None).cast("bigint")
        measures.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                                 F.count(c).alias("non_null"), total.alias("total"), characters.alias("characters")))
    return df.agg(F.array(*measures).alias("measures")).select(F.inline("measures"))
