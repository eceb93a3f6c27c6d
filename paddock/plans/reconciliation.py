"""What became of every raw fact row: stored, repeated, displaced, set aside or rejected.

Each row of a delivery has exactly one outcome. Rows that aren't stored are kept in a
table with their delivery and the reason, so a missing result can be traced to the
rule that left it out. The totals come from that small table and one count of the raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.tables import TableStore
from paddock.plans.datasets import DATASETS, Dataset
from paddock.sources.raw import RawFeed

FACTS = ("results", "pit_stops", "lap_times", "qualifying")
REASONS = ("repeated", "set_aside", "displaced", "rejected")


def row_outcomes(spec: Dataset, raw: DataFrame) -> DataFrame:
    """Each different raw row once, with its ``copies`` and the ``outcome`` of the first of them; the others are repeats.

    One shuffle, by race or by merge key, serves the grouping and all windows.
    """
    results = spec.batch_rule == "lowest_result"
    column = {name: expression() for name, expression in spec.columns}
    keys = [column[k] for k in spec.keys]
    dealt = raw.repartition(*([column["race_id"]] if results else keys))
    rows = dealt.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return _outcomes_of_results(column, rows) if results else _outcomes_by_key(spec, column, rows)


def _outcomes_by_key(spec: Dataset, column: dict[str, Column], rows: DataFrame) -> DataFrame:
    """Rows without a required key are set aside; two different rows for one key reject their whole delivery."""
    missing = reduce(Column.__or__, [column[c].isNull() for c in spec.required], F.lit(False))
    rivals = F.count(F.lit(1)).over(Window.partitionBy("file_date", *[column[k] for k in spec.keys]))
    marked = rows.withColumns({"_missing": missing, "_rivals": rivals})
    # At most one row a delivery, which is one a week.
    bad = marked.where(~F.col("_missing") & (F.col("_rivals") > 1)).select("file_date", F.lit(True).alias("_bad")).distinct()
    outcome = F.when(F.col("_missing"), "set_aside").when(F.col("_bad"), "rejected").otherwise("stored")
    return marked.join(F.broadcast(bad), "file_date", "left").select(*rows.columns, outcome.alias("outcome"))


def _outcomes_of_results(column: dict[str, Column], rows: DataFrame) -> DataFrame:
    """Of a driver's results in a race the lowest id stays, then one per result id; the same rows that a load keeps."""
    rest = [c for name, c in column.items() if name not in ("result_id", "race_id", "driver_id")]
    of_driver = Window.partitionBy("file_date", column["race_id"], column["driver_id"])
    lowest = F.row_number().over(of_driver.orderBy(column["result_id"], *[c.asc_nulls_first() for c in rest]))
    of_id = Window.partitionBy("file_date", column["result_id"], column["race_id"], "_lowest")
    latest = F.row_number().over(of_id.orderBy(column["driver_id"].desc(), *[c.desc_nulls_last() for c in rest]))
    marked = rows.withColumn("_lowest", lowest == 1).withColumn("_latest", latest == 1)
    outcome = F.when(F.col("_lowest") & F.col("_latest"), "stored").otherwise("displaced")
    return marked.select(*rows.columns, outcome.alias("outcome"))


def rows_left_out(outcomes: DataFrame) -> DataFrame:
    """Raw rows that aren't stored, with the ``reason`` and how many ``rows`` it holds for."""
    entry = lambda reason, rows, applies: F.when(applies, F.struct(reason.alias("reason"), rows.alias("rows")))
    entries = F.array_compact(F.array(
        entry(F.lit("repeated"), F.col("copies") - 1, F.col("copies") > 1),
        entry(F.col("outcome"), F.lit(1).cast("bigint"), F.col("outcome") != "stored"),
    ))
    kept = [c for c in outcomes.columns if c not in ("copies", "outcome")]
    return outcomes.select(*kept, F.explode(entries).alias("_entry")).select(*kept, "_entry.reason", "_entry.rows")


def reconcile(store: TableStore, feed: RawFeed) -> DataFrame:
    """Per fact table and delivery, the raw rows and what became of them.

    Keeps the rows that aren't stored in tables ``<dataset>_left_out`` of ``store``.
    """
    totals = []
    for name in FACTS:
        raw = feed.table(name)
        store.replace(rows_left_out(row_outcomes(DATASETS[name], raw)), f"{name}_left_out")
        reasons = [F.sum(F.when(F.col("reason") == r, F.col("rows"))).alias(r) for r in REASONS]
        left_out = store.read(f"{name}_left_out").groupBy("file_date").agg(*reasons)
        read = raw.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows_read"))
        totals.append(read.join(left_out, "file_date", "left").na.fill(0, list(REASONS)).select(F.lit(name).alias("dataset"), "*"))
    stored = F.col("rows_read") - sum((F.col(r) for r in REASONS), F.lit(0))
    return reduce(DataFrame.unionByName, totals).withColumn("stored", stored.cast("bigint"))
