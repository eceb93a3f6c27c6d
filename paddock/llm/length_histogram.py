"""Token totals for every context limit, from an exact histogram of encoded lengths.

Documents are counted by their number of ids. Sums from the longest length down then
answer, for any limit, how many documents exceed it, how many tokens remain if texts
are cut there, and which share of documents fits, without reading a text again.

Defined cases: a NULL or empty text has its end id alone, length 1; an empty table
gives an empty histogram. Other columns are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.components import stored
from paddock.llm.piece_codec import PieceCodec, model_file

#: Lengths that are summed in one task; the sums of whole ranges are joined to them.
RANGE = 4096


def length_totals(lengths: DataFrame) -> DataFrame:
    """From rows of ``n_tokens``: per distinct length, taken as the limit, counts and totals over all rows."""
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")), "length-histogram")
    counts = counts.withColumn("range", F.floor(F.col("n_tokens") / RANGE))
    tokens = F.col("n_tokens") * F.col("documents")
    ranges = counts.groupBy("range").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    longer = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    above = ranges.select("range", *(F.coalesce(F.sum(x).over(longer), F.lit(0)).alias(f"{x}_above") for x in "dt"), *(F.sum(x).over(everything).alias(f"{x}_all") for x in "dt"))
    within = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = counts.select("*", F.coalesce(F.sum("documents").over(within), F.lit(0)).alias("d"), F.coalesce(F.sum(tokens).over(within), F.lit(0)).alias("t")).join(above, "range")
    exceed, tokens_exceed = F.col("d") + F.col("d_above"), F.col("t") + F.col("t_above")
    return summed.select(
        "n_tokens", "documents", exceed.alias("longer_documents"), F.col("t_all").alias("total_tokens"),
        (F.col("t_all") - tokens_exceed + exceed * F.col("n_tokens")).alias("truncated_tokens"), (1 - exceed / F.col("d_all")).alias("fitting_share"),
    )


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of all documents for each context limit at which they change."""
    codec = PieceCodec(spark, model_file())
    return length_totals(spark.read.parquet(f"{root}/documents.parquet").select(codec.count(F.col("text")).cast("long").alias("n_tokens")))
