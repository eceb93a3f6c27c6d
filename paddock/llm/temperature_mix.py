"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and normalised:
one keeps the natural mix, zero weighs all sources alike. The exponent is found by
bisection, as the lowest at which no source is repeated more than allowed, or at which
the weights reach a wanted entropy. By default the budget is the smallest at which
every document appears at least once, so that mixing loses nothing.

Weights become rows by block permutations. A source is cut into blocks by hash; each
full pass takes them all, and the last, partial pass takes blocks in a random order
until the budget is met, cutting the last block by document. No source, however large,
is ordered as a whole.

Defined cases: NULL is a source like any other; a NULL or empty text counts one token;
equal rows are taken or left together; an empty table gives an empty mix. All columns
of the input are returned; only doc_id, text and source are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.components import stored

#: How often a small source may be repeated, and the blocks that a source is cut into.
REPEATS, BLOCKS = 2.0, 1024
#: Each round of the bisection tries this many exponents at once.
SECTIONS, ROUNDS = 32, 4


def text_tokens(text: Column) -> Column:
    """Words, by the blanks between them."""
    return F.coalesce(F.length(text) - F.length(F.translate(text, " \t\n\x0b\f\r", "")), F.lit(0)) + 1


def _weights(totals: DataFrame, exponent: Column) -> DataFrame:
    """Weights and repetitions of all sources for each value of ``exponent``, which names a column or constant."""
    tried = totals.withColumn("exponent", exponent).withColumn("raised", F.pow(F.col("tokens") / F.col("all"), F.col("exponent")))
    sums = tried.groupBy("exponent").agg(F.sum("raised").alias("sum"), F.max(F.col("tokens") / F.col("raised")).alias("budget"))
    # The budget that shows the source with the most tokens for its weight exactly once.
    return tried.join(sums, "exponent").select("exponent", "source", "tokens", (F.col("raised") / F.col("sum")).alias("weight"), (F.col("budget") * F.col("raised") / F.col("tokens")).alias("passes"))


def find_exponent(totals: DataFrame, repeats: float = REPEATS, entropy: float | None = None) -> float:
    """The lowest exponent from 0 to 1 that keeps the repetition limit; with ``entropy`` (in nats), the highest that reaches it."""
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tries = F.explode(F.array(*(F.lit(low + (high - low) * k / SECTIONS) for k in range(SECTIONS + 1))))
        measured = _weights(totals, tries).groupBy("exponent").agg(F.max("passes").alias("passes"), F.sum(-F.col("weight") * F.log("weight")).alias("entropy")).orderBy("exponent").collect()
        # Both fall as the exponent grows.
        above = [r["exponent"] for r in measured if (r["passes"] > repeats if entropy is None else r["entropy"] >= entropy)]
        low = max(above, default=low)
        high = min((r["exponent"] for r in measured if r["exponent"] > low), default=high) if above else low
    return high if entropy is None else low


def mix_sources(docs: DataFrame, repeats: float = REPEATS, entropy: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """The documents of the mix, repeated ones once per pass."""
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    marked = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("document"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("of"), order.alias("order"), text_tokens(F.col("text")).alias("size"))
    marked = marked.withColumn("block", F.pmod(F.col("order"), F.lit(BLOCKS)))
    blocks = stored(marked.groupBy("of", "block").agg(F.sum("size").alias("tokens")), "mix-blocks")
    totals = blocks.groupBy(F.col("of").alias("source")).agg(F.sum("tokens").alias("tokens"))
    totals = stored(totals.join(totals.agg(F.sum("tokens").alias("all"))), "mix-sources")
    weights = _weights(totals, F.lit(find_exponent(totals, repeats, entropy)))
    passes = F.col("passes") if budget is None else F.lit(float(budget)) * F.col("weight") / F.col("tokens")
    plan = weights.select(F.col("source").alias("of"), F.floor(passes + 1e-9).alias("full"), (F.greatest(passes - F.floor(passes + 1e-9), F.lit(0.0)) * F.col("tokens")).alias("rest"))

    shuffled = Window.partitionBy("of").orderBy(F.xxhash64("block", F.lit(seed)), "block").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.coalesce(F.sum("tokens").over(shuffled), F.lit(0))
    planned = stored(blocks.join(plan, "of").select("of", "block", "full", "tokens", left.alias("left")), "mix-plan")

    # Of the block in which the budget ends, the documents up to some place in hash order.
    cut = planned.where("left > 0 AND left < tokens").select("of", "block", "left")
    inside = marked.select("of", "block", "order", "size").join(cut, ["of", "block"])
    running = F.sum("size").over(Window.partitionBy("of", "block").orderBy("order"))
    upto = inside.select("*", running.alias("running")).where("running <= left").groupBy("of", "block").agg(F.max("order").alias("upto"))
    final = planned.join(upto, ["of", "block"], "left").select(
        "of", "block", "full", F.when(F.col("left") >= F.col("tokens"), F.lit((1 << 63) - 1)).otherwise(F.col("upto")).alias("upto")
    )
    copies = F.col("full") + F.coalesce((F.col("order") <= F.col("upto")).cast("int"), F.lit(0))
    taken = marked.join(final, ["of", "block"]).select("document", copies.cast("int").alias("copies"))
    return taken.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("pass"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: doc_id and source, and which pass over the source the row belongs to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("document.doc_id", "document.source", text_tokens(F.col("document.text")).alias("tokens"), "pass")


def mix_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix of these documents, with their columns."""
    return mix_sources(docs).select("document.*")
