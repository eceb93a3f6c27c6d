"""How the words of each source differ from other sources, and from all, of its language.

Every document becomes an exact sparse vector of term counts. Tasks add the vectors up for
each source and language, and how many documents hold a term, so that only sums are shuffled.
Each language keeps the terms of enough documents, whatever their number. The sums give
shares of terms, in whole billionths with one count added to every term.

Two sources differ by f = floor((p-q)**2 / q), summed over the vocabulary. Terms that
neither has all give one value, and terms that only one has depend on how often it has them.
So only terms that both have are paired.

Defined cases: NULL text, language and source count as ''; a source without terms still
gets its pairs, and a language without terms gives zeros; an empty table gives no rows.
Very long texts are read whole. Only ``text``, ``lang`` and ``source`` are read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from string import ascii_letters

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.components import stored

#: A-Z become small letters; all of ASCII but letters stands between terms.
LETTERS = bytes(ord(chr(c).lower()) if chr(c) in ascii_letters else 32 for c in range(128)) + bytes(range(128, 256))
#: Sums that a task holds before it passes them on.
HELD_SUMS = 500_000
#: Terms of a source that its report lists.
LISTED_TERMS = 200
SHARE = 1_000_000_000
GROUP = ["lang", "source"]


def term_vector(text: str) -> Counter[bytes]:
    """How often a text has each of its terms."""
    return Counter(text.encode("utf-8", "surrogatepass").translate(LETTERS).split())


def _summed_vectors(batches):
    sums, documents = defaultdict(Counter), defaultdict(Counter)

    def summed():
        for (lang, source), terms in sums.items():
            having = documents[lang, source]
            names = [term.decode("utf-8", "replace") for term in terms]
            found = pd.DataFrame({"lang": lang, "source": source, "term": names, "n": list(terms.values()), "documents": [having[t] for t in terms]})
            yield found.astype({"lang": "object", "source": "object", "term": "object", "n": "int64", "documents": "int64"})

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            vector, terms = term_vector(text), sums[lang, source]
            held -= len(terms)
            terms.update(vector)
            documents[lang, source].update(vector.keys())
            held += len(terms)
            if held > HELD_SUMS:
                yield from summed()
                sums.clear()
                documents.clear()
                held = 0
    yield from summed()


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """How often each source has each kept term, and its language has (``lang_n``); ``first`` marks one row per term of a language."""
    sums = docs.mapInPandas(_summed_vectors, "lang string, source string, term string, n long, documents long")
    of_term = Window.partitionBy("lang", "term")  # at most one row per source
    # Dealt by what the window needs, the sums are shuffled only once.
    counts = sums.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counts = counts.withColumns({
        "documents": F.sum("documents").over(of_term), "lang_n": F.sum("n").over(of_term), "first": F.min("source").over(of_term) == F.col("source")})
    return counts.where(F.col("documents") >= min_documents).drop("documents")


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(1e9 * (n + 1) / (total + terms)), exactly."""
    exact = F.call_function("div", (n + 1).cast("decimal(20,0)") * SHARE, (total + terms).cast("decimal(20,0)"))
    # Long integers hold the product for all but the most frequent terms of huge corpora, and divide much faster.
    return F.when(n < 9 * SHARE, F.call_function("div", (n + 1) * SHARE, total + terms)).otherwise(exact) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def divergences(docs: DataFrame, min_documents: int = 3, listed: int = LISTED_TERMS) -> DataFrame:
    """For each source of each language: how far all others differ from it, and which terms it has more often than the language.

    ``part`` is ``pair``, with a source as the item, or ``term``, with a term; ``rank`` counts from the largest value.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    counts = stored(term_counts(docs, min_documents), "source-terms")
    lang_terms = counts.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    sizes = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(sizes, GROUP, "left").join(lang_terms, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    # What a term has that the source lacks; a language without terms needs none.
    groups = stored(groups.withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)), "source-sizes")
    shares = counts.join(groups, GROUP).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda found, part: found.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    return ranked(_pairs(groups, shares), "pair").union(ranked(_typical_terms(shares), "term").where(F.col("rank") <= listed))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = groups.join(other, "lang").where(F.col("source") != F.col("item"))
    neither = difference(F.col("none"), F.col("item_none"))
    start = pairs.select(*GROUP, "item", (F.col("terms") * neither).alias("value"))
    # Terms that a source has equally often differ equally from one that lacks them.
    alike = shares.groupBy(*GROUP, "p").agg(F.count("*").alias("alike"))
    has = pairs.join(alike, GROUP).select(*GROUP, "item", (F.col("alike") * (difference(F.col("p"), F.col("item_none")) - neither)).alias("value"))
    item_has = pairs.join(alike.withColumnRenamed("source", "item"), ["lang", "item"])
    item_has = item_has.select(*GROUP, "item", (F.col("alike") * (difference(F.col("none"), F.col("p")) - neither)).alias("value"))
    one, two = shares.select(*GROUP, "term", "none", "p"), shares.select("lang", F.col("source").alias("item"), "term", F.col("none").alias("item_none"), F.col("p").alias("q"))
    both = one.join(two, ["lang", "term"]).where(F.col("source") != F.col("item"))
    value = difference(F.col("p"), F.col("q")) - difference(F.col("p"), F.col("item_none")) - difference(F.col("none"), F.col("q")) + neither
    both = both.select(*GROUP, "item", value.alias("value")).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    return start.union(has).union(item_has).union(both).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def _typical_terms(shares: DataFrame) -> DataFrame:
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    more = shares.select(*GROUP, F.col("term").alias("item"), "p", q.alias("q")).where(F.col("p") > F.col("q"))
    return more.select(*GROUP, "item", difference(F.col("p"), F.col("q")).alias("value"))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How the words of every source of ``documents`` differ from the others of its language."""
    return divergences(spark.read.parquet(f"{root}/documents.parquet"))
