"""Divergences between sources, against counting every term for every pair."""

import random
import re
from collections import Counter, defaultdict

import pytest

from paddock.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergences(rows, min_documents, listed):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = []
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        everything = sum(sources.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own, whole = shares(sources[source]), shares(everything)
        pairs = []
        for other in sources.keys() - {source}:
            q = shares(sources[other])
            pairs.append((-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
        terms = [(-((own[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if sources[source][t] and own[t] > whole[t]]
        for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
            found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


@pytest.mark.parametrize("held", [500_000, 3])
def test_divergences_equal_plain_counts(spark, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD_SUMS", held)
    # Invented documents: one source holds most, one has no terms, one language has none that is kept.
    chance = random.Random(5)
    words = ["the", "The", "É", "é", "naïve", "a1b", "ß", "𝒳y", "don't", "x_y", "Zebra"] + [f"w{chr(97 + i)}" for i in range(12)]
    rows = [(" ".join(chance.choice(words) for _ in range(chance.randrange(30))), chance.choice(["en", "fr", None]), chance.choice(["big", "big", "big", "two", "thr ee", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "en", "silent"), ("1 2 3", "fr", "digits"), ("rare word", "x y", "one"), ("other text", "x y", "two"), ("alone", "", "alone")]
    docs = spark.createDataFrame([(i, *r, i, "x") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, p long, term string")
    found = source_divergence.divergences(docs, listed=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_divergences(rows, 3, 5)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.divergences(docs).collect() == []


def test_shares_are_exact_beyond_long_products(spark):
    from pyspark.sql import functions as F

    rows = [(n, n + 12_345, 678) for n in (0, 7, 8_999_999_999, 9_000_000_000, 10**15 + 7)]
    found = spark.createDataFrame(rows, "n long, total long, terms long").select("n", source_divergence.share(F.col("n"), F.col("total"), F.col("terms")))
    assert dict(map(tuple, found.collect())) == {n: 1 + 1_000_000_000 * (n + 1) // (total + terms) for n, total, terms in rows}
