"""Quality rules judged by an isolation forest over rule statistics.

Each text is reduced to a few counts (words, symbols, repeated lines, repeated
word windows). Random splits isolate unusual combinations of their rates after
few steps; the mean path length over many trees becomes an anomaly score, and
labelled documents fix the score from which a document is rejected.

Defined cases: a NULL or empty text has no words and fails the base rules;
labels that are NULL, or name no document, are ignored; a repeated label counts
once, as the lower quality; without labelled documents of both kinds only the
base rules reject. Extra columns of the input are never read.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from paddock.llm.words import WORD
from paddock.session import work_dir

SYMBOL = re.compile(r"[#*$%&|<>]")
STATISTICS = StructType([StructField(name, LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")])

#: Trees of the forest, and labelled rows drawn for each.
TREES, TREE_ROWS = 100, 1024
#: Bound on the labelled rows that trees are drawn from, and the share of bad documents among them: few enough
#: that bad documents stay unusual and don't hide one another, however many the labels mark.
SAMPLE_ROWS, BAD_SHARE = 20_000, 0.01


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts of ``STATISTICS`` for one whole text."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    lines = text.split("\n")
    repeated_lines = 0
    if len(lines) > 1:
        with_words = [line for line in lines if WORD.search(line)]
        repeated_lines = len(with_words) - len(set(with_words))
    return n, sum(map(len, words)), len(SYMBOL.findall(text)), repeated_lines, _repeated_words(words), len(lines)


def _repeated_words(words: list[str]) -> int:
    """Words covered by a three-word window that occurs at least twice."""
    n = len(words)
    if n < 4:
        return 0
    code = defaultdict(count().__next__)
    ids = np.fromiter(map(code.__getitem__, words), np.int64, n)
    windows = (ids[:-2] * len(code) + ids[1:-1]) * len(code) + ids[2:]  # below 2**63 up to 2 million distinct words
    if len(code) > 2_000_000:
        windows = np.unique(np.stack([ids[:-2], ids[1:-1], ids[2:]]), axis=1, return_inverse=True)[1].ravel()
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k : n - 2 + k] |= found
    return int(covered.sum())


@F.pandas_udf(STATISTICS)
def rule_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS.names)


def base_failed(stats: Column) -> Column:
    """Too short to judge, or mostly made of repeated word windows."""
    return (stats.n_words < 50) | (100 * stats.n_repeat_words > 50 * stats.n_words)


def _rates(s: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: logarithms of rates, in which length cancels out and rare features spread."""
    n = np.maximum(s["n_words"].to_numpy(float), 1)
    rates = np.column_stack([s["word_chars"] / n, s["n_symbols"] / n, s["n_dup_lines"] / np.maximum(s["n_lines"], 1), s["n_repeat_words"] / n])
    return np.log(rates + 0.02)


def _mean_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


@dataclass(frozen=True)
class RuleForest:
    """Trees as parallel arrays; a node with feature -1 is a leaf, whose ``value`` is its path length."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    roots: np.ndarray
    rows: int
    threshold: float = np.inf

    @classmethod
    def grow(cls, rates: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0) -> RuleForest:
        rng = np.random.default_rng(seed)
        feature, value, child, roots = [], [], [], []
        size = min(tree_rows, len(rates))
        deepest = int(np.ceil(np.log2(max(size, 2))))

        def node(rows: np.ndarray, depth: int) -> int:
            at = len(feature)
            feature.append(-1)
            value.append(depth + float(_mean_depth(len(rows))))
            child.append(0)
            low, high = rows.min(axis=0), rows.max(axis=0)
            open_ = np.flatnonzero(high > low)
            if depth < deepest and len(open_):
                k = int(rng.choice(open_))
                cut = rng.uniform(low[k], high[k])
                left = rows[:, k] <= cut
                feature[at], value[at] = k, cut
                node(rows[left], depth + 1)
                child[at] = node(rows[~left], depth + 1)
            return at

        for _ in range(trees):
            roots.append(node(rates[rng.choice(len(rates), size, replace=False)], 0))
        return cls(np.array(feature), np.array(value), np.array(child), np.array(roots), size)

    def score(self, rates: np.ndarray) -> np.ndarray:
        """Anomaly between 0 and 1: higher for rows that random splits isolate sooner."""
        total = np.zeros(len(rates))
        for root in self.roots:
            at = np.full(len(rates), root)
            while len(inner := np.flatnonzero(self.feature[at] >= 0)):
                n = at[inner]
                left = rates[inner, self.feature[n]] <= self.value[n]
                at[inner] = np.where(left, n + 1, self.child[n])
            total += self.value[at]
        return 2.0 ** -(total / len(self.roots) / max(float(_mean_depth(self.rows)), 1e-9))

    def anomaly(self, stats: Column) -> Column:
        """The score of a struct of rule statistics."""
        forest = self

        @F.pandas_udf(DoubleType())
        def scored(s: pd.DataFrame) -> pd.Series:
            return pd.Series(forest.score(_rates(s)))

        return scored(stats)

    def kept(self, stats: Column) -> Column:
        return ~base_failed(stats) & (self.anomaly(stats) < F.lit(float(self.threshold)))


def fit_rule_forest(stats: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleForest | None:
    """Grow a forest and calibrate its threshold.

    ``stats`` has ``doc_id`` and the struct ``stats``; ``labels`` has ``doc_id`` and ``quality``. Trees see
    at most ``sample_rows`` labelled documents; the threshold uses all that pass the base rules: it is the
    score that best separates the two labels (share of bad ones rejected less share of good ones rejected,
    the latter counted ten times, since a lost good document costs more than a kept bad one).
    """
    marks = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = stats.join(marks, "doc_id").where(~base_failed(F.col("stats")))
    drawn = lambda kind, rows: known.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("stats.*").toPandas()
    good_rows = drawn("quality != 0", sample_rows)
    sample = pd.concat([good_rows, drawn("quality = 0", max(1, int(len(good_rows) * BAD_SHARE)))])
    if len(sample) < 2:
        return None
    forest = RuleForest.grow(_rates(sample))
    bins = known.groupBy(F.floor(forest.anomaly(F.col("stats")) * 1000).alias("bin")).agg(
        F.count(F.when(F.col("quality") == 0, 1)).alias("bad"), F.count(F.when(F.col("quality") != 0, 1)).alias("good")
    ).toPandas().sort_values("bin", ascending=False)  # at most 1001 rows
    bad, good = bins["bad"].cumsum().to_numpy(), bins["good"].cumsum().to_numpy()
    if not bad[-1] or not good[-1]:
        return None
    gain = bad / bad[-1] - 10 * good / good[-1]
    best = int(gain.argmax())
    threshold = bins["bin"].iloc[best] / 1000 if gain[best] > 0 else np.inf
    return RuleForest(forest.feature, forest.value, forest.child, forest.roots, forest.rows, float(threshold))


def stored_statistics(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Rule statistics of every document, written once so that fitting and judging read no text again."""
    path = work_dir(spark, "rule-statistics")
    docs.select("doc_id", rule_statistics("text").alias("stats")).write.parquet(path)
    return spark.read.parquet(path)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its rule statistics, whether a base rule rejects it, and whether it is kept."""
    stats = stored_statistics(spark, spark.read.parquet(f"{root}/documents.parquet"))
    forest = fit_rule_forest(stats, spark.read.parquet(f"{root}/labels.parquet"))
    failed = base_failed(F.col("stats"))
    return stats.select(
        "doc_id", *(f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (forest.kept(F.col("stats")) if forest else ~failed).alias("kept"),
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass, with all their columns."""
    forest = fit_rule_forest(stored_statistics(spark, docs), spark.read.parquet(f"{root}/labels.parquet"))
    stats = rule_statistics("text")
    return docs.where(forest.kept(stats) if forest else ~base_failed(stats))
