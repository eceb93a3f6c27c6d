"""Toxicity by comparing two Kneser-Ney models, one of toxic and one of ordinary text.

Both models spell words character by character from up to five characters of
context, so that an inflected or unseen form of an insult still looks like one.
Each interpolates its own counts with continuation counts shared by both: where a
class has seen little, the two agree and their ratio says nothing.

A text is judged by its log-likelihood ratio normalised by length, over the whole
text and over its single most toxic word; a logistic curve fitted on labelled
documents that the counts left out turns both into a score from 0 to 1.

Defined cases: a NULL or empty text, or one without letters, has both ratios 0;
labels that are NULL or name no document are ignored; a repeated label counts once,
as toxic if any says so; without labelled documents of both kinds every score is 0.
Extra columns of the input are never read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paddock.llm.words import held_out

LETTERS = re.compile(r"[^\W\d_]+")
#: Characters of a gram (context and next character), and the absolute discount.
ORDER, DISCOUNT = 6, 0.75
#: Bound on the labelled documents of each kind that the models learn from.
SAMPLE_DOCUMENTS = 20_000
#: Grams seen less often count for neither class, only in the shared continuation counts.
MIN_COUNT = 2
#: Words whose ratio a task remembers at most.
REMEMBERED_WORDS = 400_000
RATIOS = StructType([StructField("mean", DoubleType()), StructField("peak", DoubleType())])


def grams(word: str) -> list[str]:
    """Each character of a word, and its end, with the context before it."""
    marked = f"^{word}$"
    return [marked[max(0, end - ORDER) : end] for end in range(2, len(marked) + 1)]


class ClassModels:
    """Log-likelihood ratios, toxic against ordinary, of single words.

    ``counts`` maps a gram to how often ordinary and toxic text have it.
    """

    def __init__(self, counts: dict[str, tuple[int, int]]):
        self.counts = counts

    def __getstate__(self) -> dict:
        return {"counts": self.counts}

    def _prepare(self) -> None:
        """Derive context totals and shared continuation counts; done where the model is used, as they need not travel."""
        self.own = {gram: found for gram, found in self.counts.items() if sum(found) >= MIN_COUNT}
        self.totals = [defaultdict(int), defaultdict(int)]
        self.kinds = [defaultdict(int), defaultdict(int)]
        for gram, found in self.own.items():
            for c in (0, 1):
                if found[c]:
                    self.totals[c][gram[:-1]] += found[c]
                    self.kinds[c][gram[:-1]] += 1
        self.shared: Counter[str] = Counter()
        seen = level = set(self.counts)
        while level:
            self.shared.update(gram[1:] for gram in level if len(gram) > 1)
            level = {gram[1:] for gram in level if len(gram) > 1} - seen
            seen = seen | level
        self.shared_totals, self.shared_kinds = Counter(), Counter()
        for gram, n in self.shared.items():
            self.shared_totals[gram[:-1]] += n
            self.shared_kinds[gram[:-1]] += 1
        self.backoff: dict[str, float] = {"": 1 / 200}
        self.ratios: dict[str, float] = {}
        self.words: dict[str, float] = {}

    def _shared(self, gram: str) -> float:
        p = self.backoff.get(gram)
        if p is None:
            lower, total = self._shared(gram[1:]), self.shared_totals.get(gram[:-1], 0)
            p = lower
            if total:
                p = (max(self.shared.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * self.shared_kinds[gram[:-1]] * lower) / total
            self.backoff[gram] = p
        return p

    def _log_probability(self, c: int, gram: str) -> float:
        lower, total = self._shared(gram[1:]), self.totals[c].get(gram[:-1], 0)
        if not total:
            return math.log(lower)
        own = max(self.own.get(gram, (0, 0))[c] - DISCOUNT, 0)
        return math.log((own + DISCOUNT * self.kinds[c][gram[:-1]] * lower) / total)

    def word_ratio(self, word: str) -> float:
        total = 0.0
        for gram in grams(word):
            ratio = self.ratios.get(gram)
            if ratio is None:
                ratio = self.ratios[gram] = self._log_probability(1, gram) - self._log_probability(0, gram)
            total += ratio
        return total

    def text_ratios(self, texts: pd.Series) -> pd.DataFrame:
        """Per text, the mean ratio of its words and the largest."""
        if not hasattr(self, "words"):
            self._prepare()
        known, rows = self.words, []
        for text in texts:
            words = LETTERS.findall(text.lower()) if text else []
            for word in set(words).difference(known):
                known[word] = self.word_ratio(word)
            found = list(map(known.__getitem__, words))
            rows.append((sum(found) / len(found), max(found)) if found else (0.0, 0.0))
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            if len(self.ratios) + len(self.backoff) > 4 * REMEMBERED_WORDS:
                self.ratios.clear()
                self.backoff = {"": 1 / 200}
        return pd.DataFrame(rows, columns=RATIOS.names)


class ToxicityModel:
    def __init__(self, spark: SparkSession, counts: dict[str, tuple[int, int]]):
        self.models = spark.sparkContext.broadcast(ClassModels(counts))  # bounded by SAMPLE_DOCUMENTS
        self.curve = (-1e9, 0.0, 0.0)

    def ratios(self, text: Column) -> Column:
        models = self.models

        @F.pandas_udf(RATIOS)
        def measured(texts: pd.Series) -> pd.DataFrame:
            return models.value.text_ratios(texts)

        return measured(text)

    def score(self, text: Column) -> Column:
        """Toxicity from 0 to 1."""
        models, curve = self.models, self.curve

        @F.pandas_udf(DoubleType())
        def scored(texts: pd.Series) -> pd.Series:
            found = models.value.text_ratios(texts)
            return pd.Series(_logistic(curve, found["mean"].to_numpy(), found["peak"].to_numpy()))

        return scored(text)


def _logistic(curve: tuple[float, float, float], mean: np.ndarray, peak: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] + curve[1] * mean + curve[2] * peak, -30, 30)))


def _fit_curve(mean: np.ndarray, peak: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; the ridge keeps separable labels finite."""
    x = np.column_stack([np.ones(len(mean)), mean, peak])
    w = np.zeros(3)
    penalty = ridge * np.diag([0.01, 1, 1])
    for _ in range(50):
        p = _logistic(tuple(w), mean, peak)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ w)
        w += step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def _count_grams(batches):
    """Grams of ordinary and toxic words, summed over a task's documents before anything is shuffled."""
    words = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words[toxic].update(LETTERS.findall(text.lower()) if text else ())
    counts = (Counter(), Counter())
    for c in (0, 1):
        for word, n in words[c].items():
            for gram in grams(word):
                counts[c][gram] += n
    found = list(counts[0] | counts[1])
    for at in range(0, len(found), 100_000):
        part = found[at : at + 100_000]
        yield pd.DataFrame({"gram": part, "ordinary": [counts[0][g] for g in part], "toxic": [counts[1][g] for g in part]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel | None:
    """Learn from at most ``sample_documents`` labelled documents of each kind: four fifths give counts, the rest the curve."""
    spark = docs.sparkSession
    marks = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    drawn = [marks.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents) for c in (0, 1)]
    sample = drawn[0].union(drawn[1]).withColumn("for_curve", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) == 0)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counts = (
        texts.where("NOT for_curve").select("text", "toxic").mapInPandas(_count_grams, "gram string, ordinary long, toxic long")
        .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas()
    )
    model = ToxicityModel(spark, dict(zip(counts["gram"], zip(counts["ordinary"].tolist(), counts["toxic"].tolist()))))
    known = texts.where("for_curve").select("toxic", model.ratios(F.col("text")).alias("r")).select("toxic", "r.*").toPandas()
    if not counts["toxic"].any() or known["toxic"].nunique() < 2:
        return None
    model.curve = _fit_curve(known["mean"].to_numpy(), known["peak"].to_numpy(), known["toxic"].to_numpy(float))
    return model


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its toxicity, learnt from labels of documents that are not held out."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 0)))
    score = model.score(F.col("text")) if model else F.lit(0.0)
    return docs.select("doc_id", held_out(F.col("doc_id"), 0).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents scored below one half, with all their columns."""
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < 0.5) if model else docs
