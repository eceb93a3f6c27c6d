"""Log-likelihood of whole texts under a hidden Markov language model.

Latent states emit symbols: each of the most frequent words is a symbol of its own,
and all other words share symbols by their ending, within which a word has its
smoothed share. So the model covers every word, while its tables keep a fixed size.
States start from clusters of words with like neighbours. Every Baum-Welch pass sums
its counts over all training texts, until the likelihood settles; the scaled forward
recursion then gives the exact likelihood of each whole text.

Rare words are looked up by a join, since their number grows with the corpus.

Defined cases: a NULL text counts as empty and has only the end token; an unseen
word gets half a count; without training texts all words are unseen. Repeated rows
are scored each on its own; very long texts are scored whole; an empty table gives no
rows; other columns are never read.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import stored
from paddock.llm.words import held_out, lower_bytes

END = "\n"  # no word contains it
STATES = 8
#: Words known to every task, those of them with a symbol of their own, and symbols shared by the rest.
KNOWN_WORDS, OWN_SYMBOLS, SHARED_SYMBOLS = 300_000, 6_000, 1_000
SYMBOLS = OWN_SYMBOLS + SHARED_SYMBOLS
#: Training texts are worked on in stretches of this many tokens, side by side; scores are of whole texts.
STRETCH = 256
#: Most passes over all training texts, and the relative gain in log-likelihood below which they end.
PASSES, SETTLED = 4, 0.001
#: Frequent words, and one place for all others, whose neighbourhood tells words apart before the first pass.
CONTEXTS = 64


def shared_symbol(word: str) -> int:
    return OWN_SYMBOLS + zlib.crc32(word[-2:].encode()) % SHARED_SYMBOLS


def tokens(text: str | None) -> list[bytes]:
    """Words in lower case and the end, as UTF-8: bytes are split at the same six characters that part words."""
    return [*lower_bytes(text or "").split(), END.encode()]


def _count(batches):
    found: Counter[bytes] = Counter()

    def counted() -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode() for w in found], "n": list(found.values())}).astype({"word": "object", "n": "int64"})

    for batch in batches:
        for text in batch["text"]:
            found.update(tokens(text))
        if len(found) > 500_000:
            yield counted()
            found.clear()
    yield counted()


class Vocabulary:
    """The most frequent words with symbol, count, and share of their symbol; totals for all others."""

    def __init__(self, counts: DataFrame):
        self.total, self.distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        # Words of about equal count are known together, or not at all: so few totals tell which to collect.
        size = F.floor(16 * F.log2("n")).cast("long")
        least, room = 0, KNOWN_WORDS
        for at, words in sorted(counts.groupBy(size).count().collect(), reverse=True):  # at most 1,024 rows
            room -= words
            if room < 0:
                least = at + 1
                break
        head = counts.where(size >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
        names = head["word"].tolist()
        self.words = {word.encode(): i for i, word in enumerate(names)}
        self.counts = head["n"].to_numpy(float)
        own = set(names[: OWN_SYMBOLS - 1]) | {END}

        @F.pandas_udf("int")
        def symbol(words: pd.Series) -> pd.Series:
            return words.map(shared_symbol).astype("int32")

        self.shared = np.zeros((SYMBOLS, 2))
        for s, n, v in counts.groupBy(symbol("word")).agg(F.sum("n"), F.count("*")).collect():  # at most SHARED_SYMBOLS rows
            self.shared[s] = n, v
        for word in own.intersection(names):
            self.shared[shared_symbol(word)] -= self.counts[self.words[word.encode()]], 1
        self.symbols = np.array([i if w in own and i < OWN_SYMBOLS else OWN_SYMBOLS - 1 if w == END else shared_symbol(w) for i, w in enumerate(names)], np.int64)
        self.within = np.where(self.symbols < OWN_SYMBOLS, 0.0, np.log10((self.counts + 0.5) / self._room(self.symbols)))

    def _room(self, symbol):
        return self.shared[symbol, 0] + 0.5 * (self.shared[symbol, 1] + 1)

    def symbol_counts(self) -> np.ndarray:
        """How often each symbol occurs in the training texts."""
        own = self.symbols < OWN_SYMBOLS
        return self.shared[:, 0] + np.bincount(self.symbols[own], self.counts[own], SYMBOLS)

    def base(self, count):
        """log10 of a word's smoothed share of all tokens."""
        return np.log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


class HiddenMarkov:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> HiddenMarkov:
        """Normalise counts; every state keeps a little of the overall distribution, so nothing is impossible."""
        overall = emit.sum(axis=0) + 0.5
        emit = emit + 50 * overall / overall.sum()
        share = lambda x: x / x.sum(axis=-1, keepdims=True)
        return cls(share(start + 0.1), share(move + 0.1), share(emit))

    def forward(self, symbols: np.ndarray, lengths: np.ndarray, begins: np.ndarray | None = None, keep: bool = False):
        """Scaled forward recursion over columns of symbols, longest first: log10 likelihoods, and all steps if asked for.

        Where ``begins`` is false, a column goes on within a text, in whose middle states have their usual shares.
        """
        total, steps, scales, emit = np.zeros(symbols.shape[1]), [], [], np.ascontiguousarray(self.emit.T)
        start = self.start if begins is None else np.where(begins[:, None], self.start, self.usual())
        at = start * emit[symbols[0]]
        ends = np.searchsorted(-lengths, -np.arange(len(symbols)), side="left")  # columns longer than t
        for t, n in enumerate(ends):
            if t:
                at = (at[:n] @ self.move) * emit[symbols[t, :n]]
            scale = at.sum(axis=1)
            at = at / scale[:, None]
            total[:n] += np.log10(scale)
            if keep:
                steps.append(at)
                scales.append(scale)
        return (total, steps, scales) if keep else total

    def usual(self) -> np.ndarray:
        """Shares of the states far from the start of a text."""
        return np.linalg.matrix_power(self.move, 1 << 12).mean(axis=0)

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of columns, longest first: per state its starts, moves and symbols; then the likelihood, in the last column."""
        total, steps, scales = self.forward(symbols, lengths, begins, keep=True)
        states, emit = len(self.start), np.ascontiguousarray(self.emit.T)
        move, weight = np.zeros_like(self.move), [None] * len(steps)
        back = np.ones((0, states))
        for t in range(len(steps) - 1, -1, -1):
            n, longer = len(steps[t]), len(back)
            if longer:
                ahead = back * emit[symbols[t + 1, :longer]] / scales[t + 1][:, None]
                move += steps[t][:longer].T @ ahead
                back = ahead @ self.move.T
            back = np.concatenate([back, np.ones((n - longer, states))])
            weight[t] = steps[t] * back
        # The first symbol of a column that goes on was counted as the last of the one before.
        weight[0] = weight[0] * begins[:, None]
        at, w = np.concatenate([symbols[t, : len(x)] for t, x in enumerate(weight)]), np.concatenate(weight)
        counts = [np.bincount(at, w[:, k], self.emit.shape[1]) for k in range(states)]
        return np.column_stack([weight[0].sum(axis=0), self.move * move, np.array(counts), np.full(states, total.sum() / states)])


def _columns(sequences: list[np.ndarray], most: int = 400_000):
    """Sequences as padded columns, longest first, in blocks of a bounded size; with their places."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    at = 0
    while at < len(order):
        width = len(sequences[order[at]])
        part = order[at : at + max(1, most // width)]
        block = np.zeros((len(part), width), np.uint16)
        for row, i in zip(block, part):
            row[: len(sequences[i])] = sequences[i]
        yield part, np.ascontiguousarray(block.T), np.array([len(sequences[i]) for i in part])
        at += len(part)


def _stretches(blobs) -> tuple[list[np.ndarray], np.ndarray]:
    """Texts cut into stretches that share one token, so that no move between tokens is lost; and which of them begin a text."""
    found, begins = [], []
    for blob in blobs:
        whole = np.frombuffer(blob, np.uint16)
        for at in range(0, max(len(whole) - 1, 1), STRETCH):
            found.append(whole[at : at + STRETCH + 1])
            begins.append(at == 0)
    return found, np.array(begins, bool)


def _neighbours(training: DataFrame) -> np.ndarray:
    """How often each symbol stands right after, and right before, each of the most frequent words (or any other)."""

    def counted(batches):
        found = np.zeros(2 * SYMBOLS * CONTEXTS, np.int64)
        for batch in batches:
            for blob in batch["symbols"]:
                symbols = np.frombuffer(blob, np.uint16).astype(np.int64)
                context = np.minimum(symbols, CONTEXTS - 1)
                places = np.concatenate([symbols[1:] * 2 * CONTEXTS + context[:-1], (symbols[:-1] * 2 + 1) * CONTEXTS + context[1:]])
                np.add.at(found, places, 1)
        place = np.flatnonzero(found)
        yield pd.DataFrame({"place": place, "n": found[place]})

    counts = training.mapInPandas(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()  # of a fixed size at most
    found = np.zeros(2 * SYMBOLS * CONTEXTS)
    found[counts["place"]] = counts["n"]
    return found.reshape(SYMBOLS, 2 * CONTEXTS)


def first_model(neighbours: np.ndarray, symbol_counts: np.ndarray) -> HiddenMarkov:
    """One state for each cluster of symbols with like neighbours, from which Baum-Welch takes a few passes."""
    weight = neighbours.sum(axis=1)
    usual = neighbours.sum(axis=0) / max(weight.sum(), 1)
    points = np.sqrt((neighbours + 2 * usual) / (weight[:, None] + 2))
    apart = lambda centre: ((points - centre) ** 2).sum(axis=1)
    centres = [points[weight.argmax()]]
    while len(centres) < STATES:
        centres.append(points[(np.min([apart(c) for c in centres], axis=0) * weight).argmax()])
    for _ in range(20):
        state = np.argmin([apart(c) for c in centres], axis=0)
        for k in range(STATES):
            if weight[state == k].sum() > 0:
                centres[k] = np.average(points[state == k], axis=0, weights=weight[state == k])
    # Moves to the words that are contexts stand for all moves to their state.
    move, share = np.zeros((STATES, STATES)), np.bincount(state, weight, STATES) / max(weight.sum(), 1)
    ahead = neighbours[:, CONTEXTS : 2 * CONTEXTS - 1]
    np.add.at(move, (state[:, None], state[None, : CONTEXTS - 1]), ahead)
    move = move / np.maximum(move.sum(axis=0), 1) * share
    move = move + 0.02 * move.sum(axis=1, keepdims=True) + 1e-6
    leaning = np.where(state == np.arange(STATES)[:, None], 1, 0.05)
    return HiddenMarkov.from_counts(np.ones(STATES), move / move.sum() * 10_000, leaning * symbol_counts)


def _train(encoded: DataFrame, symbol_counts: np.ndarray) -> HiddenMarkov:
    """Baum-Welch passes over all training texts, until the likelihood settles."""
    training, spark = encoded.where("NOT held_out").select("symbols"), encoded.sparkSession
    model, before = first_model(_neighbours(training), symbol_counts), -np.inf
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(model)

        def expected(batches):
            every = np.zeros((STATES, 2 + STATES + SYMBOLS))
            for batch in batches:
                sequences, begins = _stretches(batch["symbols"])
                for part, block, n in _columns(sequences):
                    every += shared.value.expected_counts(block, n, begins[part])
            state, place = np.nonzero(every)
            yield pd.DataFrame({"state": state, "place": place, "n": every[state, place]})

        counts = training.mapInPandas(expected, "state long, place long, n double").groupBy("state", "place").agg(F.sum("n").alias("n")).toPandas()
        every = np.zeros((STATES, 2 + STATES + SYMBOLS))
        every[counts["state"], counts["place"]] = counts["n"]
        model = HiddenMarkov.from_counts(every[:, 0], every[:, 1 : 1 + STATES], every[:, 1 + STATES : -1])
        likelihood = every[:, -1].sum()
        if likelihood - before <= SETTLED * abs(likelihood):
            break
        before = likelihood
    return model


def score_texts(docs: DataFrame, held: Column) -> DataFrame:
    """Score every text with a model learnt from the rows where ``held`` is false."""
    spark = docs.sparkSession
    counts = stored(docs.where(~held).select("text").mapInPandas(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = spark.sparkContext.broadcast(Vocabulary(counts))

    def encode(batches):
        v = vocabulary.value
        known = v.words.get
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = tokens(text)
                at = np.fromiter(map(known, words, repeat(-1)), np.int64, len(words))
                seen = at >= 0
                rare = [words[i].decode() for i in np.flatnonzero(~seen)]
                symbols = np.empty(len(words), np.uint16)
                symbols[seen] = v.symbols[at[seen]]
                symbols[~seen] = [shared_symbol(w) if w != END else OWN_SYMBOLS - 1 for w in rare]
                at = at[seen]
                rows.append((symbols.tobytes(), len(words), len(at), float(v.base(v.counts[at]).sum()), float(v.within[at].sum()), rare))
            yield pd.concat([batch.drop(columns="text").reset_index(drop=True), pd.DataFrame(rows, columns=["symbols", "n_tokens", "n_known", "base", "within", "rare"])], axis=1)

    encoded = stored(
        docs.select("doc_id", held.alias("held_out"), F.monotonically_increasing_id().alias("row"), "text")
        .mapInPandas(encode, "doc_id long, held_out boolean, row long, symbols binary, n_tokens long, n_known long, base double, within double, rare array<string>"),
        "encoded-texts",
    )
    model = spark.sparkContext.broadcast(_train(encoded, vocabulary.value.symbol_counts()))

    @F.pandas_udf("double")
    def likelihood(texts: pd.Series) -> pd.Series:
        found = np.zeros(len(texts))
        for part, block, n in _columns([np.frombuffer(x, np.uint16) for x in texts]):
            found[part] = model.value.forward(block, n)
        return pd.Series(found)

    @F.pandas_udf("double")
    def room(words: pd.Series) -> pd.Series:
        v = vocabulary.value
        return pd.Series([float(v._room(shared_symbol(w))) if w != END else 0.5 for w in words], dtype=float)

    v = vocabulary.value
    rare = encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count()
    seen = F.coalesce("n", F.lit(0))
    of_rare = rare.join(counts, "word", "left").select(
        "row", (F.col("count") * (F.col("n").isNotNull()).cast("long")).alias("known"),
        (F.col("count") * F.log10((seen + 0.5) / (v.total + 0.5 * (v.distinct + 1)))).alias("base"), (F.col("count") * F.log10((seen + 0.5) / room("word"))).alias("within"),
    ).groupBy("row").agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("within").alias("more_within"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return encoded.withColumn("score", likelihood("symbols") + F.col("within")).drop("rare", "symbols").join(of_rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + zero("more_known")).alias("n_known"), F.lit(int(v.total)).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more_base")).alias("base_score"), (F.col("score") + zero("more_within")).alias("score"),
    )


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, by the model and by smoothed word shares alone."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), held_out(F.col("doc_id"), 1))
