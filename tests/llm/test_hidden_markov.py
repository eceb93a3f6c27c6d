"""The recursions of the hidden Markov model against sums over all paths of states."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from paddock.llm.hidden_markov import STRETCH, HiddenMarkov, _columns, _stretches, score_texts


def small_model() -> HiddenMarkov:
    rng = np.random.default_rng(1)
    share = lambda *size: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(size))
    return HiddenMarkov(share(3), share(3, 3), share(3, 5))


def paths(model: HiddenMarkov, symbols):
    """Every path of states with its probability."""
    for path in product(range(3), repeat=len(symbols)):
        p = model.start[path[0]] * model.emit[path[0], symbols[0]]
        for a, b, s in zip(path, path[1:], symbols[1:]):
            p *= model.move[a, b] * model.emit[b, s]
        yield path, p


def test_likelihood_and_counts_equal_sums_over_all_paths():
    model, texts = small_model(), [np.array(x, np.uint16) for x in ([0, 3, 1, 4, 2], [2], [4, 4, 1])]
    ((part, block, lengths),) = _columns(texts)
    got = dict(zip(part, model.forward(block, lengths)))
    want = np.zeros((3, 2 + 3 + 5))
    for i, text in enumerate(texts):
        total = sum(p for _, p in paths(model, text))
        assert np.isclose(got[i], np.log10(total))
        for path, p in paths(model, text):
            want[path[0], 0] += p / total
            for a, b in zip(path, path[1:]):
                want[a, 1 + b] += p / total
            for a, s in zip(path, text):
                want[a, 4 + s] += p / total
    counts = model.expected_counts(block, lengths, np.ones(3, bool))
    assert np.allclose(counts[:, :-1], want[:, :-1]) and np.isclose(counts[:, -1].sum(), sum(got.values()))


def test_stretches_lose_no_token_and_no_move():
    model, lengths = small_model(), (1, STRETCH, STRETCH + 1, STRETCH + 2, 3 * STRETCH + 7)
    sequences, begins = _stretches([(np.arange(n) % 5).astype(np.uint16).tobytes() for n in lengths])
    counts = sum(model.expected_counts(block, n, begins[part]) for part, block, n in _columns(sequences))
    assert np.isclose(counts[:, 0].sum(), len(lengths))
    assert np.isclose(counts[:, 1:4].sum(), sum(lengths) - len(lengths)) and np.isclose(counts[:, 4:9].sum(), sum(lengths))


def test_scores_of_odd_and_of_no_rows(spark):
    # Made-up texts: NULL, empty, blank, one very long.
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two " * 20_000), (5, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") == 5).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {1: 1, 2: 1, 3: 1, 4: 40_001, 5: 3}
    assert got[1].score == got[2].score == got[3].score and all(np.isfinite(r.score) and r.score < 0 for r in got.values())
    assert score_texts(docs.limit(0), F.col("doc_id") == 5).count() == 0
