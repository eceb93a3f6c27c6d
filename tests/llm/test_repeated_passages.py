"""Suffix arrays, and the removal of repeated passages, against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm.repeated_passages import LAST_ID, without_repeats
from paddock.llm.suffixes import common_prefixes, owned_earlier, suffix_array


def test_suffix_array_and_prefixes_equal_a_plain_sort():
    chance = random.Random(1)
    for _ in range(150):
        text = bytes(chance.choice([b"a", b"ab", b"\0ab\xff"][chance.randrange(3)]) for _ in range(chance.randrange(1, 70)))
        numbers = np.frombuffer(text, np.uint8)
        order = suffix_array(numbers, 72)
        assert list(order) == sorted(range(len(text)), key=lambda i: text[i:])
        padded = text + bytes(99)
        for one, two, shared in zip(order, order[1:], common_prefixes(numbers, order, 10)):
            assert shared == next((k for k in range(10) if padded[one + k] != padded[two + k]), 10)


def test_strings_of_earlier_owners():
    chance = random.Random(2)
    for _ in range(100):
        pieces = [bytes(chance.choice(b"ab") for _ in range(chance.randrange(5, 17))) for _ in range(chance.randrange(1, 12))]
        owners = np.array([chance.randrange(6) for _ in pieces])
        want = [any(p[i : i + 5] in q and other < own for q, other in zip(pieces, owners)) for p, own in zip(pieces, owners) for i in range(len(p) - 4)]
        assert list(owned_earlier(pa.array(pieces, pa.binary()), owners, 5)) == want


def brute_force(rows, length):
    texts = [(LAST_ID if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - length + 1):
            first[text[at : at + length]] = min(i, first.get(text[at : at + length], LAST_ID))
    found = []
    for (i, text), (doc_id, _) in zip(texts, rows):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = [True] * length
        spans = [at for at in range(len(text) + 1) if (at > 0 and gone[at - 1]) != (at < len(text) and gone[at])]
        found.append((doc_id, bytes(b for b, g in zip(text, gone) if not g), list(zip(spans[::2], spans[1::2]))))
    return sorted(found, key=repr)


@pytest.mark.parametrize("length, shard", [(9, 300), (50, 2000), (50, 8 << 20)])
def test_repeats_equal_brute_force(spark, length, shard):
    # Invented texts that share passages, with odd rows among them. With a small shard, many shards meet.
    chance = random.Random(length)
    passages = ["".join(chance.choice("ab é\n") for _ in range(chance.choice([length - 1, length, 3 * length]))) for _ in range(8)]
    passages += ["a" * 5 * length, " " * length]
    rows = [(i, "".join(chance.choice(passages) if chance.random() < 0.5 else chance.choice("xyz ") * chance.randrange(9) for _ in range(6))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "short"), (7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1]), (503, "q" * 40_000 + passages[0])]
    chance.shuffle(rows)
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, _id long, part string").repartition(5)
    found = [(r.doc_id, bytes(r.kept), [tuple(s) for s in r.removed]) for r in without_repeats(docs, length, shard).collect()]
    assert sorted(found, key=repr) == brute_force(rows, length)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(docs).collect() == []
