"""Suffix arrays by two-stage sorting, and the strings that several owners share.

Only suffixes smaller than their successors are sorted directly. The others follow
from them: their order is that of their first byte and then of their successor, so
one scan over the buckets of first bytes, from small to large, puts them in place.
Suffixes are told apart by their first ``depth`` bytes; the order beyond is arbitrary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes of a word, the unit in which texts are compared.
WORD = 8
#: Neighbours compared at once: few enough for what they begin with to stay in a processor's cache.
COMPARED_AT_ONCE = 1 << 13


def overlapping(text: np.ndarray, kind: str) -> np.ndarray:
    """What begins at each position, as values of a type of several bytes; zeros follow the text. Nothing is copied but the text."""
    padded = np.concatenate([text, np.zeros(np.dtype(kind).itemsize, np.uint8)])
    return np.ndarray(len(text), kind, padded, strides=(1,))


def _sorted_directly(word: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` bytes from there on, word by word while some are tied."""
    key = word[at].astype(np.uint64)
    order = np.argsort(key)
    at, key = at[order], key[order]
    tied = np.flatnonzero(_in_groups(key[1:] == key[:-1]))
    group = np.cumsum(np.r_[True, key[1:] != key[:-1]], dtype=np.int32)[tied] if len(tied) else tied
    for offset in range(WORD, depth, WORD):
        if not len(tied):
            break
        key = word[at[tied] + offset].astype(np.uint64)
        order = np.argsort(key)
        key = key[order]
        rank = np.cumsum(np.r_[False, key[1:] != key[:-1]], dtype=np.uint64)
        within = np.argsort(group[order].astype(np.uint64) << np.uint64(32) | rank)
        key, order = key[within], order[within]  # the groups were in order, and stay where they are
        at[tied] = at[tied][order]
        same = (key[1:] == key[:-1]) & (group[1:] == group[:-1])
        still = _in_groups(same)
        group = np.cumsum(np.r_[True, ~same], dtype=np.int32)[still]
        tied = tied[still]
    return at


def _in_groups(same_as_next: np.ndarray) -> np.ndarray:
    """Which of a row of values equal the one before or after them."""
    if not len(same_as_next):
        return np.zeros(1, bool)
    return np.r_[same_as_next, False] | np.r_[False, same_as_next]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text`` in the order of the suffixes that begin there."""
    size = len(text)
    if not size:
        return np.zeros(0, np.int32)
    ends = np.r_[np.flatnonzero(text[1:] != text[:-1]), size - 1]  # of runs of one byte
    starts = np.r_[0, ends[:-1] + 1]
    rises = np.r_[text[ends[:-1]] < text[ends[:-1] + 1], False]
    smaller = np.repeat(rises, ends - starts + 1)  # than the suffix that follows
    into_run = np.arange(size, dtype=np.int32) - np.repeat(starts, ends - starts + 1).astype(np.int32)
    word = overlapping(np.concatenate([text, np.zeros(depth + WORD, np.uint8)]), ">u8")
    direct = _sorted_directly(word, np.flatnonzero(smaller).astype(np.int32), depth)
    direct_ends = np.cumsum(np.bincount(text[direct], minlength=256))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([size - 1], np.int32))
    found = []
    for byte in range(256):
        induced = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int32)
        before = into_run[induced]
        if before.any():
            # The run's earlier suffixes come after it, the shorter runs first.
            back = np.arange(len(induced) + before.sum(), dtype=np.int32) - np.repeat(np.cumsum(before + 1) - before - 1, before + 1).astype(np.int32)
            order = np.argsort(back, kind="stable")
            induced = (np.repeat(induced, before + 1) - back)[order]
        bucket = np.concatenate([induced, direct[direct_ends[byte - 1] if byte else 0 : direct_ends[byte]]])
        found.append(bucket)
        previous = bucket[bucket > 0] - 1
        previous = previous[~smaller[previous] & (text[previous] != byte)]
        first = text[previous]
        order = np.argsort(first, kind="stable")
        previous, cuts = previous[order], np.cumsum(np.bincount(first, minlength=256))
        for other in np.unique(first):
            waiting[other].append(previous[cuts[other - 1] if other else 0 : cuts[other]])
    return np.concatenate(found)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the next one, ``depth`` at most."""
    shared = np.zeros(max(0, len(order) - 1), np.int32)
    begins = overlapping(text, f"V{depth + 1}")
    for first in range(0, len(shared), COMPARED_AT_ONCE):
        some = begins[order[first : first + COMPARED_AT_ONCE + 1]].view(np.uint8).reshape(-1, depth + 1)
        apart = some[1:] != some[:-1]
        apart[:, depth] = True
        shared[first : first + COMPARED_AT_ONCE] = apart.argmax(axis=1)
    return shared


def places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of the given stretches, one stretch after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def owned_earlier(pieces: pa.Array, owners: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes in each piece, in order: does a piece of a smaller owner hold it too?

    ``pieces`` are of binary type, none shorter than ``length``. Equal pieces are sorted once.
    """
    if not len(pieces):
        return np.zeros(0, bool)
    encoded = pieces.dictionary_encode()
    which, distinct = encoded.indices.to_numpy(), encoded.dictionary
    by_owner = np.lexsort((owners, which))
    least = owners[by_owner[np.r_[True, which[by_owner][1:] != which[by_owner][:-1]]]]
    offsets = np.frombuffer(distinct.buffers()[1], np.int32)[distinct.offset : distinct.offset + len(distinct) + 1]
    text = np.frombuffer(distinct.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    order = suffix_array(text, length)
    whole = np.arange(len(text)) + length <= np.repeat(offsets[1:] - offsets[0], lengths)  # inside their piece
    order = order[whole[order]]
    new = np.r_[True, common_prefixes(text, order, length) < length]
    owner = np.repeat(least, lengths)[order]
    first = np.empty(len(text), owners.dtype)
    first[order] = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
    strings = lengths[which] - length + 1
    return first[places((offsets[:-1] - offsets[0])[which], strings)] < np.repeat(owners, strings)
