"""Passages that documents repeat from earlier ones, found with suffix arrays and removed.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. Equal strings are neighbours in a suffix array, which ``suffixes``
builds by two-stage sorting. No one array holds the corpus; equal strings meet in one of
many small ones, because each string goes where the least hash of its parts says:

1. Each shard of documents sends the hashes of its strings, one for a run of strings that
   share it. A hash that comes from two documents marks their strings as candidates.
2. Each shard sorts its candidates and settles those that it repeats within itself, so
   that a passage which many documents hold leaves a shard once.
3. The rest are sorted together with the candidates of all shards that have the same hash.

Defined cases: a NULL text counts as empty; texts shorter than ``length`` stay whole; a NULL
id counts as later than all others; rows with one id never lose anything to each other;
an empty table gives no rows. Very long texts are sorted in parts. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.suffixes import overlapping, owned_earlier, places

#: Bytes of text that are sorted at once, in a shard and where shards meet.
SHARD_BYTES = 8 << 20
#: Positions hashed at once: few enough for their numbers to stay in a processor's cache.
HASHED_AT_ONCE = 1 << 16
#: Text, in shards, whose hashes are compared at once, and whose candidates are sorted at once.
HASHED_SHARDS, SORTED_SHARDS = 4, 1
LAST_ID = (1 << 63) - 1

ASKS, PRESENT, CANDIDATE = 0, 1, 2
ENTRIES = {"hash": np.uint32, "id": np.int64, "version": np.int64, "start": np.int32, "strings": np.int32, "role": np.uint8}
PIECES = {"id": np.int64, "version": np.int64, "start": np.int32, "strings": np.int32}


def _least_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, the least hash of the 16 (in short strings 8) bytes from any place in it."""
    double = length >= 32
    window = length - (16 if double else 8) + 1
    word = overlapping(text, "<u8").astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    least = word[: len(text) - 7]
    if double:
        least = word[: len(text) - 15] + (word[8 : len(text) - 7] ^ np.uint64(0x2545F4914F6CDD1D)) * np.uint64(0xD6E8FEB86659FD93)
    least = (least ^ least >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    least ^= least >> np.uint64(29)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def _hash_runs(text: np.ndarray, begin: np.ndarray, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number and hash of neighbouring strings with one least hash; stretches hold ``strings`` from ``begin`` on."""
    step = np.zeros(len(text) + 1, np.int8)
    step[begin] += 1
    step[begin + strings] -= 1
    edge, inside = step != 0, np.cumsum(step, dtype=np.int8).astype(bool)
    starts, counts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first in range(0, len(text) - length + 1, HASHED_AT_ONCE):
        least = _least_hashes(text[first : first + HASHED_AT_ONCE + length - 1], length)
        new = edge[first : first + len(least)].copy()
        new[0] = True
        new[1:] |= least[1:] != least[:-1]
        at = np.flatnonzero(new)
        held = inside[first + at]
        counts.append(np.diff(np.r_[at, len(least)])[held])
        starts.append(first + at[held])
        hashes.append(least[at[held]])
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(hashes)


def _packed(part: np.ndarray, columns: dict[str, np.ndarray], text: np.ndarray | None = None, starts: np.ndarray | None = None, sizes: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each part: how many entries it has, and each column's values, compressed.

    With ``text``, a row also joins the stretch of it that belongs to each entry.
    """
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.r_[True, part[order][1:] != part[order][:-1]]) if len(part) else np.zeros(0, np.int64)
    ends = np.r_[cuts, len(part)]
    found = {"part": pa.array(part[order][cuts], pa.int32()), "entries": pa.array(np.diff(ends), pa.int32())}
    for name, values in columns.items():
        found[name] = _compressed(values[order], ends)
    if text is not None:
        text_ends = np.r_[0, np.cumsum(sizes[order])][ends]
        found["bytes"] = pa.array(np.diff(text_ends), pa.int64())
        found["text"] = _compressed(text[places(starts[order], sizes[order])], text_ends)
    return pa.RecordBatch.from_pydict(found)


def _compressed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array([pa.compress(np.ascontiguousarray(values[a:b]), "zstd", asbytes=True) for a, b in zip(ends, ends[1:])], pa.binary())


def _unpacked(table: pa.Table, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The columns' values of all rows, joined."""
    counts = table["entries"].to_pylist()
    return {name: _joined(table[name], [n * np.dtype(kind).itemsize for n in counts], kind) for name, kind in kinds.items()}


def _joined(column: pa.ChunkedArray, sizes: list[int], kind) -> np.ndarray:
    return np.frombuffer(b"".join(pa.decompress(x.as_buffer(), int(n), "zstd", asbytes=True) for x, n in zip(column, sizes)), kind)


def _shards(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with about ``size`` bytes of text at a time, their joined text, and where each text begins and the last ends."""
    for batch in batches:
        if not len(batch):
            continue
        texts = batch["text"].cast(pa.binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        shard = (offsets[:-1] - offsets[0]) // size
        cuts = np.r_[np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]), len(batch)]
        for first, last in zip(cuts, cuts[1:]):
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def repeated_runs(texts: DataFrame, size: int, length: int, shard_bytes: int) -> DataFrame:
    """For each document (``_id``, ``_version``), the starts and numbers of strings that a smaller ``_id`` holds too.

    ``size`` is that of all texts in bytes; the number of parts grows with it, so that each stays small.
    """
    hashed, sorted_ = (1 + size // (shard_bytes * shards) for shards in (HASHED_SHARDS, SORTED_SHARDS))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text, offsets in _shards(batches, shard_bytes):
            strings = np.diff(offsets) - length + 1
            long = np.flatnonzero(strings > 0)
            starts, counts, hashes = _hash_runs(text, offsets[long], strings[long], length)
            if not len(starts):
                continue
            row = np.searchsorted(offsets, starts, side="right") - 1
            order = np.argsort(hashes, kind="stable")
            new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
            alone = np.diff(np.r_[np.flatnonzero(new), len(new)]) == 1
            leads, shared = order[new], order[~alone[np.cumsum(new) - 1]]
            at = np.concatenate([leads, shared])
            role = np.concatenate([np.where(alone, ASKS, PRESENT), np.full(len(shared), CANDIDATE)]).astype(np.uint8)
            by_place = np.argsort(at, kind="stable")  # a document's entries side by side take less room
            at, role = at[by_place], role[by_place]
            ids, versions = rows["_id"].to_numpy()[row[at]], rows["_version"].to_numpy()[row[at]]
            part = (np.where(role == CANDIDATE, versions.view(np.uint64), hashes[at]) % np.uint64(hashed)).astype(np.int32)
            # A part has some million hashes at any size of the corpus, so 32 bits tell nearly all apart.
            rest = np.where(role == CANDIDATE, 0, hashes[at] // np.uint64(hashed)).astype(np.uint32)
            columns = {"hash": rest, "id": ids, "version": versions, "start": (starts - offsets[row])[at].astype(np.int32), "strings": counts[at].astype(np.int32), "role": role}
            yield _packed(part, columns)

    def answer(table: pa.Table) -> pa.Table:
        found = _unpacked(table, ENTRIES)
        asked = np.flatnonzero(found["role"] != CANDIDATE)
        order = asked[np.argsort(found["hash"][asked], kind="stable")]
        same = found["hash"][order][1:] == found["hash"][order][:-1]
        shared = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
        at = np.concatenate([np.flatnonzero(found["role"] == CANDIDATE), shared[found["role"][shared] == ASKS]])
        return _for_documents({name: found[name][at] for name in PIECES}, hashed)

    def sort_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text, offsets in _shards(batches, shard_bytes):
            held = np.flatnonzero(rows["runs"].is_valid())
            runs = [np.frombuffer(rows["runs"][i].as_buffer(), np.int32).reshape(-1, 2) for i in held]
            if not runs:
                continue
            begin = np.concatenate([r[:, 0] + offsets[i] for i, r in zip(held, runs)])
            strings = np.concatenate([r[:, 1] for r in runs])
            step = np.zeros(len(text) + 1, np.int32)
            np.add.at(step, begin, 1)
            np.add.at(step, begin + strings, -1)
            begin, strings = _stretches(np.cumsum(step[:-1]) > 0)
            sizes = strings + length - 1
            side_by_side = np.cumsum(sizes) - sizes
            starts, counts, hashes = _hash_runs(text[places(begin, sizes)], side_by_side, strings, length)
            starts += (begin - side_by_side)[np.searchsorted(side_by_side, starts, side="right") - 1]
            # Only strings whose hash the shard has more than once can be repeated within it.
            order = np.argsort(hashes, kind="stable")
            same = hashes[order][1:] == hashes[order][:-1]
            often = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
            owner = rows["_id"].to_numpy()[np.searchsorted(offsets, starts[often], side="right") - 1]
            group = np.cumsum(counts[often] + length - 1) // shard_bytes  # by hash, as ``often`` is
            settled = np.zeros(len(text), bool)
            for one in np.unique(group):
                some = often[group == one]
                settled[places(starts[some], counts[some])] = _repeats(text, starts[some], counts[some], owner[group == one], length)
            left = np.zeros(len(text), bool)
            left[places(starts, counts)] = True

            def where(starts: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
                row = np.searchsorted(offsets, starts, side="right") - 1
                return {"id": rows["_id"].to_numpy()[row], "version": rows["_version"].to_numpy()[row], "start": (starts - offsets[row]).astype(np.int32), "strings": counts.astype(np.int32)}

            begin, strings = _stretches(left & ~settled, starts)
            hashes = hashes[np.searchsorted(starts, begin, side="right") - 1]
            yield _packed((hashes % np.uint64(sorted_)).astype(np.int32), where(begin, strings), text, begin, strings + length - 1)
            starts, counts = _stretches(settled)
            found = where(starts, counts)
            yield _packed((found["version"] % sorted_).astype(np.int32), found, text, starts, np.zeros_like(counts))

    def sort_part(table: pa.Table) -> pa.Table:
        found = _unpacked(table, PIECES)
        text = _joined(table["text"], table["bytes"].to_pylist(), np.uint8)
        settled = np.repeat(table["bytes"].to_numpy() == 0, table["entries"].to_numpy())
        known, found = ({name: values[some] for name, values in found.items()} for some in (settled, ~settled))
        strings = found["strings"].astype(np.int64)
        ends = np.cumsum(strings + length - 1)
        begin = ends - strings - length + 1
        repeated = np.zeros(len(text), bool)
        repeated[places(begin, strings)] = _repeats(text, begin, strings, found["id"], length)
        starts, counts = _stretches(repeated)
        piece = np.searchsorted(ends, starts, side="right")
        new = {"id": found["id"][piece], "version": found["version"][piece], "start": found["start"][piece] + starts - begin[piece], "strings": counts}
        return _for_documents({name: np.concatenate([known[name], new[name]]).astype(kind) for name, kind in PIECES.items()}, sorted_)

    packed = lambda kinds: ", ".join(["part int", "entries int", *(f"{name} binary" for name in kinds)])
    candidates = texts.mapInArrow(ask, packed(ENTRIES)).groupBy("part").applyInArrow(answer, packed(PIECES))
    pieces = with_runs(texts, candidates).mapInArrow(sort_shard, f"{packed(PIECES)}, bytes long, text binary")
    return pieces.groupBy("part").applyInArrow(sort_part, packed(PIECES))


def _for_documents(found: dict[str, np.ndarray], parts: int) -> pa.Table:
    """Entries packed so that those of a document meet in one part."""
    return pa.Table.from_batches([_packed((found["version"] % parts).astype(np.int32), found)])


def _by_document(table: pa.Table) -> pa.Table:
    """Starts and numbers of strings as one row for each document."""
    found = _unpacked(table, PIECES)
    order = np.lexsort((found["version"], found["id"]))
    found = {name: values[order] for name, values in found.items()}
    new = np.r_[True, (found["id"][1:] != found["id"][:-1]) | (found["version"][1:] != found["version"][:-1])][: len(order)]
    runs = np.stack([found["start"], found["strings"]], axis=1)
    ends = np.r_[np.flatnonzero(new), len(order)]
    return pa.table({"_id": found["id"][new], "_version": found["version"][new], "runs": _binary(runs, ends * runs.itemsize * 2)})


def with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    return texts.join(runs.groupBy("part").applyInArrow(_by_document, "_id long, _version long, runs binary"), ["_id", "_version"], "left")


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _stretches(mask: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values, which also end at the ``cuts``."""
    begins, ends = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    ends[:-1] &= ~mask[1:]
    if cuts is not None:
        begins[cuts] = mask[cuts]
        before = cuts[cuts > 0] - 1
        ends[before] = mask[before]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1 - begins


def _repeats(text: np.ndarray, begin: np.ndarray, strings: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    sizes = strings + length - 1
    return owned_earlier(_binary(text[places(begin, sizes)], np.r_[0, np.cumsum(sizes)]), owners, length)


def without_repeats(docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each document's id, the bytes that stay, and the stretches of bytes that go.

    ``length`` is 9 at least. ``removed`` lists begin and end of each stretch; stretches neither touch nor overlap.
    """
    if length < 9:
        raise ValueError("strings of at least 9 bytes can be compared")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("_id"), F.xxhash64(text).alias("_version"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text, offsets in _shards(batches, shard_bytes):
            kept, removed = [], []
            for begin, end, runs in zip(offsets, offsets[1:], rows["runs"].to_pylist()):
                own, spans = text[begin:end], []
                if runs:
                    found = np.frombuffer(runs, np.int32).reshape(-1, 2)
                    found = found[np.argsort(found[:, 0])]
                    ends = np.maximum.accumulate(found.sum(axis=1) + length - 1)
                    new = np.r_[True, found[1:, 0] > ends[:-1]]
                    spans = np.stack([found[new, 0], ends[np.r_[new[1:], True]]], axis=1).tolist()
                    own = np.concatenate([own[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(own)])])
                kept.append(own.tobytes())
                removed.append([{"begin": a, "end": b} for a, b in spans])
            span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, span)], ["doc_id", "kept", "removed"])

    repeats = repeated_runs(texts, size, length, shard_bytes)
    return with_runs(texts, repeats).mapInArrow(remove, "doc_id long, kept binary, removed array<struct<begin: int, end: int>>")


def passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the strings of 50 bytes that earlier ones hold: what goes, and a digest of what stays."""
    cleaned = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return cleaned.select(
        "doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
