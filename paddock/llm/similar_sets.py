"""Documents whose sets of five-word shingles are alike (Jaccard), found by a size-aware join.

Every document becomes a set of shingle hashes; documents with equal sets are one
node from then on, so copies cost nothing. Small and large sets are joined in
different ways:

* A small set lists all its subsets of the size that a partner has to share. Two
  sets that list the same subset are linked without any further check.
* A large set is entered in the inverted lists of its first shingles, rarest
  first: two linked sets must meet in the list of their first common shingle, at
  positions that still allow the needed overlap. Sets that meet are compared in full.

The boundary is the size up to which listing subsets costs fewer rows than scanning
lists would, by the sizes and shingle frequencies of the small sets at hand.

Large groups of near copies meet in the same lists. Instead of all pairs, each list
first compares its members with one typical member; only members that this leaves
in different components are then compared with each other. No link that could join
two components is lost.

Defined cases: a document without text or words has an empty set and is linked with
nothing; one with fewer than five words has its whole sequence as the only shingle;
rows that repeat a doc_id are judged by their own texts. Other columns are never read.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, BinaryType, IntegerType, LongType
from pyspark.sql.window import Window
import xxhash

from paddock.llm.components import components, stored
from paddock.llm.words import lower_bytes

WORDS, PERCENT = 5, 80
#: Largest size for which listing subsets is considered.
SMALL_AT_MOST = 14
#: Most common shingles that are known by name and come last in the order; any order finds the same links.
COMMON_SHINGLES = 1 << 20
#: Shingles counted together, and how often one has to occur among them to be reported.
COUNTED_TOGETHER, REPORTED_FROM = 4_000_000, 4
#: Slots of the map of nodes that are to be compared: bounds what is sent to tasks, 512 kB.
SLOTS = 1 << 22
#: Numbers that stand for the bytes of words, and none for the six that part words; the base in which they are digits.
DIGITS = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)
DIGITS[list(b" \t\n\v\f\r")] = 0
BASE = 0x9E3779B97F4A7C15


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, from the first on."""
    return tuple(np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word in lower case: the number modulo 2**64 whose digits are its bytes."""
    digits = DIGITS[np.frombuffer(lower_bytes(text), np.uint8)]
    inside = digits > 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(len(digits).bit_length())
    return np.add.reduceat(digits * powers[: len(digits)], starts) * inverses[starts]


def shingle_set(text: str | None, size: int = WORDS) -> np.ndarray:
    """Sorted 48-bit hashes of the distinct shingles of a text."""
    hashes = word_hashes(text or " ")
    n = max(len(hashes) - size + 1, min(len(hashes), 1))
    mixed = np.full(n, min(len(hashes), size), np.uint64)
    for k in range(min(len(hashes), size)):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : k + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    found = np.sort((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(16))
    return found[np.diff(found, prepend=found[:1] + np.uint64(1)) != 0]


def packed(hashes: np.ndarray) -> bytes:
    """Hashes byte by byte: all highest bytes first. Sorted hashes then compress well."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].T.tobytes()


def unpacked(blob: bytes) -> np.ndarray:
    n = len(blob) // 6
    hashes = np.zeros((n, 8), np.uint8)
    hashes[:, 2:] = np.frombuffer(blob, np.uint8).reshape(6, n).T
    return hashes.view(">u8").ravel().astype(np.uint64)


def parities(hashes: np.ndarray) -> bytes:
    """A bitmap of one to two bits per element; a bit tells whether an odd number of elements fell on it."""
    bits = max(64, 1 << len(hashes).bit_length())
    return np.packbits(np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound on the elements that only one of the two sets has: each odd bit needs one."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def needed_overlap(total: int, percent: int = PERCENT) -> int:
    """Common elements that two sets of together ``total`` elements need."""
    return -(-percent * total // (100 + percent))


def prefix_length(n: int, percent: int = PERCENT) -> int:
    """First elements of a set among which every linked set has one."""
    return n + (-percent * n // 100) + 1


def partner_sizes(n: int, percent: int = PERCENT) -> range:
    return range(-(-percent * n // 100), 100 * n // percent + 1)


SETS = StructType([StructField("n", IntegerType()), StructField("node", LongType()), StructField("shingles", BinaryType()), StructField("parities", BinaryType())])


@F.pandas_udf(SETS)
def shingled(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingle_set(text)
        rows.append((len(found), np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64), packed(found), parities(found)))
    return pd.DataFrame(rows, columns=SETS.names)


def _frequent(batches):
    """Shingles that are common among the documents of a task, with their counts."""
    def counted(parts):
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        often = n >= REPORTED_FROM
        return pd.DataFrame({"shingle": found[often].view(np.int64), "times": n[often]})

    parts, held = [], 0
    for batch in batches:
        for blob in batch["shingles"]:
            parts.append(unpacked(blob))
            held += len(parts[-1])
            if held >= COUNTED_TOGETHER:
                yield counted(parts)
                parts, held = [], 0
    if parts:
        yield counted(parts)


def common_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted, and how common each is; a bounded number however many there are."""
    found = (
        sets.select("shingles").mapInPandas(_frequent, "shingle long, times long")
        .groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).toPandas()
    )
    names = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], found["times"].to_numpy(np.int64)[order]


def list_entries(sets: DataFrame, smallest: int, percent: int = PERCENT) -> DataFrame:
    """Entries of the inverted lists: shingle, node, its size, and the largest partner that can first meet it there."""
    common = sets.sparkSession.sparkContext.broadcast(common_shingles(sets))

    def entries(batches):
        names, times = common.value
        entered = set()  # copies have equal entries
        for batch in batches:
            shingle, position, node, size = [], [], [], []
            for n, of, blob in zip(batch["n"], batch["node"], batch["shingles"]):
                if of in entered:
                    continue
                entered.add(of)
                found, first = unpacked(blob), prefix_length(n, percent)
                if len(names):
                    at = np.minimum(np.searchsorted(names, found), len(names) - 1)
                    known = names[at] == found
                    if known[: first + int(known.sum())].any():
                        rare, often = found[~known], np.flatnonzero(known)
                        found = np.concatenate([rare, found[often[np.argsort(times[at[often]], kind="stable")]]])
                shingle.append(found[:first].view(np.int64))
                position.append(np.arange(first))
                node.append(np.full(first, of))
                size.append(np.full(first, n))
            if shingle:
                n, p = np.concatenate(size), np.concatenate(position)
                yield pd.DataFrame({"shingle": np.concatenate(shingle), "node": np.concatenate(node), "n": n.astype(np.int32), "most": (((100 + percent) * (n - p) - percent * n) // percent).astype(np.int32)})

    return sets.where(F.col("n") >= smallest).select("n", "node", "shingles").mapInPandas(entries, "shingle long, node long, n int, most int")


def subset_links(sets: DataFrame, boundary: int, percent: int = PERCENT) -> DataFrame:
    """Links between sets of at most ``boundary`` elements, through the subsets that both list."""

    def subsets(batches):
        for batch in batches:
            rows = []
            for n, node, blob in zip(batch["n"], batch["node"], batch["shingles"]):
                found = unpacked(blob).tolist()
                for m in partner_sizes(n, percent):
                    if 0 < m <= boundary:
                        sizes = min(n, m), max(n, m)
                        for subset in combinations(found, needed_overlap(n + m, percent)):
                            key = xxhash.xxh3_64_intdigest(np.array([*sizes, *subset], np.uint64).tobytes())
                            rows.append((np.uint64(key).astype(np.int64), sizes[0], n, node))
            yield pd.DataFrame(rows, columns=["subset", "smaller", "n", "node"])

    # A set of the smaller size is linked with every set that lists the same subset.
    first = Window.partitionBy("subset", "smaller").orderBy("n", "node")
    listed = sets.where(F.col("n").between(1, boundary)).select("n", "node", "shingles").mapInPandas(subsets, "subset long, smaller int, n int, node long").distinct()
    return listed.withColumn("hub", F.first(F.struct("n", "node")).over(first)).where("hub.n = smaller AND hub.node <> node").select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct()


def size_boundary(sets: DataFrame, percent: int = PERCENT) -> int:
    """The largest size whose sets list subsets, chosen so that subsets and scanned list entries are fewest."""

    @F.pandas_udf("array<long>")
    def elements(blobs: pd.Series) -> pd.Series:
        return blobs.map(lambda blob: unpacked(blob).astype(np.int64))

    small = sets.where(F.col("n").between(1, SMALL_AT_MOST)).dropDuplicates(["node"]).select("n", F.explode(elements("shingles")).alias("shingle"))
    per_shingle = small.groupBy("shingle", "n").count()
    length = per_shingle.groupBy("shingle").agg(F.sum("count").alias("length"))
    sizes = {r["n"]: r for r in per_shingle.join(length, "shingle").groupBy("n").agg(F.sum("count").alias("entries"), F.sum(F.col("count") * F.col("length")).alias("scanned")).collect()}
    listing, scanning = [0.0], [0.0]
    for n in range(1, SMALL_AT_MOST + 1):
        row = sizes.get(n)
        subsets = sum(comb(n, needed_overlap(n + m, percent)) for m in partner_sizes(n, percent) if m)
        listing.append(row["entries"] / n * subsets if row else 0.0)
        scanning.append(row["scanned"] / n * prefix_length(n, percent) if row else 0.0)
    return min(range(SMALL_AT_MOST + 1), key=lambda b: (sum(listing[: b + 1]) + sum(scanning[b + 1 :]), b))


def linked(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs whose whole sets are alike enough. Bitmaps first rule out pairs that can't be; whole sets are compared for the rest."""

    @F.pandas_udf(BooleanType())
    def possible(n: pd.Series, m: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([2 * percent * (i + j) <= (100 + percent) * (i + j - least_difference(x, y)) for i, j, x, y in zip(n, m, a, b)], dtype=bool)

    @F.pandas_udf(BooleanType())
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        rows = []
        for x, y in zip(a, b):
            both = np.sort(np.concatenate([unpacked(x), unpacked(y)]))
            common = int((both[1:] == both[:-1]).sum())
            rows.append(100 * common >= percent * (len(both) - common))
        return pd.Series(rows, dtype=bool)

    bitmaps = _of_nodes(sets, pairs, "n", "parities")
    near = stored(
        pairs.join(bitmaps.toDF("a", "n", "x"), "a").join(bitmaps.toDF("b", "m", "y"), "b").where(possible("n", "m", "x", "y")).select("a", "b"), "set-pairs"
    )
    whole = _of_nodes(sets, near, "shingles")
    return near.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b").where(alike("x", "y")).select("a", "b")


def _of_nodes(sets: DataFrame, pairs: DataFrame, *columns: str) -> DataFrame:
    """One row for each node of the pairs, and some of others: a small map leaves out most nodes before they are shuffled."""
    slot = lambda node: F.pmod(node, F.lit(SLOTS))
    taken = np.zeros(SLOTS, bool)
    taken[pairs.select(slot(F.col("a")).alias("s")).union(pairs.select(slot(F.col("b")))).distinct().toPandas()["s"].to_numpy(np.int64)] = True
    slots = pairs.sparkSession.sparkContext.broadcast(np.packbits(taken))

    @F.pandas_udf(BooleanType())
    def wanted(at: pd.Series) -> pd.Series:
        return pd.Series(slots.value[at // 8] >> (7 - at % 8).astype(np.uint8) & 1 == 1)

    return sets.where(wanted(slot(F.col("node")))).select("node", *columns).dropDuplicates(["node"])


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, the size of its shingle set, and the smallest doc_id reachable over links."""
    sets = stored(docs.select("doc_id", shingled("text").alias("s")).select("doc_id", "s.*"), "shingle-sets")
    boundary = size_boundary(sets, percent)
    links = stored(subset_links(sets, boundary, percent), "set-links")

    by_reach = Window.partitionBy("shingle").orderBy(F.desc("most"), "node")
    least = F.min("n").over(by_reach.rowsBetween(Window.unboundedPreceding, -1))
    smallest = partner_sizes(boundary + 1, percent)[0]
    # Entries without a partner go: one before them has to be small enough and reach them, as the next has to if there is one after them.
    lists = stored(
        list_entries(sets, max(1, smallest), percent)
        .withColumn("before", F.lag("node").over(by_reach)).where("NOT before <=> node").drop("before")
        .select("*", least.alias("least"), F.lead("most").over(by_reach).alias("next"), F.first(F.struct("node", "n", "most")).over(by_reach).alias("hub"))
        .where("least <= most AND n <= hub.most OR n <= next").drop("least", "next"),
        "set-lists",
    )
    stars = stored(lists.where("hub.node <> node AND n <= hub.most AND hub.n <= most").select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct(), "set-pairs")
    links = stored(links.union(linked(stars, sets, percent)), "set-links")

    # What the hubs have not joined: members of one list that are still in different components.
    joined = components(links)
    in_list = Window.partitionBy("shingle")
    open_ = stored(
        lists.drop("hub").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        .select("*", F.min("component").over(in_list).alias("first"), F.max("component").over(in_list).alias("last")).where("first <> last").drop("first", "last"),
        "set-lists",
    )
    one, other = open_.alias("one"), open_.alias("other")
    met = F.expr("one.shingle = other.shingle AND one.component < other.component AND one.n <= other.most AND other.n <= one.most")
    rest = stored(one.join(other, met).select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct()
                  .join(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"), "set-pairs")
    more = stored(linked(rest, sets, percent), "set-links")
    if not more.isEmpty():
        joined = components(joined.toDF("a", "b").union(more))

    full = sets.where("n > 0")
    named = full.groupBy("node").agg(F.min("doc_id").alias("least")).join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    group = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = named.join(group, "component").select("node", "component_id")
    return (
        sets.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
        .join(of_node, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))


def drop_similar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group, the one with the smallest id; rows without an id can't be told apart and stay.

    An id can stand for several texts: documents are told apart by both.
    """
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "_text_hash"))
    kept = similar_groups(marked.select(row.alias("doc_id"), "text")).where("doc_id = component_id").select("doc_id.*").distinct()
    named = marked.join(kept, ["doc_id", "_text_hash"], "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
    return named.unionByName(docs.where("doc_id IS NULL"))
