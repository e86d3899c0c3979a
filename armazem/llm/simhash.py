"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits, each the majority vote of the document's three-word
shingles.  Documents are linked if their fingerprints differ in at most
MOST_BITS bits.  All such links are found, without comparing all pairs:

* Two fingerprints that differ in three bits agree on one of four parts.  So
  every fingerprint goes to four groups, each of fingerprints that agree on a
  masked pattern.  A group too large for one task is split in the same way by
  its free bits, until all groups fit.
* In a group, fingerprints are sorted by Gray rank, where neighbours differ in
  few bits, and eight neighbours at a time share a node that holds the bits
  common to all of them.  A search goes down from the root, adds up differences
  and drops a node with all below it when they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from armazem.llm.components import connected_components
from armazem.llm.corpus import read_table, sized, text_bytes, whole_text
from armazem.session import work_root

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
#: Fingerprints of one group that are indexed together at most.
GROUP_SIZE = 1 << 16
#: Children of an index node.
FANOUT = 8
#: Pairs of a fingerprint and a node that one step of a search may hold, about.
STEP = 4_000_000
#: A key is common if it holds more than one in so many rows; so there are fewer common keys than this.
COMMON = 5_000


def fingerprint(text: bytes) -> int:
    """The majority of each bit over the hashes of all shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size, spaced = min(SHINGLE_WORDS, len(words)), b" ".join(words)
    edges = list(accumulate((len(word) + 1 for word in words), initial=0))
    hashes = np.fromiter((xxh64_intdigest(spaced[a : b - 1], SEED) for a, b in zip(edges, edges[size:])), np.uint64)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        block = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.tobytes()) for text in text_bytes(batch.column(1))], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Places of bit patterns in the reflected Gray code, whose neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


class GrayIndex:
    """Indexes the fingerprints of some groups; `prints` and `group` are in the order of its leaves."""

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        order = np.lexsort((gray_rank(prints), group))
        self.group, self.prints = group[order], prints[order]
        #: From the leaves up: the first child of each node, its ones, and the bits it shares that no node above does.
        self.levels = []
        owner, ones, zeros = self.group, self.prints, ~self.prints
        first = np.arange(len(prints) + 1)
        while True:
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            shared = ones | zeros
            if len(starts) == len(owner):
                self.levels.append((first, ones, shared))
                break
            place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
            heads = np.flatnonzero(place % FANOUT == 0)
            up_ones, up_zeros = np.bitwise_and.reduceat(ones, heads), np.bitwise_and.reduceat(zeros, heads)
            above = np.repeat(up_ones | up_zeros, np.diff(np.append(heads, len(owner))))
            self.levels.append((first, ones, shared & ~above))
            first, owner, ones, zeros = np.append(heads, len(owner)), owner[heads], up_ones, up_zeros

    def near(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (leaf, later leaf) of the same group that differ in few bits, for the leaves `wanted`."""
        roots = np.cumsum(np.append(0, self.group[1:] != self.group[:-1]))
        leaf, node, differences = wanted, roots[wanted], np.zeros(len(wanted), np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            first, ones, own = self.levels[depth]
            differences = differences + np.bitwise_count((self.prints[leaf] ^ ones[node]) & own[node])
            close = differences <= MOST_BITS
            leaf, node, differences = leaf[close], node[close], differences[close]
            if depth:
                count = first[node + 1] - first[node]
                child = np.repeat(first[node] - np.cumsum(count) + count, count) + np.arange(count.sum())
                leaf, node, differences = np.repeat(leaf, count), child, np.repeat(differences, count)
        return leaf[node > leaf], node[node > leaf]


def _join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of a and b; every member of a set points to its least."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _link(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Links that connect the near fingerprints of each group: at most one for a fingerprint."""
    index = GrayIndex(group, prints)
    root = np.arange(len(prints))
    together = max(16, STEP // int(np.unique(group, return_counts=True)[1].max()))
    for first in range(0, len(prints), together):
        root = _join_up(root, *index.near(np.arange(first, min(first + together, len(prints)))))
    linked = np.flatnonzero(root != np.arange(len(root)))
    ends = (index.prints[linked].view(np.int64), index.prints[root[linked]].view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link whole groups, some at a time; rows (mask, pattern, print) come sorted by group."""
    held = np.empty((3, 0), np.int64)
    for batch in batches:
        held = np.hstack([held, [column.to_numpy() for column in batch.columns]])
        if held.shape[1] > 4 * GROUP_SIZE:
            open_group = (held[:2] == held[:2, -1:]).all(axis=0)
            if not open_group.all():
                yield _link(_numbered(held[:, ~open_group]), held[2, ~open_group].view(np.uint64))
                held = held[:, open_group]
    if held.shape[1]:
        yield _link(_numbered(held), held[2].view(np.uint64))


def _numbered(rows: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(False, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))


def finer_masks(mask: int) -> list[int]:
    """The mask with each of MOST_BITS + 1 parts of its free bits added."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << int(bit) for bit in part) for part in np.array_split(free, MOST_BITS + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints which differ in few bits, from distinct ones in `print`."""
    spark = prints.sparkSession
    masks, rows, links = [0], prints.select("print", F.lit(0).cast("bigint").alias("mask")), None
    while True:
        finer = {mask: finer_masks(mask) for mask in masks}
        table = spark.createDataFrame([(_signed(a), _signed(b)) for a, bs in finer.items() for b in bs], "mask bigint, finer bigint")
        rows = rows.join(F.broadcast(table), "mask").select(F.col("finer").alias("mask"), F.col("finer").bitwiseAND(F.col("print")).alias("pattern"), "print")
        large = rows.groupBy("mask", "pattern").count().where(F.col("count") > GROUP_SIZE).select("mask", "pattern").checkpoint()
        n_large = large.count()
        fit = rows.join(sized(large, n_large), ["mask", "pattern"], "left_anti") if n_large else rows
        found = fit.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern").mapInArrow(_link_groups, "a bigint, b bigint")
        links = found if links is None else links.union(found)
        if not n_large:
            return links
        masks = [mask for some in finer.values() for mask in some]
        rows = rows.join(sized(large, n_large), ["mask", "pattern"], "left_semi").select("print", "mask").checkpoint()


def join_common(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Join rows with the one row of `table` for their key, where `count` tells how many rows share it.

    The few keys that hold many rows are broadcast, so no task gets all rows of one.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    common = F.col(count) * COMMON > total
    often = F.broadcast(table.where(common))
    seldom = rows.join(often.select(key), key, "left_anti").join(table.where(~common), key)
    return rows.join(often, key).unionByName(seldom)


def near_fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that links lead to.  Null texts count as
    empty; texts without words have the fingerprint zero and are linked like any
    other.  Rows without a doc_id take part, but never name a component; repeated
    rows share theirs.  Other columns are ignored, and an empty table gives no rows.
    """
    work_root(docs.sparkSession)
    rows = docs.select("doc_id", whole_text().alias("text")).mapInArrow(_fingerprints, "doc_id bigint, print bigint").checkpoint()
    known = rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    parts = connected_components(near_links(known)).select(F.col("node").alias("print"), "component")
    known = known.join(parts, "print", "left").select("print", "first", "copies", F.coalesce("component", "print").alias("part")).checkpoint()
    least = known.groupBy("part").agg(F.min("first").alias("component_id"), F.count("*").alias("members")).checkpoint()
    classes = join_common(known, least, "part", "members").select("print", "copies", "component_id").checkpoint()
    return join_common(rows, classes, "print", "copies").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group it belongs to."""
    return near_fingerprints(read_table(spark, folder, "documents"))
