"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document's set is its distinct four-word shingles.  Its sketch has one value
for each of SKETCH_BINS coordinates: in every round all shingles are hashed into
the bins and a bin keeps its smallest value of the earliest round that reached
it; in the second half of the rounds each round serves one bin, so that every
coordinate is filled (the sketch of Dahlgaard, Knudsen and Thorup, 2017).  Bands
of four coordinates put similar documents into common buckets: at a similarity
of 0.8 all 32 bands miss a pair with a probability of 5e-8.

Buckets are never paired off in full.  Every member is checked against the
smallest document of its bucket; those that do not end up in that document's
component are then checked against the other members, block by block.  Each
check compares the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.components import connected_components
from armazem.llm.corpus import join_groups, mix, read_table, sized, spaced_words, text_bytes, whole_text, window_hashes
from armazem.session import work_root

SHINGLE_WORDS = 4
SKETCH_BINS = 128
BAND_ROWS = 4
#: A block of documents that are compared with each other holds about so many texts and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 400_000
#: Documents are linked if 100 * |A and B| >= PERCENT * |A or B|.
PERCENT = 80
LINKED = f"common * 100 >= union * {PERCENT}"

WORDS = spaced_words(fold_case=True)
SEEDS = mix(np.arange(1, 2 * SKETCH_BINS + 1, dtype=np.uint64))


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text of fewer words has one, an empty text none."""
    starts, ends = WORDS.spans(text)
    words = WORDS.hashes(text, starts, ends)
    if not len(words):
        return words
    shingles = np.sort(window_hashes(words, min(SHINGLE_WORDS, len(words))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def sketch(elements: np.ndarray) -> np.ndarray:
    """One value for each bin: the round in the top byte, the shingle's hash below."""
    bins = np.full(SKETCH_BINS, np.iinfo(np.uint64).max, np.uint64)
    together = max(1, 1024 // len(elements))
    for first in range(0, 2 * SKETCH_BINS, together):
        rounds = np.arange(first, min(first + together, 2 * SKETCH_BINS))
        hashes = mix(elements ^ SEEDS[rounds, None])
        place = np.where(rounds[:, None] < SKETCH_BINS, (hashes % np.uint64(SKETCH_BINS)).astype(np.int64), rounds[:, None] - SKETCH_BINS)
        np.minimum.at(bins, place.ravel(), ((rounds.astype(np.uint64)[:, None] << np.uint64(56)) | (hashes >> np.uint64(8))).ravel())
        if bins.max() >> np.uint64(56) < 2 * SKETCH_BINS - 1:
            break
    return bins


def bands(bins: np.ndarray) -> np.ndarray:
    """A bucket number for each band of a sketch."""
    keys = np.arange(SKETCH_BINS // BAND_ROWS, dtype=np.uint64)
    for row in bins.reshape(-1, BAND_ROWS).T:
        keys = mix(keys ^ row)
    return keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, buckets = [], [], []
        for text in text_bytes(batch.column(1)):
            elements = shingle_set(text)
            sizes.append(len(elements))
            keys.append(blake2b(elements.tobytes(), digest_size=16).digest())
            buckets.append(bands(sketch(elements)).view(np.int64) if len(elements) else None)
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "set_key", "buckets"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingle_set(text).tobytes() for text in text_bytes(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["doc_id", "shingles"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common, union = [], []
        for first, second in zip(batch.column(2), batch.column(3), strict=True):
            first, second = np.frombuffer(first.as_buffer(), np.uint64), np.frombuffer(second.as_buffer(), np.uint64)
            common.append(len(np.intersect1d(first, second, assume_unique=True)))
            union.append(len(first) + len(second) - common[-1])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(union, pa.int64())], names=["a", "b", "common", "union"])


def compare_pairs(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Sizes of the intersection and union of the full shingle sets of each pair (a, b)."""
    pairs = pairs.checkpoint()
    left = shingles.withColumnsRenamed({"doc_id": "a", "shingles": "set_a"}).join(sized(pairs, pairs.count()), "a")
    both = left.join(shingles.withColumnsRenamed({"doc_id": "b", "shingles": "set_b"}), "b")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(_compare, "a bigint, b bigint, common bigint, union bigint").checkpoint()


def near_groups(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id that links lead to.  Null texts count
    as empty; texts without words have no shingles and stand alone, and so do
    rows without a doc_id, whose component_id is null.  Repeated rows share a
    component and a fate.  Other columns are ignored.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select("doc_id", whole_text().alias("text"))
    described = docs.mapInArrow(_describe, "doc_id bigint, n bigint, set_key binary, buckets array<bigint>").checkpoint()
    # Sets with an equal cryptographic digest count as one document from here on, so groups of copies stay small.
    sets = described.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("buckets").alias("buckets"), F.count("*").alias("copies")
    )
    members = sets.where("doc_id is not null").select("doc_id", "n", F.explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(F.min(F.struct("doc_id", "n")).alias("pivot"), F.count("*").alias("members")).where("members > 1").checkpoint()
    inside = join_groups(members, pivots, ["bucket"], "members").where("doc_id != pivot.doc_id").select("bucket", "doc_id", "n", F.col("pivot.doc_id").alias("pivot"), F.col("pivot.n").alias("pivot_n")).checkpoint()
    ids = inside.select("doc_id").union(inside.select("pivot")).distinct().checkpoint()
    shingles = docs.join(sized(ids, ids.count()), "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_shingles, "doc_id bigint, shingles binary").checkpoint()

    first = inside.where(_alike("n", "pivot_n")).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    compared = compare_pairs(first, shingles)
    links = compared.where(LINKED).select("a", "b")
    parts = connected_components(links)
    more = _links_in_blocks(inside, parts, shingles)
    if not more.isEmpty():
        parts = connected_components(links.union(more))
    parts = sets.select("set_key", "doc_id", "copies").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    parts = parts.select("set_key", "copies", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    component = F.when(F.col("doc_id").isNull() | (F.col("n") == 0), F.col("doc_id")).otherwise(F.col("component"))
    return join_groups(described.select("doc_id", "n", "set_key"), parts, ["set_key"], "copies").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _alike(a: str, b: str) -> Column:
    """Sets of these sizes can be similar enough."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


def _links_in_blocks(inside: DataFrame, parts: DataFrame, shingles: DataFrame) -> DataFrame:
    """The links (a, b) that the comparison with the pivots left out.

    Such a link joins two members of one bucket, at least one of them outside
    the component of the bucket's pivot.  All buckets of one such component
    form a family; its outsiders are compared with all its members, both dealt
    into blocks, so that no task holds a large family and no pair becomes a row.
    """
    labels = parts.withColumnsRenamed({"node": "doc_id", "component": "part"})
    families = parts.withColumnsRenamed({"node": "pivot", "component": "family"})
    known = inside.select("doc_id", "n", "pivot").distinct().join(labels, "doc_id", "left").join(families, "pivot", "left")
    known = known.select(F.coalesce("family", "pivot").alias("family"), "doc_id", "n", F.coalesce("part", "doc_id").alias("part")).distinct().checkpoint()
    outside = F.col("part") != F.col("family")

    def blocks(chosen: Column) -> Column:
        docs, size = F.count(F.when(chosen, 1)), F.sum(F.when(chosen, F.col("n")))
        return F.greatest(F.ceil(docs / BLOCK_DOCS), F.ceil(size / BLOCK_SHINGLES)).cast("int")

    sizes = known.groupBy("family").agg(blocks(outside).alias("outside_blocks"), blocks(F.lit(True)).alias("blocks"), F.count("*").alias("members"))
    dealt = join_groups(known, sizes.where("members > 1 and outside_blocks > 0").checkpoint(), ["family"], "members")
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rows = dealt.where(outside).select("family", own("outside_blocks").alias("i"), every("blocks").alias("j"), "doc_id", "part", F.lit(True).alias("outsider"))
    rows = rows.union(dealt.select("family", every("outside_blocks").alias("i"), own("blocks").alias("j"), "doc_id", "part", F.lit(False).alias("outsider")))
    return rows.join(shingles, "doc_id").groupBy("family", "i", "j").applyInArrow(_link_block, "a bigint, b bigint").checkpoint()


def _link_block(block: pa.Table) -> pa.Table:
    """Links between outsiders and members of a block, as many as it takes to join their components."""
    outsider = block["outsider"].to_numpy()
    ids, part = block["doc_id"].to_numpy(), block["part"].to_numpy().copy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]]
    lengths = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), lengths)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    common = np.zeros((outsider.sum(), (~outsider).sum()), np.float32)
    for first in range(0, int(codes[-1]) + 1, 8192):
        lo, hi = np.searchsorted(codes, [first, first + 8192])
        present = np.zeros((len(sets), 8192), np.float32)
        present[rows[lo:hi], codes[lo:hi] - first] = 1
        common += present[outsider] @ present[~outsider].T
    union = lengths[outsider][:, None] + lengths[~outsider] - common
    linked = common * 100 >= union * PERCENT
    members, links = np.flatnonzero(~outsider), []
    for i, near in zip(np.flatnonzero(outsider), linked, strict=True):
        near = members[near]
        joined, first = np.unique(part[near], return_index=True)
        links += [(ids[i], ids[j]) for j in near[first[joined != part[i]]]]
        part[np.isin(part, joined)] = part[i]
    x, y = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.maximum(x, y), "b": np.minimum(x, y)})


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; rows keep all their columns."""
    gone = near_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_groups(read_table(spark, folder, "documents"))
