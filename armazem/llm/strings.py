"""Remove byte strings that also stand in an earlier document, by sorting suffixes across the cluster.

Suffixes can only be compared where they meet, so they travel by an anchor: the
smallest hash of ANCHOR bytes inside a window of WINDOW bytes.  Equal windows have
equal anchors.  Neighbouring windows with one anchor form a piece of text.

Texts stay in blocks of about BLOCK_BYTES.  These send each other only what may match:

1. Texts that equal an earlier one go as a whole.
2. Each block lists its anchors, 32 bits each, and learns which stand in other
   documents too.  A chance agreement of these bits costs a comparison, no result.
3. Each block sends every different piece with such an anchor once.  The pieces of
   an anchor are put into suffix order by a difference cover, and neighbours there
   are compared byte by byte.
4. Blocks learn the earliest document of their pieces and cut their texts.

Pieces are combined within a block before they travel, so a passage in a third of
all documents costs no more than one in each block.  An anchor that leads very many
different pieces is split: its windows travel one by one, by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil, log2
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.corpus import mix, powers, read_table, text_bytes, whole_text
from armazem.llm.repeats import WINDOW, runs
from armazem.llm.suffixes import earlier_owner

BLOCK_BYTES = 4_000_000
#: Most windows in a piece; only periodic text reaches it.
PIECE = 64
#: An anchor that leads more pieces than this is split.
COMMON = 4096
#: Pieces are sorted in groups of whole anchors of about this size; with COMMON pieces more it stays below suffixes.MOST_VALUES.
SORTED_BYTES = 1_000_000
#: Bytes of text for each anchor, on average.
ANCHOR_SPACING = 13
#: About as many anchors are compared in one task.
BIN_ANCHORS = 2_000_000
#: Random values that stand for the bytes in hashes.
BYTES = np.random.Generator(np.random.PCG64(12)).integers(1, 1 << 63, 256, np.uint64)
NONE = np.empty(0, np.int64)


def _places(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of anchors: `bits` for the bin that compares them, and 32 to tell them apart there."""
    return (anchors >> np.uint64(32 - bits)).astype(np.int64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values stand in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def pieces(text: np.ndarray, bits: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content hash, first window and number of windows of each piece; single windows for `common` anchors."""
    units = BYTES[text]
    anchor, content, first, count = runs(units)
    most = np.where(_among(_places(anchor, bits), common), 1, PIECE)
    if not (count > most).any():
        return anchor, content, first, count
    parts = -(-count // most)
    run = np.repeat(np.arange(len(first)), parts)
    start = first[run] + (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)) * most[run]
    size = np.minimum(most[run], first[run] + count[run] - start)
    power, inverse = powers(len(units))
    prefix = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * power[: len(units)], out=prefix[1:])
    return anchor[run], mix((prefix[start + size + WINDOW - 1] - prefix[start]) * inverse[start] + size.astype(np.uint64)), start, size


def _contents(parts: tuple[bytes, ...]) -> list[int]:
    """The content hashes of pieces, as `pieces` gives them."""
    sizes = np.array([len(part) for part in parts])
    begins = np.cumsum(sizes) - sizes
    power, _ = powers(int(sizes.max()))
    units = BYTES[np.frombuffer(b"".join(parts), np.uint8)] * power[np.arange(sizes.sum()) - np.repeat(begins, sizes)]
    return mix(np.add.reduceat(units, begins) + (sizes - WINDOW + 1).astype(np.uint64)).view(np.int64).tolist()


def _block_pieces(docs: pa.Table, skip: set, bits: int, common: np.ndarray) -> Iterator[tuple[int, np.ndarray, tuple]]:
    """Documents of a block with their pieces, but for those to skip and those without an id."""
    for doc, text in zip(docs["doc_id"].to_pylist(), text_bytes(docs["text"].combine_chunks()), strict=True):
        if doc is not None and doc not in skip and len(text) >= WINDOW:
            yield doc, text, pieces(text, bits, common)


def _list_anchors(bits: int):
    def find(docs: pa.Table) -> pa.Table:
        """The anchors of a block by bin: their last 32 bits, and the logarithm of their number of pieces, plus 128 if in several documents."""
        found = [(np.full(len(part[0]), doc), part[0], part[1]) for doc, _, part in _block_pieces(docs, set(), bits, NONE)]
        rows = []
        if found:
            owner, anchor, content = map(np.concatenate, zip(*found, strict=True))
            order = np.lexsort((content, anchor))
            owner, place, content = owner[order], _places(anchor[order], bits), content[order]
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            different = np.add.reduceat(np.append(True, (content[1:] != content[:-1]) | (place[1:] != place[:-1])).astype(np.int64), first)
            several = np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first)
            kinds = (np.ceil(np.log2(different)) + 128 * several).astype(np.uint8)
            place = place[first]
            edges = np.searchsorted(place, np.arange((1 << bits) + 1) << 32)
            rows = [(k, place[a:b].astype(np.uint32).tobytes(), kinds[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)) if a < b]
        return _table(rows, {"bin": pa.int32(), "keys": pa.binary(), "kinds": pa.binary()}, block=docs["block"][0])

    return find


def _compare_anchors(most_pieces: int):
    def compare(lists: pa.Table) -> pa.Table:
        """For each block, those of its anchors that stand in several documents, and those of them to split."""
        keys = [np.frombuffer(part, np.uint32) for part in lists["keys"].to_pylist()]
        kinds = np.frombuffer(b"".join(lists["kinds"].to_pylist()), np.uint8)
        _, at, blocks = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = (blocks > 1) | (np.bincount(at, kinds >> 7) > 0)
        common = shared & (np.bincount(at, np.exp2(kinds & 127)) > most_pieces)
        rows, done = [], 0
        for block, part in zip(lists["block"].to_pylist(), keys, strict=True):
            here = at[done : done + len(part)]
            done += len(part)
            if shared[here].any():
                rows.append((block, part[shared[here]].tobytes(), part[common[here]].tobytes()))
        return _table(rows, {"block": pa.int32(), "shared": pa.binary(), "common": pa.binary()}, bin=lists["bin"][0])

    return compare


def _table(rows: list[tuple], kinds: dict[str, pa.DataType], **same: pa.Scalar) -> pa.Table:
    """Columns from rows, after columns with one value."""
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True) if rows else [[]] * len(kinds), kinds.values(), strict=True)]
    return pa.table([pa.array([value.as_py()] * len(rows), value.type) for value in same.values()] + columns, names=[*same, *kinds])


def _known_places(notes: pa.Table, column: str) -> np.ndarray:
    parts = [(place << 32) + np.frombuffer(keys, np.uint32).astype(np.int64) for place, keys in zip(notes["bin"].to_pylist(), notes[column].to_pylist(), strict=True) if keys]
    return np.sort(np.concatenate(parts)) if parts else NONE


def _copies(notes: pa.Table) -> set:
    return set(notes["copy"].drop_null().to_pylist())


def _send_pieces(bits: int):
    def find(docs: pa.Table, notes: pa.Table) -> pa.Table:
        """Each different piece of a block whose anchor is shared, with the first document that has it, and whether several have it."""
        shared, common = _known_places(notes, "shared"), _known_places(notes, "common")
        texts, found = [], []
        for doc, text, (anchor, content, start, count) in _block_pieces(docs, _copies(notes), bits, common):
            place = _places(anchor, bits)
            kept = np.flatnonzero(_among(place, shared))
            key = np.where(_among(place[kept], common), content[kept], anchor[kept])
            found.append((np.full(len(kept), doc), np.full(len(kept), len(texts)), key, content[kept], start[kept], count[kept]))
            texts.append(text)
        rows = []
        if found:
            owner, text, key, content, start, count = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(content, kind="stable")
            first = np.flatnonzero(np.append(True, content[order][1:] != content[order][:-1])) if len(order) else order
            if len(first):
                least, most = np.minimum.reduceat(owner[order], first), np.maximum.reduceat(owner[order], first)
                at = order[first]
                cuts = [texts[k][a:b].tobytes() for k, a, b in zip(text[at].tolist(), start[at].tolist(), (start[at] + count[at] + WINDOW - 1).tolist(), strict=True)]
                rows = list(zip(key[at].view(np.int64).tolist(), least.tolist(), (least < most).tolist(), cuts, strict=True))
        return _table(rows, {"key": pa.int64(), "least": pa.int64(), "several": pa.bool_(), "part": pa.binary()}, block=docs["block"][0] if len(docs) else notes["block"][0])

    return find


def _settle(rows: list[tuple]) -> list[pa.RecordBatch]:
    """Sort the suffixes of the pieces of some anchors; tell blocks which of their pieces an earlier document has.

    `first` is the earliest document with a piece: all later ones lose it.  That one loses the
    windows in `gone`, which earlier documents have in other pieces.
    """
    owners, leads = {}, {}
    for _, key, least, _, part in rows:
        if part not in owners:
            leads[key] = leads.get(key, 0) + 1
        owners[part] = min(least, owners.get(part, least))
    mixed = list({part: None for _, key, _, _, part in rows if leads.get(key, 0) > 1})
    spans = {}
    if mixed:
        sizes = np.array([len(part) for part in mixed])
        begins = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(begins, sizes)
        later = earlier_owner(np.frombuffer(b"".join(mixed), np.uint8), np.repeat(np.array([owners[part] for part in mixed]), sizes), place <= np.repeat(sizes, sizes) - WINDOW, WINDOW)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], later, [False]]).astype(np.int8)))
        for k, start, count in zip((np.searchsorted(begins, edges[::2], "right") - 1).tolist(), place[edges[::2]].tolist(), (edges[1::2] - edges[::2]).tolist(), strict=True):
            spans.setdefault(mixed[k], []).append({"start": start, "n": count})
    told = [(block, part, owners[part], spans.get(part)) for block, _, least, several, part in rows if several or least > owners[part] or part in spans]
    if not told:
        return []
    blocks, parts, firsts, gone = zip(*told, strict=True)
    kinds = {"block": pa.int32(), "content": pa.int64(), "first": pa.int64(), "gone": pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32())]))}
    return _table(list(zip(blocks, _contents(parts), firsts, gone, strict=True)), kinds).to_batches()


def _sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the pieces of whole anchors together; rows come ordered by key."""
    held, size = [], 0
    for _, group in groupby((row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)), itemgetter(1)):
        rows = list(group)
        more = sum(len(part) for part in {row[-1] for row in rows})
        if held and size + more > SORTED_BYTES:
            yield from _settle(held)
            held, size = [], 0
        held.extend(rows)
        size += more
    if held:
        yield from _settle(held)


def _cut_texts(bits: int):
    def cut(docs: pa.Table, notes: pa.Table) -> pa.Table:
        """The texts of a block without what earlier documents have."""
        copies, common = _copies(notes), _known_places(notes, "common")
        told = notes.filter(pc.is_valid(notes["content"])).sort_by("content")
        contents, firsts, spans = told["content"].to_numpy(), told["first"].to_numpy(), told["gone"]
        rows = []
        for doc, text in zip(docs["doc_id"].to_pylist(), text_bytes(docs["text"].combine_chunks()), strict=True):
            change = np.zeros(len(text) + 1, np.int64)
            if doc in copies:
                change[0] = 1
            elif doc is not None and len(text) >= WINDOW and len(contents):
                _, content, start, count = pieces(text, bits, common)
                content = content.view(np.int64)
                known = np.flatnonzero(_among(content, contents))
                at = np.searchsorted(contents, content[known])
                later = known[firsts[at] < doc]
                np.add.at(change, start[later], 1)
                np.add.at(change, start[later] + count[later] + WINDOW - 1, -1)
                own = firsts[at] == doc
                for piece, k in zip(known[own].tolist(), at[own].tolist(), strict=True):
                    for span in spans[k].as_py() or ():
                        change[start[piece] + span["start"]] += 1
                        change[start[piece] + span["start"] + span["n"] + WINDOW - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            rows.append((doc, len(text), int(gone.sum()), int(np.count_nonzero(np.diff(np.append(False, gone).astype(np.int8)) == 1)), text[~gone].tobytes()))
        return _table(rows, {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})

    return cut


def _later_copies(docs: DataFrame, block: Column) -> DataFrame:
    """Documents whose whole text an earlier one has."""
    prints = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW)).select("doc_id", F.unhex(F.sha2("text", 256)).alias("print"))
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    return prints.join(firsts, "print").where("doc_id > least").select(block.alias("block"), F.col("doc_id").alias("copy"))


def drop_repeated_bytes(docs: DataFrame, block_bytes: int = BLOCK_BYTES, most_pieces: int = COMMON) -> DataFrame:
    """Remove bytes inside 50-byte strings that also start in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept (binary:
    a cut may split a character), one row per row of `docs`.  Null texts count as empty;
    rows without a doc_id stay whole; rows that share a doc_id must share their text.
    The parameters change the spread of the work, not the result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = min(32, max(4, ceil(log2(max(1, size / ANCHOR_SPACING / BIN_ANCHORS)))))
    blocks = F.lit(max(1, ceil(size / block_bytes)))
    block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    texts = docs.select(F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), blocks).cast("int")).otherwise(block).alias("block"), "doc_id", "text").groupBy("block")
    copies = _later_copies(docs, block)
    lists = texts.applyInArrow(_list_anchors(bits), "block int, bin int, keys binary, kinds binary")
    shared = lists.groupBy("bin").applyInArrow(_compare_anchors(most_pieces), "bin int, block int, shared binary, common binary")
    sent = texts.cogroup(shared.unionByName(copies, allowMissingColumns=True).groupBy("block")).applyInArrow(_send_pieces(bits), "block int, key long, least long, several boolean, part binary")
    told = sent.repartition("key").sortWithinPartitions("key").mapInArrow(_sort_pieces, "block int, content long, first long, gone array<struct<start:int,n:int>>")
    split = shared.where("length(common) > 0").select("block", "bin", "common")
    notes = told.unionByName(copies, allowMissingColumns=True).unionByName(split, allowMissingColumns=True)
    return texts.cogroup(notes.groupBy("block")).applyInArrow(_cut_texts(bits), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes it keeps."""
    return drop_repeated_bytes(read_table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
