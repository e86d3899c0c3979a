"""Remove passages that also stand in an earlier document.

Texts are sequences of units, here words.  Every window of WINDOW units gets
a Rabin-Karp hash; a unit goes if a window that covers it also starts in a
document with a smaller doc_id.  Two exact steps keep the counting small:

* Windows that share their smallest half-window hash, their anchor, form a run.
  Equal windows have equal anchors, so a window can only repeat if its anchor
  does.  Runs with the same content are counted first; all but the earliest
  document's go as a whole.
* Single windows are compared only for the earliest runs whose anchor also leads
  runs of other content, which is where repeated passages begin and end.

What is counted is combined before it is shuffled, so a passage that stands in a
third of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.corpus import mix, powers, read_table, spaced_words, text_bytes, whole_text, window_hashes
from armazem.session import work_root

WINDOW = 50
ANCHOR = 25
#: Stands for a missing doc_id.
NO_ID = -(1 << 63)
WORDS = spaced_words(fold_case=False)
Units = Callable[[np.ndarray], np.ndarray]


def word_units(text: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, split at ASCII white space."""
    return WORDS.hashes(text, *WORDS.spans(text))


def runs(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content hash, first window and number of windows of each run."""
    count = len(units) - WINDOW + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32)
    least, width = window_hashes(units, ANCHOR), 1
    while width < WINDOW - ANCHOR + 1:
        shift = min(width, WINDOW - ANCHOR + 1 - width)
        least = np.minimum(least[:-shift], least[shift:])
        width += shift
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], count)
    power, inverse = powers(len(units))
    prefix = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * power[: len(units)], out=prefix[1:])
    content = mix((prefix[last + WINDOW - 1] - prefix[first]) * inverse[first] + (last - first).astype(np.uint64))
    return least[first], content, first.astype(np.int32), (last - first).astype(np.int32)


def _find_runs(units: Units):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = [runs(units(text)) for text in text_bytes(part.column(1))]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found])))
                anchor, content, start, count = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (anchor.view(np.int64), content.view(np.int64), start, count))], names=["doc_id", "anchor", "content", "start", "n"])

    return find


def _find_windows(units: Units):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(batch.column(0), text_bytes(batch.column(1)), batch.column(2), strict=True):
                start, count = (wanted.values.field(name).to_numpy() for name in ("start", "n"))
                places = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                hashes = window_hashes(units(text), WINDOW)
                places = np.unique(places[places < len(hashes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), doc.as_py())), pa.array(hashes[places].view(np.int64)), pa.array(places)], names=["doc_id", "window", "start"])

    return find


def _shared_runs(docs: DataFrame, units: Units) -> DataFrame:
    """Runs whose anchor stands in several documents: doc_id, anchor, start and n.

    `first` is the earliest document with the same run, and `split` tells whether the
    anchor leads runs of other content.
    """
    found = docs.where(F.col("doc_id") != NO_ID).mapInArrow(_find_runs(units), "doc_id bigint, anchor bigint, content bigint, start int, n int")
    firsts = found.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    anchors = firsts.groupBy("anchor").agg((F.count("*") > 1).alias("split"), F.min("first").alias("least"), F.max("last").alias("most"))
    anchors = anchors.where("least < most").select("anchor", "split")
    return found.join(firsts.join(anchors, "anchor").select("anchor", "content", "first", "split"), ["anchor", "content"])


def _count_windows(docs: DataFrame, units: Units) -> DataFrame:
    """Windows of the `open` runs that an earlier document has too: doc_id and span."""
    windows = docs.mapInArrow(_find_windows(units), "doc_id bigint, window bigint, start int")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("window", "first")
    return windows.join(earliest, "window").where("doc_id > first").select("doc_id", F.struct("start", F.lit(1).alias("n")).alias("span"))


def repeated_windows(docs: DataFrame, units: Units) -> DataFrame:
    """Windows that start in an earlier document too: doc_id and gone, an array of (start, n) runs of windows.

    Documents without any are left out, and so are rows without a doc_id.
    """
    work_root(docs.sparkSession)
    docs = _keyed(docs)
    span = F.struct("start", "n")
    marks = _shared_runs(docs, units).groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("doc_id") > F.col("first"), span)).alias("gone"), F.collect_list(F.when((F.col("doc_id") == F.col("first")) & F.col("split"), span)).alias("open")
    ).checkpoint()
    later = _count_windows(docs.join(marks.where("size(open) > 0").select("doc_id", "open"), "doc_id"), units)
    spans = marks.select("doc_id", F.explode("gone").alias("span")).union(later)
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("gone"))


def covered(size: int, gone: pa.Scalar) -> np.ndarray:
    """Which of a text's units lie in the windows that are gone."""
    change = np.zeros(size + 1, np.int64)
    if gone.is_valid:
        start, count = (gone.values.field(name).to_numpy() for name in ("start", "n"))
        np.add.at(change, np.minimum(start, size), 1)
        np.add.at(change, np.minimum(start + count + WINDOW - 1, size), -1)
    return np.cumsum(change[:-1]) > 0


def _strip_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, gone in zip(text_bytes(batch.column(1)), batch.column(2), strict=True):
            words = text.tobytes().split()
            drop = covered(len(words), gone)
            rows.append((len(words), int(drop.sum()), b" ".join([word for word, lost in zip(words, drop.tolist(), strict=True) if not lost] if drop.any() else words).decode()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(list(x), kind) for x, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]], names=["doc_id", "n_words", "n_removed", "kept"])


def _keyed(docs: DataFrame) -> DataFrame:
    """Ids and texts without nulls, so that all joins with the texts share one shuffle of them."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), whole_text().alias("text"))


def _with_gone(docs: DataFrame, gone: DataFrame) -> DataFrame:
    rows = _keyed(docs).join(gone, "doc_id", "left")
    return rows.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "text", "gone")


def drop_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove words inside 50-word windows that also start in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept (the other words joined by one
    space), one row per row of `docs`.  Null texts count as empty; rows without
    a doc_id stay whole; rows that share a doc_id must share their text.
    """
    return _with_gone(docs, repeated_windows(docs, word_units)).mapInArrow(_strip_words, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def run_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words it keeps."""
    return drop_repeated_words(read_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
