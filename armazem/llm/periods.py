"""Find periodic runs in texts: stretches in which a phrase repeats over and over.

A run is a maximal stretch of words with smallest period q that holds at least
LEAST_REPEATS periods and LEAST_WORDS words.  Runs of any period are found in one
pass for each doubling of the period, without trying every period:

* Short periods are scanned for directly, by comparing the text with itself
  shifted.
* For periods above g/2 and up to g, every window of g/2+1 places marks its
  smallest hash of g consecutive words.  Inside a run, windows one period apart
  hold the same words, so they mark places one period apart, and no equal hash
  lies between these.  So neighbours among equal marks give the period, and each
  such pair is extended, word by word, to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.corpus import mix, text_bytes, whole_text

LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Periods up to this are scanned for directly; a power of two.
SHORT = 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every `size` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def _marked(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places that are the smallest of some window."""
    least = _sliding(hashes, window, np.minimum)
    edge = np.zeros(window - 1, hashes.dtype)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), window, np.maximum) == hashes)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays are equal."""
    done, step = 0, 64
    size = min(len(a), len(b))
    while done < size:
        differs = a[done : min(done + step, size)] != b[done : min(done + step, size)]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, 2 * step
    return size


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of word numbers, ordered by start, then period."""
    count, found = len(words), {}

    def add(start: int, end: int, period: int) -> None:
        # Periods come in ascending order, so a stretch seen before has a smaller period.
        if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
            found.setdefault((start, end), period)

    for period in range(1, min(SHORT, count // LEAST_REPEATS) + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        long = edges[1::2] - edges[::2] >= max(LEAST_WORDS, LEAST_REPEATS * period) - period
        for start, end in zip(edges[::2][long].tolist(), edges[1::2][long].tolist(), strict=True):
            add(start, end + period, period)

    hashes, size = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while LEAST_REPEATS * (size // 2 + 1) <= count:
        if size > SHORT:
            places = _marked(hashes, size // 2 + 1)
            places = places[np.argsort(hashes[places], kind="stable")]
            period = np.diff(places)
            seeds = (hashes[places[1:]] == hashes[places[:-1]]) & (period > size // 2) & (period <= size)
            done = (0, 0)
            for lag, place in sorted(zip(period[seeds].tolist(), places[:-1][seeds].tolist(), strict=True)):
                if (lag, place) < done:
                    continue
                end = place + _agreeing(words[place:], words[place + lag :])
                start = place - _agreeing(words[:place][::-1], words[: place + lag][::-1])
                add(start, end + lag, lag)
                done = (lag, end)
        hashes = mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, runs, kept = [], [], []
        for text in text_bytes(batch.column(1)):
            words, numbers = text.tobytes().split(), {}
            n_words = len(words)
            found = find_runs(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words)))
            if found:
                change = np.zeros(len(words) + 1, np.int64)
                for start, length, period in found:
                    change[start + period] += 1
                    change[start + length] -= 1
                words = [word for word, covers in zip(words, np.cumsum(change).tolist()) if not covers]
            counts.append(n_words)
            runs.append([{"start": start, "length": length, "period": period} for start, length, period in found])
            kept.append(b" ".join(words).decode())
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, runs (start, length, period) and collapsed.

    Words are separated by ASCII white space and numbered from 0.  `collapsed` has,
    joined by one space, the words that no run repeats: of each run the first
    period stays.  Null, empty and blank texts have no words and no runs.  Other
    columns are ignored, repeated rows give repeated results, and an empty table
    gives no rows.
    """
    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(_describe, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string")


def summarise(found: DataFrame) -> DataFrame:
    """Per row of periodic_runs: the number of runs, the longest one, and digests of all runs and of what is left.

    Of equally long runs the first counts, then the one with the shorter period.
    """
    order = F.transform("runs", lambda run: F.struct((-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    longest, length = F.col("longest"), -F.col("longest.shorter")
    return found.withColumn("longest", F.array_min(order)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest["start"].alias("start"), length.alias("length"), longest["period"].alias("period"),
        F.floor(length * 1000 / longest["period"]).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
