"""Reading the corpus tables, and vectorised hashes of words and windows.

Texts reach Python workers as Arrow columns.  Words are hashed straight from
their UTF-8 bytes with polynomial (Rabin-Karp) sums modulo 2**64: the hash of
any stretch is a difference of two prefix sums, so no word string is built.
Such sums can agree for different texts of a thousand letters and more, so very
long words get a BLAKE2 hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20
LONG_WORD = 256
#: Fewer groups than HOT_GROUPS can hold over a HOT_GROUPS-th of all rows; the rows of each go to SALTS tasks.
HOT_GROUPS, SALTS = 1000, 64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder, which may be on any file system Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sized(rows: DataFrame, count: int, limit: int = 1_000_000) -> DataFrame:
    """Broadcast a table of a few ids a row if it has at most `limit` rows; else Spark shuffles it."""
    return F.broadcast(rows) if count <= limit else rows


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str = "inner") -> DataFrame:
    """Join `rows`, which have a doc_id, with the one row of their group; no task gets a large group whole.

    Column `size` of `groups` counts a group's rows and is dropped.  `groups` is read
    three times, so it should be stored.
    """
    groups = groups.withColumn("__large", F.col(size) * HOT_GROUPS > groups.select(F.sum(size)).scalar())
    large = F.broadcast(groups.where("__large").select(*keys, "__large"))
    salt = F.when(F.col("__large"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).otherwise(0)
    rows = rows.join(large, keys, "left").withColumn("__salt", salt).drop("__large")
    salts = F.sequence(F.lit(0), F.when(F.col("__large"), SALTS - 1).otherwise(0))
    return rows.join(groups.withColumn("__salt", F.explode(salts)).drop("__large", size), [*keys, "__salt"], how).drop("__salt")


def whole_text(column: str = "text"):
    """The text itself; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column; null gives no bytes."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1].tolist()
    data = np.frombuffer(data or b"", np.uint8)
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield data[start:end]


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from exponent 0."""
    with np.errstate(over="ignore"):
        tables = [np.full(size, value, np.uint64) for value in (BASE, pow(BASE, -1, 1 << 64))]
        for table in tables:
            table[0] = 1
            np.multiply.accumulate(table, out=table)
    return tables[0], tables[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(1 << 12, 1 << int(size).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of `size` values; none if there are fewer."""
    count = len(values) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    power, inverse = powers(len(values))
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=prefix[1:])
    return mix((prefix[size:] - prefix[:-size]) * inverse[:count])


class Words:
    """Finds and hashes words, given which of the 256 byte values belong to words."""

    def __init__(self, word_bytes: np.ndarray, fold_case: bool):
        self.word_bytes = word_bytes
        self.values = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, np.uint64)
        self.folded = np.arange(256, dtype=np.uint8)
        if fold_case:
            self.folded[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
            self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]

    def spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of every word, and the byte after its last."""
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = self.word_bytes[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word; long texts are summed block by block."""
        found = np.empty(len(starts), np.uint64)
        done = 0
        while done < len(starts):
            first = int(starts[done])
            upto = max(done + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
            block = self.values[data[first : int(ends[upto - 1])]]
            power, inverse = powers(len(block))
            prefix = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * power[: len(block)], out=prefix[1:])
            start, end = starts[done:upto] - first, ends[done:upto] - first
            found[done:upto] = mix((prefix[end] - prefix[start]) * inverse[start])
            done = upto
        for k in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
            word = self.folded[data[starts[k] : ends[k]]]
            found[k] = int.from_bytes(blake2b(word.tobytes(), digest_size=8).digest(), "little")
        return found


def spaced_words(fold_case: bool) -> Words:
    """Words as runs of anything but ASCII white space (space and U+0009 to U+000D)."""
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return Words(inside, fold_case)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of a pattern from left to right: an array of (start, end, value), counted in code points.

    `value` is the wanted group.  The pattern must not match an empty string.
    """
    found, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        first = done["at"] + F.length(part["gap"])
        last = first + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(first.alias("start"), last.alias("end"), part["value"].alias("value"))
        return F.struct(last.alias("at"), F.when(part["found"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], span)).alias("spans"))

    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(start["spans"])
