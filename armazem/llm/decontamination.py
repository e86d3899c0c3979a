"""Benchmark decontamination: find test passages inside training documents.

Test items become windows of ten normalised words (shorter items are one
window).  A fixed-size bit table of their hashes rides along with the scan and
discards nearly every document window in place; the few left are compared word
for word with the items' windows, which are broadcast when their size is known
to be small and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.corpus import read_table, whole_text

WINDOW_WORDS = 10
#: Item windows are broadcast up to this many characters in all.
BROADCAST_CHARS = 32_000_000
#: Longs in the bit table: 2**15 hold two million bits in 256 kB, whatever the items' number.
TABLE_LONGS = 1 << 15
#: Everything in ASCII but digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; the built-in lower() does just that to plain ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def normal_words(text: Column) -> Column:
    """Runs of a-z, 0-9 and non-ASCII characters, after folding A-Z."""
    return F.transform(F.filter(F.split(text, NOT_WORD), lambda w: w != ""), fold_ascii)


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct (item_id, size, window): the windows of each item that has an id and words."""
    words = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), normal_words(whole_text()).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    windows = F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " "))
    return words.select("item_id", size.alias("size"), F.explode(windows).alias("window")).distinct()


def _gram(size: int) -> tuple[int, int]:
    """Length of the probed grams and their spacing: one lies in every window of `size` words."""
    length = (size + 1) // 2
    return length, size - length + 1


def _bit(words: Column, start, length: int) -> Column:
    return F.pmod(F.xxhash64(F.slice(words, start, F.lit(length))), F.lit(TABLE_LONGS * 64))


def _bit_table(windows: DataFrame, sizes: list[int]) -> Column:
    """The grams of all windows as a constant bit table; at most TABLE_LONGS rows are collected."""
    words = F.split("window", " ")

    def grams_of(size: int) -> Column:
        length, spacing = _gram(size)
        return F.when(F.col("size") == size, F.transform(F.sequence(F.lit(1), F.lit(spacing)), lambda s: _bit(words, s, length)))

    grams = F.coalesce(*[grams_of(size) for size in sizes])
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 64).cast("int"))
    bits = windows.select(F.explode(grams).alias("bit")).groupBy((F.col("bit") / 64).cast("int").alias("slot")).agg(F.bit_or(one).alias("bits"))
    table = [0] * TABLE_LONGS
    for row in bits.collect():
        table[row.slot] = row.bits
    return F.from_json(F.lit(str(table)), "array<bigint>")


def find_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Scan `docs` for item windows: doc_id, text_key, n_words, start, size, item_id.

    A row for each occurrence and item, and at least one row, perhaps with a
    null item_id, for each row of `docs`.  text_key is a hash of the text that
    tells rows with the same or no doc_id apart.
    """
    windows = item_windows(benchmark)
    totals = windows.groupBy("size").agg(F.sum(F.length("window")).alias("chars")).collect()
    small = sum(row.chars for row in totals) <= BROADCAST_CHARS
    sizes = sorted(row["size"] for row in totals)
    words = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"), normal_words(whole_text()).alias("words"))
    n = F.size("words")

    def candidates(size: int, table: Column) -> Column:
        """Windows around the probed grams that the table lists, with their start and text."""
        length, spacing = _gram(size)
        probes = F.when(n >= size, F.sequence(F.lit(1), n - length + 1, F.lit(spacing)))
        # Bit number and position share a long, so that each gram is hashed once.
        keyed = F.transform(probes, lambda s: _bit(F.col("words"), s, length) * (1 << 32) + s)
        listed = F.filter(keyed, lambda x: F.getbit(F.get(table, F.shiftright(x, 38).cast("int")), F.shiftright(x, 32).bitwiseAND(63).cast("int")) == 1)
        place = lambda x: x.bitwiseAND((1 << 32) - 1).cast("int")
        starts = F.flatten(F.transform(listed, lambda x: F.sequence(F.greatest(F.lit(1), place(x) - spacing + 1), F.least(place(x), n - size + 1))))
        found = F.transform(starts, lambda i: F.struct((i - 1).alias("start"), F.lit(size).alias("size"), F.array_join(F.slice("words", i, F.lit(size)), " ").alias("window")))
        return F.coalesce(found, none)

    none = F.array().cast("array<struct<start:int,size:int,window:string>>")
    table = _bit_table(windows, sizes) if sizes else None
    near = words.select("doc_id", "text_key", n.alias("n_words"), F.explode_outer(F.concat(none, *[candidates(size, table) for size in sizes])).alias("near"))
    items = windows.select("item_id", "window")
    return near.select("doc_id", "text_key", "n_words", "near.*").join(F.broadcast(items) if small else items, "window", "left").drop("window")


def measure_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit (words inside a test passage), n_items, items_sha256, contaminated.

    Null and empty texts have no words and are clean; items without an id or
    words match nothing, and an empty benchmark leaves every document clean.
    Rows equal in doc_id and text are reported once; other columns are ignored.
    """
    span = F.when(F.col("item_id").isNotNull(), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    found = find_hits(docs, benchmark).groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda a, s: F.struct((a.words + s.end - F.greatest(s.start, F.least(a.reach, s.end))).alias("words"), F.greatest(a.reach, s.end).alias("reach")),
        lambda a: a.words.cast("bigint"),
    )
    return found.select(
        "doc_id", "text_key", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove the documents that contain a test passage; the others stay as they are."""
    leaks = find_hits(docs, benchmark).where("item_id is not null").select(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == leaks["leak_key"])
    return docs.join(leaks, same, "left_anti")


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words that lie inside test passages, and whose they are."""
    return measure_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")
