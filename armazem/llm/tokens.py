"""Byte-level BPE: texts to token ids and back, exactly as the vocabulary's merges say.

Pieces between spaces are counted over the whole corpus and the words of the most frequent ones are encoded
once and compiled into an automaton (see automaton.py), which executors fetch as
a file and memory-map.  Words it lacks are merged on the spot, so the lexicon
changes the speed and never the result.
"""

from __future__ import annotations

import heapq
import json
import mmap
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.automaton import Lexicon, compile_lexicon
from armazem.llm.corpus import mix, read_table, whole_text
from armazem.session import new_run_folder

#: A piece is frequent if it makes up at least one part in so many of the corpus; there cannot be more such pieces.
LEXICON_PIECES = 50_000
#: Words, and pieces of text, whose ids a Python worker remembers; it meets frequent ones early.
REMEMBERED_WORDS = 250_000
#: How byte-level BPE cuts a text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
OUTPUT_DOCS = 500
#: Above every merge's rank.
NO_MERGE = 1 << 30


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable Latin-1 ones for themselves, then U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.tokens = [b""] * (1 + max([*ids.values(), *[x["id"] for x in spec["added_tokens"]]]))
        for token, number in ids.items():
            self.tokens[number] = bytes(letters[c] for c in token)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.bytes = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}

    def merge(self, word: bytes) -> list[int]:
        """Apply the merges to a word, lowest rank first and leftmost among equals."""
        ids = [self.bytes[byte] for byte in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            _, merged, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (ids[left], ids[right]) in self.merges:
                    heapq.heappush(queue, (*self.merges[ids[left], ids[right]], left, (ids[left], ids[right])))
        return [x for x in ids if x >= 0]


class MergeTable:
    """Merges looked up for many pairs at once, in a table of hashed slots with a few places each."""

    SLOTS = 1 << 20

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        pairs = np.array([(a << 32 | b, rank, merged) for (a, b), (rank, merged) in merges.items()], np.int64).reshape(-1, 3)
        slots = self.slot(pairs[:, 0])
        order = np.argsort(slots, kind="stable")
        slots, pairs = slots[order], pairs[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        self.places = np.full((int(place.max(initial=0)) + 1, self.SLOTS), len(pairs), np.int32)
        self.places[place, slots] = np.arange(len(pairs))
        self.pairs = np.vstack([pairs, [[-1, NO_MERGE, -1]]])

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) % np.uint64(self.SLOTS)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair, as its rank and the new token packed into one number that orders by rank."""
        keys = left << 32 | right
        slots, found = self.slot(keys), np.full(len(keys), NO_MERGE << 20)
        for places in self.places:
            entry = self.pairs[places[slots]]
            found = np.where(entry[:, 0] == keys, entry[:, 1] << 20 | entry[:, 2], found)
        return found


def merge_many(table: MergeTable, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Vocabulary.merge for many short words: rows of byte ids.  Returns packed ids."""
    count, width = ids.shape
    ids = np.where(np.arange(width) < lengths[:, None], ids, -1).astype(np.int64)
    after, before = np.tile(np.arange(1, width + 1), (count, 1)), np.tile(np.arange(-1, width - 1), (count, 1))
    best = np.full((count, width), NO_MERGE << 20)
    row, i = np.nonzero(np.arange(1, width + 1) < lengths[:, None])
    best[row, i] = table.find(ids[row, i], ids[row, i + 1])
    rows = np.arange(count)
    while len(rows):
        i = best[rows].argmin(axis=1)
        merge = best[rows, i]
        going = merge < NO_MERGE << 20
        rows, i, merge = rows[going], i[going], merge[going]
        j = after[rows, i]
        ids[rows, i], ids[rows, j] = merge & 0xFFFFF, -1
        best[rows, j] = best[rows, i] = NO_MERGE << 20
        after[rows, i] = follow = after[rows, j]
        more = follow < lengths[rows]
        r, a, b = rows[more], i[more], follow[more]
        before[r, b] = a
        best[r, a] = table.find(ids[r, a], ids[r, b])
        led = before[rows, i] >= 0
        r, a, b = rows[led], before[rows, i][led], i[led]
        best[r, a] = table.find(ids[r, a], ids[r, b])
    kept = ids >= 0
    ends = np.cumsum(kept.sum(axis=1) * 4).tolist()
    packed = ids[kept].astype("<u4").tobytes()
    return [packed[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts to packed ids (little-endian 32-bit) and remembers the words it met.

    A space that follows or precedes anything but white space always begins a
    new word, so texts are split at spaces and each distinct piece is cut into
    words once.  New words go to the lexicon, and to the merges if it lacks them.
    """

    SHORT = 24

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.table, self.bytes = MergeTable(vocabulary.merges), np.array(vocabulary.bytes)
        self.cut = regex.compile(WORD).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self.loose_space = re.compile(r"\s (?:\s|\Z)").search
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Find the ids of new words."""
        data = [word.encode() for word in words]
        long = [i for i, word in enumerate(data) if len(word) > self.SHORT]
        self.words.update((words[i], np.array(self.vocabulary.merge(data[i]), "<u4").tobytes()) for i in long)
        short = [i for i, word in enumerate(data) if len(word) <= self.SHORT]
        rows = np.frombuffer(b"".join(data[i].ljust(self.SHORT, b"\0") for i in short), np.uint8).reshape(-1, self.SHORT)
        lengths = np.array([len(data[i]) for i in short], np.int64)
        found = self.lexicon.find(rows, lengths) if self.lexicon else [None] * len(short)
        new = [k for k, output in enumerate(found) if output is None]
        self.words.update((words[i], output) for i, output in zip(short, found, strict=True) if output is not None)
        self.words.update(zip([words[short[k]] for k in new], merge_many(self.table, self.bytes[rows[new]], lengths[new]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text; special tokens written out in a text count as such."""
        plans, words, pieces = [], set(), set()
        for text in texts:
            plan = []
            for i, part in enumerate(self.special.split(text) if self.special else [text]):
                if i % 2:
                    plan.append(({part: np.array([self.vocabulary.special[part]], "<u4").tobytes()}, [part]))
                    continue
                first, *rest = [part] if self.loose_space(part) else part.split(" ")
                plan += [(self.words, self.cut(first)), (self.pieces, rest)]
                words.update(plan[-2][1])
                pieces.update(rest)
            plans.append(plan)
        cut = {piece: self.cut(" " + piece) for piece in pieces - self.pieces.keys()}
        new = list(words.union(*cut.values()) - self.words.keys())
        self.learn(new)
        self.pieces.update((piece, b"".join(map(self.words.__getitem__, parts))) for piece, parts in cut.items())
        packed = [b"".join([b"".join(map(known.__getitem__, parts)) for known, parts in plan]) for plan in plans]
        for known, added in ((self.words, new), (self.pieces, cut)):
            if len(known) > REMEMBERED_WORDS:
                for word in added:
                    del known[word]
        return packed

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def count_pieces(docs: DataFrame) -> DataFrame:
    """How often each piece between spaces occurs in the whole corpus: piece, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(text.as_py().split(" "))
                if len(found) > REMEMBERED_WORDS:
                    yield pa.RecordBatch.from_pydict({"piece": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["piece", "n"])

    return docs.select(whole_text()).mapInArrow(count, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))


def publish_lexicon(docs: DataFrame, vocabulary: Vocabulary) -> str:
    """Compile the corpus's most frequent words and hand the file to all executors; returns its name."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    often = (F.octet_length("piece") + 1) * F.col("n") * LEXICON_PIECES >= size
    frequent = count_pieces(docs).where(often & (F.length("piece") <= Encoder.SHORT)).collect()
    words = sorted({word.encode() for row in frequent for word in regex.findall(WORD, f" {row.piece}")})
    data = compile_lexicon((word, np.array(vocabulary.merge(word), "<u4").tobytes()) for word in words)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(new_run_folder(spark, "lexicon"), name)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(path)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def tokenize(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode each text and decode it again: doc_id, n_tokens, ids, decoded and exact, one row per row of `docs`.

    `ids` holds packed little-endian 32-bit ids; `exact` tells whether they decode to the text.  Null texts count as empty and
    have no ids; other columns are ignored.
    """
    vocabulary = Vocabulary(vocabulary_file)
    name = publish_lexicon(docs, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            encoder = Encoder(shared.value, Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)))
        for batch in batches:
            for first in range(0, len(batch), OUTPUT_DOCS):
                part = batch.slice(first, OUTPUT_DOCS)
                texts = part.column(1).to_pylist()
                ids = encoder.encode(texts)
                decoded = [encoder.decode(packed) for packed in ids]
                columns = [part.column(0), pa.array([len(packed) // 4 for packed in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                exact = pa.array([text == again for text, again in zip(texts, decoded, strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays([*columns, exact], names=["doc_id", "n_tokens", "ids", "decoded", "exact"])

    return docs.select("doc_id", whole_text()).mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary, decoded string, exact boolean")


def run_token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = tokenize(read_table(spark, folder, "documents"), vocabulary_file)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
