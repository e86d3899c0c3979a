"""Fingerprints and their groups against brute-force versions."""

import re

import numpy as np
import pytest
import xxhash

from armazem.llm import simhash
from tests.llm.rows import SCHEMA, collected, corpus, edited, prose, table

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parts = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and parts[i] != parts[j]:
                low, high = sorted((parts[i], parts[j]))
                parts = [low if part == high else part for part in parts]
    return parts


def test_documents(spark):
    base = prose(8, 900)
    texts = corpus() + [edited(base, i, i % 3) for i in range(30)] + [" one two three", "word " * 70_000]
    found = collected(simhash.near_fingerprints(table(spark, texts)))
    prints = [plain_fingerprint(text) for text in texts]
    for i, part in enumerate(plain_components(prints)):
        assert tuple(found[i]) == (i, f"{prints[i]:016x}", part)
    assert len({row.component_id for row in found.values()}) < len(set(prints))


@pytest.mark.parametrize("group_size", [simhash.GROUP_SIZE, 20])
def test_links_keep_components(spark, monkeypatch, group_size):
    """Clustered fingerprints, also with groups so small that most must be split again."""
    monkeypatch.setattr(simhash, "GROUP_SIZE", group_size)
    simhash.work_root(spark)
    rng = np.random.default_rng(3)
    prints = set()
    for centre in rng.integers(0, 1 << 63, 12, np.uint64).tolist() + [0, (1 << 64) - 1]:
        for _ in range(40):
            centre ^= sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 6), replace=False))
            prints.add(centre)
    prints = sorted(prints)
    rows = spark.createDataFrame([(simhash._signed(p),) for p in prints], "print bigint")
    parts = {row.node: row.component for row in simhash.connected_components(simhash.near_links(rows)).collect()}
    wanted = plain_components(prints)
    found = [parts.get(simhash._signed(p), simhash._signed(p)) for p in prints]
    assert len(set(zip(found, wanted))) == len(set(found)) == len(set(wanted)) < len(prints)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d", 1), (5, "a b c d", 1), (None, "A B C D", 2), (None, "x y z", 3), (9, None, 4), (7, "", 4)], "doc_id bigint, text string, print int")
    found = sorted((row.doc_id or 0, row.component_id or 0) for row in simhash.near_fingerprints(docs).collect())
    assert found == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 7), (9, 7)]
    assert simhash.near_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
