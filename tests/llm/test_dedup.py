"""Exact copies, near copies and repeated passages against brute-force versions."""

import re
from itertools import combinations

import numpy as np
import pytest

from armazem.llm import exact_dedup, near_dedup, repeats, strings
from armazem.llm.components import connected_components
from armazem.llm.corpus import join_groups, spaced_words
from armazem.llm.suffixes import suffix_order
from tests.llm.rows import SCHEMA, collected, corpus, digest, edited, prose, table

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(spark):
    texts = corpus()
    found = collected(exact_dedup.mark_copies(table(spark, texts)))
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert tuple(found[i]) == (i, max(same), len(same), i == max(same), digest(text or ""))


def test_dropping_copies_keeps_whole_rows(spark):
    texts = corpus()
    docs = table(spark, texts)
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {row.doc_id for row in rows} == {max(j for j, other in enumerate(texts) if (other or "") == (text or "")) for text in texts}
    assert len(rows) == len({text or "" for text in texts}) and all(row.text == texts[row.doc_id] and row.digest == "own" for row in rows)


def near_components(texts):
    sets = []
    for text in texts:
        words = spaced((text or "").translate(FOLD))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    parts = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and parts[i] != parts[j]:
            low, high = sorted((parts[i], parts[j]))
            parts = [low if part == high else part for part in parts]
    return [(len(s), part) for s, part in zip(sets, parts, strict=True)]


def test_near_copies(spark):
    group = prose(5, 150)
    texts = corpus() + [edited(group, i, i % 9) for i in range(60)]
    found = collected(near_dedup.near_groups(table(spark, texts)))
    for i, (size, part) in enumerate(near_components(texts)):
        assert tuple(found[i]) == (i, size, part, i == part)


def test_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 70), (70, 70), (None, 3)], "a bigint, b bigint")
    near_dedup.work_root(spark)
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 70, 70: 70}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_a_large_group_keep_their_group(spark, how):
    keys = [i if i % 3 else 0 for i in range(3000)] + [None]
    rows = spark.createDataFrame(list(enumerate(keys)), "doc_id bigint, key bigint")
    groups = spark.createDataFrame([(key, str(key), keys.count(key)) for key in set(keys) - {None, 1}], "key bigint, name string, n bigint")
    found = join_groups(rows, groups, ["key"], "n", how)
    assert found.columns == ["key", "doc_id", "name"]
    named = {i: None if key in (None, 1) else str(key) for i, key in enumerate(keys)}
    assert sorted((row.doc_id, row.name) for row in found.collect()) == [(i, name) for i, name in named.items() if name or how == "left"]


def strip_places(sequences, size):
    """Places of the units that windows of earlier documents cover."""
    seen, places = set(), []
    for units in sequences:
        windows = [tuple(units[i : i + size]) for i in range(len(units) - size + 1)]
        places.append({k for i, window in enumerate(windows) if window in seen for k in range(i, i + size)})
        seen.update(windows)
    return places


def strip(sequences, size):
    """Units left after removing those that windows of earlier documents cover."""
    return [[unit for k, unit in enumerate(units) if k not in gone] for units, gone in zip(sequences, strip_places(sequences, size), strict=True)]


def test_repeated_words(spark):
    texts = corpus()
    found = collected(repeats.drop_repeated_words(table(spark, texts)))
    words = [spaced(text) for text in texts]
    for i, left in enumerate(strip(words, 50)):
        assert tuple(found[i]) == (i, len(words[i]), len(words[i]) - len(left), " ".join(left))


def texts_with_a_common_phrase():
    """A phrase in several hundred contexts, a long periodic text, and one long text without spaces."""
    phrase = "the same phrase of some length stands here"
    texts = [f"{i * 7919 % 1000} {phrase} {i * i % 50}{phrase if i % 9 == 0 else ''}" for i in range(300)]
    return [*texts, "ab" * 9000, "xab" + "ab" * 5000, "".join(prose(8, 20_000).split()), phrase * 30]


def test_long_words_that_differ_have_different_hashes():
    """Two words of the letters a and b whose plain polynomial sums agree, in either case."""
    signs = [bin(k).count("1") % 2 for k in range(4096)]
    one, other = ("".join(pair[sign] for sign in signs) for pair in ("ab", "ba"))
    words = spaced_words(fold_case=True)
    text = np.frombuffer(f"{one} {other} {one.upper()} short SHORT".encode(), np.uint8)
    first, second, upper, short, short_upper = words.hashes(text, *words.spans(text)).tolist()
    assert first == upper and first != second and short == short_upper


@pytest.mark.parametrize(("block_bytes", "most_pieces"), [(4_000_000, 4096), (3_000, 4096), (3_000, 2)])
def test_repeated_bytes(spark, block_bytes, most_pieces):
    """In one block, in many, and with most anchors split into single windows."""
    texts = corpus() + texts_with_a_common_phrase()
    found = collected(strings.drop_repeated_bytes(table(spark, texts), block_bytes, most_pieces))
    data = [(text or "").encode() for text in texts]
    places = strip_places(data, 50)
    for i, gone in enumerate(places):
        left = bytes(byte for k, byte in enumerate(data[i]) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert tuple(found[i]) == (i, len(data[i]), len(gone), spans, left)


def test_rows_without_id_keep_their_text(spark):
    text = prose(5)
    rows = strings.drop_repeated_bytes(spark.createDataFrame([(None, text), (None, text), (3, text), (4, text), (4, text)], "doc_id int, text string")).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in rows) == [(0, 0), (0, 0), (3, 0), (4, len(text)), (4, len(text))]


def test_suffix_order():
    rng = np.random.default_rng(4)
    for _ in range(300):
        values, depth = rng.integers(1, 4, rng.integers(0, 120)), int(rng.choice([1, 3, 4, 10, 50]))
        order = suffix_order(values, depth)
        starts = [tuple(values[i : i + depth]) for i in order if i + depth <= len(values)]
        assert sorted(order) == list(range(len(values))) and starts == sorted(starts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for operator in (exact_dedup.mark_copies, exact_dedup.drop_copies, near_dedup.near_groups, near_dedup.drop_near_copies, repeats.drop_repeated_words, strings.drop_repeated_bytes):
        assert operator(docs).count() == 0
