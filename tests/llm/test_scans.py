"""Scans of texts against brute-force versions, on made-up texts, keys and people."""

import base64
import random
import re
import time
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from armazem.llm import decontamination, licenses, pii, secrets
from tests.llm.rows import SCHEMA, collected, corpus, digest, prose, table

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def test_benchmark_leaks(spark):
    item = prose(2, 70)
    items = [("b", item.upper()), ("a", item), ("short", "Two, WORDS"), ("none", None), (None, prose(1)), ("punct", "..."), ("far", prose(99, 30))]
    texts = [*corpus(), "Two words and two-words"]
    found = collected(decontamination.measure_leaks(table(spark, texts), spark.createDataFrame(items, "item_id string, text string")).drop("text_key"))
    for i, text in enumerate(texts):
        words, hit, names = words_of(text), set(), set()
        for name, other in items:
            wanted = words_of(other)
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if name and size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(name)
        assert tuple(found[i]) == (i, len(words), len(hit), len(names), digest(",".join(sorted(names))), bool(hit))


def test_leaking_documents_go(spark):
    docs = table(spark, [None, prose(4), f"x {prose(2, 70)} y", ""])
    assert {row.doc_id for row in decontamination.drop_leaks(docs, spark.createDataFrame([(1, prose(2, 70))], "item_id int, text string")).collect()} == {0, 1, 3}
    assert decontamination.drop_leaks(docs, spark.createDataFrame([], "item_id int, text string")).count() == 4


def test_secrets(spark):
    # Made-up credentials.
    texts = [None, "", 'é token=token: abcdefgh API_KEY = "k/9+x=." secret:abc', "AKIA" + "Z" * 16 + " AKIASHORT", "x" + "0a1b2c3d" * 4 + "z", "id q8Zr2LmX0vTy7KpWc4Bn then example_q8Zr2LmX0vTy7KpWc4Bn and " + "xy1" * 12]
    found = collected(secrets.find_secrets(table(spark, texts)))
    spans = {i: {kind: [(m.start, m.end) for m in row[kind]] for kind in ("assign", "access", "hex", "entropy")} for i, row in found.items()}
    none = {"assign": [], "access": [], "hex": [], "entropy": []}
    assert spans[0] == spans[1] == none
    assert spans[2]["assign"] == [(m.start(), m.end()) for m in re.finditer(r'API_KEY = "k/9\+x=\.', texts[2])]
    assert spans[3]["access"] == [(0, 20)] and spans[4]["hex"] == [(1, 33)]
    assert spans[5] == {**none, "entropy": [(3, 23)]}


def test_licenses(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [None, "", "CC BY cc-by, all rights reserved", f"Code. {notice}", "general public license general public", "apache under version", prose(3, 500)]
    found = collected(licenses.scan_licenses(table(spark, texts)))
    assert [(p["at"], p["label"]) for p in found[2].places] == [(0, "cc-by"), (2, "cc-by"), (4, "reserved")]
    assert found[3].notices == ["apache-2.0"] and found[3].score == 1.0 and found[3].places == []
    assert [p["label"] for p in found[4].places] == ["gpl"]
    assert all(found[i].notices == [] and found[i].places == [] and found[i].score == 0 for i in (0, 1, 5, 6))


def test_all_notices_in_one_text(spark):
    """Every notice is found, alone or among all others, wherever it begins."""
    notices = {name: text for name, (text, _) in licenses.NOTICES.items()}
    texts = [*notices.values(), f" {prose(5, 40)} ".join(notices.values()), " ".join(reversed(notices.values())), " ".join(sorted(" ".join(notices.values()).split()))]
    found = collected(licenses.scan_licenses(table(spark, texts * 2)))
    for i, name in enumerate(notices):
        assert name in found[i].notices and found[i].score == 1
    assert sorted(found[8].notices) == sorted(found[9].notices) == sorted(notices) and found[10].notices == []


def test_long_unbroken_texts(spark):
    """A text with a megabyte of base64 takes no longer than one with as many words."""
    # Without the letters of an allowed placeholder.
    block = base64.b64encode(random.Random(1).randbytes(750_000)).decode().replace("x", "y").replace("X", "Y")
    docs = table(spark, [f"key {block} end", f"{block} ann@example.com"])
    started = time.monotonic()
    found = collected(secrets.find_secrets(docs))
    assert [(m.start, m.end) for m in found[0].entropy] == [(4, 4 + len(block))]
    assert collected(pii.replace_personal_data(docs, "key"))[1].n_entities == 1
    assert time.monotonic() - started < 120


def test_entropy_of_every_window(spark):
    rng = random.Random(3)
    values = ["".join(rng.choice("abcdefgh0123456789XYZ"[: rng.randrange(2, 21)]) for _ in range(rng.randrange(20, 60))) for _ in range(50)]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.highest_entropy(F.col("v")).alias("bits")).collect()
    for row in rows:
        windows = [Counter(row.v[i : i + 20]).values() for i in range(len(row.v) - 19)]
        assert row.bits == pytest.approx(max(-sum(n / 20 * log2(n / 20) for n in counts) for counts in windows), abs=1e-9)


def test_known_names_without_title(spark):
    # Made-up people.
    text = "Mrs. Maria Smith met us. Later Maria Smith left; Smith, not Smithson, called."
    row = collected(pii.replace_personal_data(table(spark, [text, "Maria Smith"]), "key"))
    given, family = re.match(r"Mrs\. (\w+) (\w+) met", row[0].text).groups()
    assert row[0].text == f"Mrs. {given} {family} met us. Later {given} {family} left; {family}, not Smithson, called."
    assert row[0].n_entities == 3 and row[1].text == "Maria Smith"


def test_exhausted_formats_grow(spark):
    values = spark.createDataFrame([(f"Mr {c}-",) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"], "value string")
    rows = pii.assign_surrogates(values, "key").collect()
    assert len({row.surrogate for row in rows} - {row.value for row in rows}) == 26


def test_families_keep_a_common_surname(spark):
    # Made-up people: more namesakes than there are given names to draw from.
    people = [f"Mr {c}lan Smith" for c in "ABCDEFGHIJKLMNOPQRST"] + ["Mrs Maria Smith", "Ms. Maria Smith", "Mr Smith", "Г-н Иван Петров", "Г-н Петров"]
    found = {row.value: row.surrogate for row in pii.assign_surrogates(spark.createDataFrame([(name,) for name in people], "value string"), "key").collect()}
    assert len(set(found.values())) == len(found) == len(people)
    assert len({found[name].split()[-1] for name in people if name.endswith("Smith")}) == 1
    assert found["Mrs Maria Smith"].split()[1:] == found["Ms. Maria Smith"].split()[1:]
    assert found["Г-н Иван Петров"].split()[-1] == found["Г-н Петров"].split()[-1] != "Петров"


def test_surrogates(spark):
    # Made-up people and numbers.
    texts = [None, "", "Mail jo.doe7@mail3.example.com, +1 (017) 555-7713, 4539 1488 0343 6467", "Mrs. Maria Smith met Mr Smith at 10.1.2.3. jo.doe7@mail3.example.com", "Г-н Иван Петров", prose(1)]
    found = collected(pii.replace_personal_data(table(spark, texts), "key"))
    assert [found[i].n_entities for i in range(6)] == [0, 0, 3, 4, 1, 0] and found[5].text == texts[5] and found[0].text == ""
    mail, phone, card = re.fullmatch(r"Mail ([a-z]{2}\.[a-z]{3}\d@[a-z]{4}\d\.[a-z]{7}\.com), (\+\d \(\d{3}\) \d{3}-\d{4}), ([\d ]{19})", found[2].text).groups()
    assert mail != "jo.doe7@mail3.example.com" and mail in found[3].text and phone != "+1 (017) 555-7713"
    digits = [int(c) for c in card if c != " "][::-1]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    given, family, again = re.match(r"Mrs\. (\w+) (\w+) met Mr (\w+) at ", found[3].text).groups()
    assert given in pii.GIVEN["woman", "latin"] and family == again != "Smith"
    assert re.fullmatch(r"Г-н [А-я]+ [А-Я][а-я]{5}", found[4].text)


def test_values_never_share_a_surrogate(spark):
    values = spark.createDataFrame([(f"10.0.{i % 250}.{i // 250}",) for i in range(1500)] + [(f"{c}@a.io",) for c in "abcdefghijklmnopq"], "value string")
    rows = pii.assign_surrogates(values, "key").collect()
    assert len(rows) == len({row.surrogate for row in rows}) == 1517 and not {row.surrogate for row in rows} & {row.value for row in rows}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([("a", prose(1))], "item_id string, text string")
    assert decontamination.measure_leaks(docs, items).count() == secrets.find_secrets(docs).count() == licenses.scan_licenses(docs).count() == pii.replace_personal_data(docs, "key").count() == 0
