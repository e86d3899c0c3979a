"""Periodic runs against a version that tries every period."""

import random
import re

import numpy as np

from armazem.llm import periods
from tests.llm.rows import SCHEMA, collected, corpus, digest, prose, table


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def periodic(rng, letters):
    """A sequence with runs of many periods, some nested and some broken by a change."""
    words = []
    while len(words) < rng.randrange(700):
        part = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 17, 40]))]
        if rng.random() < 0.4:
            part = part * rng.randrange(2, 6) + [rng.randrange(letters)]
        words += (part * rng.randrange(1, 9))[rng.randrange(len(part)) :]
        if rng.random() < 0.3 and words:
            words[rng.randrange(len(words))] = letters
    return words


def test_all_periods_are_found():
    rng = random.Random(5)
    for _ in range(400):
        words = periodic(rng, rng.choice([1, 2, 3, 50]))
        assert periods.find_runs(np.array(words, np.int64)) == plain_runs(words)


def test_documents(spark):
    phrase = prose(4, 75)
    texts = corpus() + ["la " * 9, "a b\tc\n" * 4 + "a", f"start {' '.join([phrase] * 5)} end", "x y x y x y x z z z z z z z", ("w " * 60_000) + "end", " ".join(f"{i % 700}" for i in range(30_000))]
    found = collected(periods.periodic_runs(table(spark, texts)))
    short = collected(periods.summarise(periods.periodic_runs(table(spark, texts))))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 5_000 else {"w": [(0, 60_000, 1)], "0": [(0, 30_000, 700)]}[words[0]] if words[0] in "w0" else []
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(word for k, word in enumerate(words) if k not in gone)
        assert (i, len(words), runs, left) == (found[i].doc_id, found[i].n_words, [tuple(run) for run in found[i].runs], found[i].collapsed)
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2])) if runs else (None, None, None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(short[i]) == (i, len(runs), start, length, period, length and 1000 * length // period, digest(lines), digest(left))


def test_empty_table(spark):
    assert periods.summarise(periods.periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
