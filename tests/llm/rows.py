"""Small corpora made up for the tests, with nulls, empty texts, copies, ties and clashing column names."""

import random


SCHEMA = "doc_id bigint, text string, lang string, digest string, n bigint"


def table(spark, texts, schema=SCHEMA):
    """Documents numbered from 0, with extra columns named like ones the operators use."""
    return spark.createDataFrame([(i, text, None, "own", None) for i, text in enumerate(texts)], schema)


def prose(seed: int, words: int = 120, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{rng.choice(['', '', ',', '.'])}" for _ in range(words))


def edited(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
    return " ".join(words)


def corpus() -> list:
    """Copies, near copies in a chain and in a group, shared passages, and odd rows."""
    base, passage = prose(1), prose(2, 70)
    texts = [None, "", " \t\n", "one", "Two words", base, base, base.upper(), prose(3, 3000), "é" * 60 + " ß İ K"]
    texts += [edited(base, i, i % 7) for i in range(30)]
    texts += [f"{prose(i, 30)} {passage} {prose(i + 50, 20)}" for i in range(10, 16)] + ["ab" * 80, "ab" * 80, "abc " * 90, f"{passage} {base} " * 9]
    return texts


def collected(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def digest(text: str | bytes) -> str:
    from hashlib import sha256

    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()
