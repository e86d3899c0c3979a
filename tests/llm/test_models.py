"""Tokenisation against the tokenizers library, and toxicity on held-out documents."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from armazem.llm import tokens, toxicity
from armazem.llm.automaton import Lexicon, compile_lexicon
from armazem.llm.corpus import read_table
from tests.llm.rows import SCHEMA, collected, corpus, table

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library(spark):
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "<|endoftext|>", "1", "..", "ing", "日本", "\x00", " ", "🙂", "x" * 40]
    texts = [*corpus(), *["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]]
    found = collected(tokens.tokenize(table(spark, texts), VOCABULARY))
    library = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids and found[i].n_tokens == len(ids)
        assert found[i].decoded == (text or "") == library.decode(ids, skip_special_tokens=False) and found[i].exact
    assert tokens.tokenize(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0


def test_lexicon_finds_its_words_and_no_others():
    words = sorted({f"{a}{b}{c}".encode() for a in ("", "re", "un") for b in ("do", "make", "tie") for c in ("", "s", "ing")})
    lexicon = Lexicon(compile_lexicon((word, word[::-1]) for word in words))
    asked = [*words, b"", b"re", b"doin", b"doings", b"zzz"]
    rows = np.frombuffer(b"".join(word.ljust(12, b"\0") for word in asked), np.uint8).reshape(-1, 12)
    assert lexicon.find(rows, np.array([len(word) for word in asked])) == [*[word[::-1] for word in words], *[None] * 5]
    assert len(lexicon.keys) < sum(map(len, words)) / 2


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = toxicity.run_toxicity_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    toxic, found = rows.toxic == 1, rows.predicted == 1
    assert (toxic & found).sum() >= 0.8 * toxic.sum() and (toxic & found).sum() >= 0.95 * found.sum()


def test_toxicity_without_labels_or_texts(spark):
    docs = table(spark, [None, "", "you pathetic worthless idiot", *["a quiet day by the sea"] * 30])
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    scores = collected(toxicity.score_documents(docs, toxicity.fit(docs, none)))
    assert all(0 <= row.score <= 1 for row in scores.values()) and len(scores) == 33
    empty = spark.createDataFrame([], SCHEMA)
    assert toxicity.score_documents(empty, toxicity.fit(empty, none)).count() == 0
    labels = spark.createDataFrame([(i, int(i == 2)) for i in range(33)], "doc_id bigint, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.fit(docs, labels)).columns == docs.columns
