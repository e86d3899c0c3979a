"""Licence scan with a positional index of rare licence words.

Each notice in NOTICES is indexed by those of its longer words that are rarest in
the whole corpus, and their positions.  All of these words in a document are
looked up; those that stand as far apart as in a notice agree on where the notice
begins.  The notice counts if enough of them agree and its key phrase is there.  Three short phrases are always reported where they stand.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.corpus import read_table, whole_text
from armazem.llm.decontamination import normal_words
from armazem.session import work_root

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words of common notices, and the phrase that each must contain.
NOTICES = {
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    "cc-by-sa": ("licensed under a creative commons attribution sharealike license", "attribution sharealike"),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    "unlicense": ("this is free and unencumbered software released into the public domain", "unencumbered software"),
}
INDEXED_LETTERS = 5
#: Each notice is indexed by so many of its words, the rarest.
RAREST = 12
#: Share of a notice's indexed words that must agree on its place.
AGREEMENT = 0.5


INDEXED = sorted({word for text, _ in NOTICES.values() for word in text.split() if len(word) >= INDEXED_LETTERS})


def index_notices(documents: dict[str, int]) -> dict[str, list[tuple[str, int]]]:
    """Word to (notice, position), for each notice's rarest words, given in how many documents each word stands."""
    found = defaultdict(list)
    for name, (text, _) in NOTICES.items():
        words = text.split()
        rarest = sorted(set(words) & set(INDEXED), key=lambda word: (documents.get(word, 0), word))[:RAREST]
        for position, word in enumerate(words):
            if word in rarest:
                found[word].append((name, position))
    return dict(found)


def _stands(phrase: str, words: Column, i: Column) -> Column:
    """The phrase's words stand at position i, counted from 0."""
    tests = [F.coalesce(F.get(words, i + k) == word, F.lit(False)) for k, word in enumerate(phrase.split())]
    return reduce(and_, tests)


def _places(phrases: dict[str, str], words: Column) -> Column:
    """Where phrases stand, as (at, label); only texts with a phrase's last word are searched."""
    none = F.array().cast("array<struct<at:int,label:string>>")

    def label(i: Column) -> Column:
        return F.coalesce(*[F.when(_stands(phrase, words, i), name) for phrase, name in phrases.items()])

    found = F.transform(words, lambda _, i: F.struct(i.alias("at"), label(i).alias("label")))
    last = F.array(*[F.lit(phrase.split()[-1]) for phrase in phrases])
    return F.when(F.arrays_overlap(words, last), F.filter(found, lambda p: p["label"].isNotNull())).otherwise(none)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, places (at, label) of the fixed phrases, notices and score.

    `notices` names the notices found; `score` is the largest share of a
    notice's indexed words that agree on its place, or 1 if a phrase stands in
    the text.  Null and empty texts have no words; other columns are ignored.
    """
    work_root(docs.sparkSession)
    words = docs.select("doc_id", normal_words(whole_text()).alias("words"))
    indexed = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    keys = {phrase: phrase for _, phrase in NOTICES.values()}
    found = words.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), _places(PHRASES, F.col("words")).alias("places"),
        F.filter(indexed, lambda x: x["word"].isin(*INDEXED)).alias("hits"), F.transform(_places(keys, F.col("words")), lambda p: p["label"]).alias("keys"),
    ).checkpoint()
    # One row for each indexed word at most.
    common = found.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word")).groupBy("word").count().collect()
    index = index_notices({row.word: row["count"] for row in common})
    postings = F.create_map(*[x for word, places in index.items() for x in (F.lit(word), F.array(*[F.struct(F.lit(name).alias("notice"), F.lit(at).alias("at")) for name, at in places]))])
    chosen = F.filter("hits", lambda h: h["word"].isin(*index))
    starts = F.flatten(F.transform(chosen, lambda h: F.transform(postings[h["word"]], lambda p: F.struct(p["notice"].alias("notice"), (h["at"] - p["at"]).alias("start")))))
    sizes = {name: sum(notice == name for places in index.values() for notice, _ in places) for name in NOTICES}

    def share(name: str) -> Column:
        """Largest share of the notice's words that agree on one start."""
        own = F.array_sort(F.transform(F.filter("starts", lambda s: s["notice"] == name), lambda s: s["start"]))
        first = F.struct(F.lit(None).cast("int").alias("start"), F.lit(0).alias("run"), F.lit(0).alias("best"))

        def count(state: Column, start: Column) -> Column:
            run = F.when(start == state["start"], state["run"] + 1).otherwise(1)
            return F.struct(start.alias("start"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

        best = F.aggregate(own, first, count, lambda state: state["best"])
        return F.when(F.array_contains("keys", NOTICES[name][1]), F.least(F.lit(1.0), best / sizes[name])).otherwise(0.0)

    shares = found.withColumn("starts", starts).select("doc_id", "n_words", "places", F.array(*[F.struct(share(name).alias("share"), F.lit(name).alias("notice")) for name in NOTICES]).alias("shares"))
    return shares.select(
        "doc_id", "n_words", "places", F.transform(F.filter("shares", lambda s: s["share"] >= AGREEMENT), lambda s: s["notice"]).alias("notices"),
        F.greatest(F.when(F.size("places") > 0, 1.0).otherwise(0.0), F.array_max("shares")["share"]).alias("score"),
    )


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and notices."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    labels = F.transform("places", lambda p: p["label"])
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min(F.transform("places", lambda p: p["at"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["at"])).cast("bigint").alias("last_word"), listed(labels).alias("base_labels"), listed(F.concat(labels, "notices")).alias("labels"), "score",
    )
