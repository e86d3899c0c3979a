"""The corpus pipeline: from raw documents to token ids.

Toxic documents go, then exact copies, near copies and documents that contain
benchmark passages; what is left is tokenised.  Each stage takes the documents
its predecessor kept, as a table, and returns a DataFrame.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm import decontamination, exact_dedup, near_dedup, tokens, toxicity
from armazem.llm.corpus import read_table
from armazem.session import new_run_folder


def clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that score as toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that contain passages of benchmark items."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts: doc_id, n_tokens, packed ids, and whether decoding them gives the text back."""
    coded = tokens.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", "ids", "exact")


STAGES = [
    ("toxicity", clean_language),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_contents),
    ("decontamination", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each stage's result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
