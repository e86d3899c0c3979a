"""Exact deduplication that no large group of copies can slow down.

Texts are merged in three steps: inside each input partition (Spark's partial
aggregate), then per digest and salt, so that a text with millions of copies is
spread over many tasks, and last over the salts.  The salt is that of the input
partition, which so passes each text on once.  Every step groups by the text
itself, so texts are compared in full; the digest only orders the comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.corpus import join_groups, read_table, whole_text
from armazem.session import work_root

SALTS = 16
#: Orders rows without an id below all others.
LEAST_ID = -(1 << 63)


def _hashed(docs: DataFrame, *extra) -> DataFrame:
    rows = docs.select(whole_text().alias("text"), F.col("doc_id"), *extra)
    return rows.select(F.sha2("text", 256).alias("digest"), "*", F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"))


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: digest, text, keep_id (the largest doc_id) and group_size."""
    salted = _hashed(docs).groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    return salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Tell for every row of `docs` which document stands for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per row
    of `docs`, whatever other columns it has.  A null text counts as empty.
    Rows that repeat the id that stays are all marked kept; rows without an id
    are kept only if no equal text has one.  An empty table gives no rows.

    Members find their group by digest.  Should two different texts ever share
    one, the job fails instead of mixing them up.
    """
    work_root(docs.sparkSession)
    clash = F.raise_error(F.lit("two different texts share a SHA-256 digest"))
    groups = text_groups(docs).groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"),
        F.when(F.count("*") > 1, clash.cast("bigint")).otherwise(F.max("group_size")).alias("group_size"),
    )
    groups = groups.withColumn("members", F.col("group_size")).checkpoint()
    members = docs.select("doc_id", F.sha2(whole_text(), 256).alias("digest"))
    return join_groups(members, groups, ["digest"], "members").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep, of equal texts, the row with the largest doc_id, with all its columns.

    Of rows that repeat that id one stays.  Null texts count as empty and
    merge with empty ones.
    """
    order = F.coalesce("doc_id", F.lit(LEAST_ID))
    rows = _hashed(docs, F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"], F.col("text").isNull().alias("no text")).alias("row"), order.alias("rank"))
    best = [F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank")]
    kept = rows.groupBy("digest", "salt", "text").agg(*best).groupBy("digest", "text").agg(*best)
    text = F.when(~F.col("row")["no text"], F.col("text")).alias("text")
    return kept.select(*[text if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its text."""
    return mark_copies(read_table(spark, folder, "documents"))
