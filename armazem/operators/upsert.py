"""Type-1 merges on plain tables, and the choice of a key's latest version.

Every merge updates all non-key columns of a matching row (NULLs included),
inserts new keys and deletes nothing.  On files this is an anti-join of the
target against the source keys plus the source rows; the result is written
as a new table version by the store, never over the folder being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_type1(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``source``, plus all ``source`` rows.

    ``source`` must be unique on ``key``; check that first.
    """
    source = source.select(*target.columns)
    kept = target.join(source.select(*key), key, "left_anti")
    return kept.unionByName(source)


def merge_stamped(target: DataFrame, source: DataFrame, key: list[str], stamp: str, load: int) -> DataFrame:
    """The rows of ``merge_type1``, with what the merge did to each.

    ``change`` is 'inserted', 'updated' (any column differs; NULL equals
    NULL), 'unchanged' or 'kept' (its key did not arrive).  ``stamp`` is
    ``load`` on inserted and updated rows, and as stored on all others, but
    negative while the row is 'kept'.  ``target`` holds ``stamp`` and the
    columns of ``source``, which must be unique on ``key``.
    """
    rest = [c for c in source.columns if c not in key]
    old = target.select(*key, F.struct(*rest).alias("__old"), F.col(stamp).alias("__stamp"))
    new = source.select(*key, F.struct(*rest).alias("__new"))
    change = (
        F.when(F.col("__new").isNull(), "kept").when(F.col("__old").isNull(), "inserted")
        .when(F.col("__new").eqNullSafe(F.col("__old")), "unchanged").otherwise("updated")
    )
    rows = old.join(new, key, "full_outer").withColumn("change", change)
    rows = rows.withColumn("__row", F.coalesce("__new", "__old"))
    stored = F.abs("__stamp")
    stamped = F.when(F.col("change").isin("inserted", "updated"), F.lit(load)).when(F.col("change") == "kept", -stored).otherwise(stored)
    values = {**{c: F.col(c) for c in key}, **{c: F.col("__row")[c] for c in rest}}
    return rows.select(*[values[c].alias(c) for c in source.columns], stamped.cast("int").alias(stamp), "change")


def latest_version(df: DataFrame, key: list[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    A max over a struct that starts with the version is a plain hash
    aggregate with map-side combining, so a key with many versions never
    needs its rows sorted in one task.  Rows equal in key and version are
    taken to be copies; among rows that still differ the struct order
    decides, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in key and c != version_col]
    packed = F.max(F.struct(F.col(version_col), *[F.col(c) for c in rest])).alias("__latest")
    return df.groupBy(*key).agg(packed).select(*key, "__latest.*").select(*df.columns)


def merge_latest(target: DataFrame, source: DataFrame, key: list[str], version_col: str) -> DataFrame:
    """Merge keeping, per key, the newer of the stored and the arriving row.

    An arriving row replaces the stored row of its key only when its version
    is not older; an older arriving row changes nothing.
    """
    source = source.select(*target.columns)
    return latest_version(target.unionByName(source), key, version_col)
