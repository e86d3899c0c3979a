"""Star-schema operators: tagged union, key lookups, reject split, star joins.

A lookup keeps an id when the dimension has it and gives ``-1`` otherwise.
It is a left join against the dimension's key column alone, so only that
column is shuffled; adaptive execution turns it into a broadcast join when
the dimension turns out small, and splits skewed partitions when one id
(a hot customer or product) holds a large share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNRESOLVED = -1


def union_tagged(frames: dict[str, DataFrame], tag_col: str = "tipo") -> DataFrame:
    """Stack frames with equal column names, each row tagged with its frame's name."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def lookup_key(
    df: DataFrame,
    col: str,
    keys: DataFrame,
    key: str,
    out: str,
    default: int = UNRESOLVED,
) -> DataFrame:
    """Add ``out``: ``df[col]`` when it is a value of ``keys[key]``, else ``default``.

    NULL, a miss and an empty dimension all give ``default``.  ``keys`` must
    be unique on ``key`` (a dimension's primary key), so rows never multiply.
    Rows with a NULL id join on a hash of the row instead, flagged so it can
    never match; they spread over all tasks rather than meeting in one.
    """
    k, hit, null_side = f"__{out}_key", f"__{out}_hit", f"__{out}_nullside"
    found = keys.select(F.col(key).cast("bigint").alias(k), F.lit(False).alias(null_side), F.lit(True).alias(hit))
    is_null = F.col(col).isNull()
    join_key = F.coalesce(F.col(col).cast("bigint"), F.xxhash64(*[F.col(c) for c in df.columns]))
    joined = df.join(found, (join_key == F.col(k)) & (is_null == F.col(null_side)), "left")
    resolved = F.when(F.col(hit), F.col(col)).otherwise(F.lit(default)).cast("bigint")
    return joined.withColumn(out, resolved).drop(k, hit, null_side)


def accepted(required_keys: list[str]) -> Column:
    """True when every required key resolved."""
    return reduce(lambda a, b: a & b, [F.col(k) != F.lit(UNRESOLVED) for k in required_keys])


def attach(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, columns: list[str], small: bool = False) -> DataFrame:
    """Left join ``columns`` of a dimension on ``left_key = dim_key``.

    ``small`` marks a dimension whose size is bounded (a fixed lookup such as
    bill status or payment method), which is broadcast.
    """
    right = dim.select(F.col(dim_key).alias(f"__{dim_key}_r"), *columns)
    if small:
        right = F.broadcast(right)
    return df.join(right, F.col(left_key) == F.col(f"__{dim_key}_r"), "left").drop(f"__{dim_key}_r")


#: A key is common if it holds more than one in so many rows, so there are fewer common keys than this.
COMMON_KEYS = 5_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Join rows with the one row that ``table`` has for their non-NULL key; rows without one vanish.

    ``table[count]`` tells how many rows share the key.  The few keys that hold
    many of them are broadcast, so no task receives all rows of one key.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    common = F.col(count) * COMMON_KEYS > total
    often = F.broadcast(table.where(common))
    seldom = rows.join(often.select(key), key, "left_anti").join(table.where(~common), key)
    return rows.join(often, key).unionByName(seldom)
