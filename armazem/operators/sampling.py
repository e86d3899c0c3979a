"""Exact, repeatable stratified splits without ranking a whole class in one task.

Each class must send exactly ``ceil(share * n_c)`` rows to the test side.
A window over the class would put all its rows on one task, so rows are
ordered by a seeded hash of their content and the cut is found by counting:

1. count rows per (class, top bits of the hash) - a small table - and turn
   the counts into running offsets; buckets wholly before the cut are
   test, wholly after it train;
2. inside the one bucket per class that straddles the cut, count rows per
   (hash, content, salt), where the salt spreads copies of one row, and
   find the straddling group the same way;
3. rank only that last group's rows.

Rows equal in content are interchangeable, so the output is the same
multiset however the input is partitioned; the salt only decides which
physical copy of a repeated row is taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _running_before(order: list, part: list) -> F.Column:
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("__n").over(w), F.lit(0))


def _state(before: F.Column, n: F.Column, need: F.Column) -> F.Column:
    return F.when(before + n <= need, F.lit("test")).when(before >= need, F.lit("train")).otherwise(F.lit("cut"))


def stratified_split(
    df: DataFrame,
    label: str,
    test_share: float = 0.25,
    seed: int = 42,
    bucket_bits: int = 12,
    salts: int = 4096,
    split_col: str = "split",
) -> DataFrame:
    """``df`` with ``split_col`` 'test' on exactly ceil(test_share * n_c) rows of each class."""
    content = list(df.columns)
    base = (
        df.withColumn("__rid", F.monotonically_increasing_id())
        .withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in content]))
        .withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - bucket_bits))
    )

    # Level 1: buckets of the hash.
    c1 = base.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n"))
    c1 = c1.withColumn("__before", _running_before(["__b"], [label]))
    c1 = c1.withColumn("__need", F.ceil(F.sum("__n").over(Window.partitionBy(label)) * F.lit(test_share)))
    c1 = c1.withColumn("__state", _state(F.col("__before"), F.col("__n"), F.col("__need")))
    c1 = c1.withColumn("__need", F.col("__need") - F.col("__before"))
    # At most 2**bucket_bits rows per class: a bounded table, broadcast.
    rows = base.join(F.broadcast(c1.select(label, "__b", "__state", "__need")), [label, "__b"])
    done1 = rows.filter(F.col("__state") != "cut")
    cut = rows.filter(F.col("__state") == "cut").withColumn("__s", F.pmod(F.xxhash64("__rid"), F.lit(salts)))

    # Level 2: (hash, content, salt) groups inside the straddling bucket.
    order2 = ["__h", *content, "__s"]
    c2 = cut.groupBy(label, "__need", *order2).agg(F.count(F.lit(1)).alias("__n"))
    c2 = c2.withColumn("__before", _running_before([F.col(c).asc_nulls_first() for c in order2], [label]))
    c2 = c2.withColumn("__state2", _state(F.col("__before"), F.col("__n"), F.col("__need")))
    c2 = c2.withColumn("__need2", F.col("__need") - F.col("__before"))
    left, right = cut.alias("l"), c2.select(label, *order2, "__state2", "__need2").alias("r")
    cond = reduce(lambda a, b: a & b, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [label, *order2]])
    cut2 = left.join(right, cond).select("l.*", "r.__state2", "r.__need2")
    done2 = cut2.filter(F.col("__state2") != "cut").withColumn("__state", F.col("__state2"))

    # Level 3: rank the rows of the one straddling group per class.
    last = cut2.filter(F.col("__state2") == "cut")
    rank = F.row_number().over(Window.partitionBy(label).orderBy("__rid"))
    done3 = last.withColumn("__state", F.when(rank <= F.col("__need2"), F.lit("test")).otherwise(F.lit("train")))

    out = [*content, F.col("__state").alias(split_col)]
    return done1.select(*out).unionByName(done2.select(*out)).unionByName(done3.select(*out))


def grouped_split(
    df: DataFrame, group: list[str], label: str, test_share: float = 0.25, seed: int = 42, bucket_bits: int = 16, split_col: str = "split"
) -> DataFrame:
    """``df`` with ``split_col`` 'train' or 'test', all rows of a group on one side.

    Groups (NULL equals NULL) are taken in the order of a seeded hash until the
    test side has its share of each label's rows; the last group may exceed it.
    The rows of a group share their label.  As above, counts per hash bucket
    settle all groups but those of one bucket per label, which are ranked.
    """
    h = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in group])
    rows = df.withColumn("__h", h).withColumn("__b", F.shiftrightunsigned("__h", 64 - bucket_bits))
    counts = rows.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("__before", _running_before(["__b"], [label]))
    counts = counts.withColumn("__need", F.sum("__n").over(Window.partitionBy(label)) * F.lit(test_share))
    counts = counts.withColumn("__state", _state(F.col("__before"), F.col("__n"), F.col("__need")))
    # At most 2**bucket_bits rows per label.
    rows = rows.join(F.broadcast(counts.select(label, "__b", "__state", (F.col("__need") - F.col("__before")).alias("__need"))), [label, "__b"])
    cut = rows.filter(F.col("__state") == "cut")
    groups = cut.groupBy(label, "__need", "__h", *group).agg(F.count(F.lit(1)).alias("__n"))
    order = ["__h", *[F.col(c).asc_nulls_first() for c in group]]
    side = F.when(_running_before(order, [label]) < F.col("__need"), "test").otherwise("train")
    sides = groups.withColumn("__side", side).alias("g")
    same = reduce(lambda a, b: a & b, [F.col(f"c.{c}").eqNullSafe(F.col(f"g.{c}")) for c in [label, "__h", *group]])
    settled = rows.filter(F.col("__state") != "cut").select(*df.columns, F.col("__state").alias(split_col))
    return settled.unionByName(cut.alias("c").join(sides, same).select("c.*", "__side").select(*df.columns, F.col("__side").alias(split_col)))
