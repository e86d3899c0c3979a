"""Integrity checks run before a table is written: keys, references, column rules.

Each check has a counting form, which returns a small DataFrame, and a
failing form used by the loads, which raises ``LoadError`` so the write is
never committed.  All counts are aggregates computed on the executors;
only the handful of count values reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.specs import TableSpec

# Largest absolute value a decimal(18,2) column may hold, exclusive.
DECIMAL_18_2_LIMIT = 10**16


class LoadError(RuntimeError):
    """A load broke a rule and wrote nothing."""


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values present on two or more rows, with their row count."""
    return df.groupBy(*key).count().filter(F.col("count") > 1)


def missing_references(df: DataFrame, col: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``col`` is not a value of ``keys[key]``."""
    present = keys.select(F.col(key).alias("__ref"))
    return df.filter(F.col(col).isNotNull()).join(present, F.col(col) == F.col("__ref"), "left_anti")


def check_references(df: DataFrame, col: str, keys: DataFrame, key: str, table: str, referenced: str) -> None:
    """Raise when a non-NULL value of ``col`` is missing from the referenced key."""
    sample = missing_references(df, col, keys, key).select(col).limit(5).collect()
    if sample:
        raise LoadError(f"{table}.{col}: values missing from {referenced}: {[r[0] for r in sample]}")


def column_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, breaking-row predicate) for every rule of the spec."""
    rules = []
    for c in spec.columns:
        if c.required:
            rules.append((c.name, "not_null", F.col(c.name).isNull()))
        if c.max_length is not None:
            rules.append((c.name, "max_length", F.char_length(F.col(c.name)) > F.lit(c.max_length)))
        if c.dtype == "decimal(18,2)":
            rules.append((c.name, "decimal_range", F.abs(F.col(c.name)) >= F.lit(DECIMAL_18_2_LIMIT)))
    return rules


def column_violations(df: DataFrame, spec: TableSpec, rules=None) -> DataFrame:
    """One row per (column, rule) of the spec with the number of breaking rows, in one pass."""
    rules = rules if rules is not None else column_rules(spec)
    counts = df.agg(*[F.count_if(pred).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)])
    stack = ", ".join(f"'{col}', '{rule}', r{i}" for i, (col, rule, _) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (column_name, rule, violations)").select(
        F.lit(spec.name).alias("table_name"), "column_name", "rule", F.col("violations").cast("bigint")
    )


def breaking_rows(rules: list[tuple[str, str, Column]], among: Column | None = None) -> dict[str, Column]:
    """Named aggregates that count the rows breaking each rule, ``among`` some rows or all.

    Observed while the rows are written, they need no pass of their own.
    """
    return {f"r{i}": F.count_if(pred if among is None else among & pred) for i, (_, _, pred) in enumerate(rules)}


def require(spec: TableSpec, rules: list[tuple[str, str, Column]], counts: dict, repeated: int = 0) -> None:
    """Raise when ``counts``, the values of ``breaking_rows``, or the number of ``repeated`` keys are not all 0."""
    broken = [f"{col} {rule}: {counts[f'r{i}']}" for i, (col, rule, _) in enumerate(rules) if counts[f"r{i}"]]
    if repeated:
        broken.insert(0, f"{repeated} repeated keys {list(spec.key)}")
    if broken:
        raise LoadError(f"{spec.name}: {'; '.join(broken)}")


def check_table(df: DataFrame, spec: TableSpec, key: list[str] | None = None, extra: list | None = None) -> None:
    """Primary key, column rules and ``extra`` (column, rule, predicate) checks.

    Rules are counted where the rows are; only the key is shuffled.
    """
    rules = column_rules(spec) + list(extra or [])
    counts = [count.alias(name) for name, count in breaking_rows(rules).items()]
    row = df.agg(*counts).first() if counts else {}
    require(spec, rules, row, repeated_keys(df, key).count() if key else 0)
