"""Multiset comparison of a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = [
    "pessoa_fisica", "pessoa_juridica", "categoria", "produto", "forma_pagamento", "situacao_titulo",
    "nota_fiscal", "item_nota_fiscal", "parcela", "conta_receber", "conta_pagar",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, digits)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    ref_records = [dict(zip(names, r)) for r in cur.fetchall()]
    missing = [c for c in columns if c not in names]
    if missing:
        return False, f"reference lacks columns {missing}"
    want = rows_of(ref_records, columns, digits)
    if got == want:
        return True, f"{len(got)} rows equal"
    extra = [r for r in got if r not in set(want)][:3]
    lack = [r for r in want if r not in set(got)][:3]
    return False, f"spark {len(got)} rows, reference {len(want)}; only spark {extra}; only reference {lack}"
