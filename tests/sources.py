"""Small source snapshots written as Parquet for load tests."""

import datetime as dt

from armazem.session import new_run_folder
from armazem.specs import SOURCES

D = dt.datetime


def write_snapshot(spark, tables: dict[str, list]) -> str:
    """Write each source table (rows as tuples in its spec's column order); absent tables are empty."""
    folder = new_run_folder(spark, "snapshot")
    for name, ddl in SOURCES.items():
        spark.createDataFrame(tables.get(name, []), ddl).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def base_tables() -> dict[str, list]:
    """A tiny consistent snapshot: two people, a company, products, one invoice with a line."""
    return {
        "pessoa_fisica": [(1, " Ana ", "11111111111"), (2, "Bruno", "22222222222")],
        "pessoa_juridica": [(10, "Loja X", "12345678000199")],
        "categoria": [(1, "Bebidas")],
        "produto": [(100, 10, 1, "Suco"), (101, None, 1, "Agua")],
        "forma_pagamento": [(1, "Pix")],
        "situacao_titulo": [(1, "pago"), (2, "pendente")],
        "nota_fiscal": [(1, 2, 1, 1, D(2024, 1, 5, 10, 30), "000000001", None)],
        "item_nota_fiscal": [(10, 1, 100, 2, None, None)],
        "parcela": [],
        "conta_receber": [],
        "conta_pagar": [(1, 1, 1, None, None, dt.date(2024, 1, 1), dt.date(2024, 2, 1), None, "007", "", D(2024, 1, 1))],
    }
