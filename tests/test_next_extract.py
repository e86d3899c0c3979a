"""Loading the following extract over a loaded warehouse: merge reports, stale rows and the refreshed slice."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from armazem.plans import analytical_slice, loads
from armazem.plans.warehouse import Warehouse
from armazem.plans.warehouse_sql import WAREHOUSE_CTES
from armazem.session import new_run_folder
from armazem.sources.extracts import CHANGED_BY, Extracts, UpdatedExtracts

from .compare import duck, rows_of
from .sources import D, base_tables, write_snapshot

SLICE = analytical_slice.SLICE_TABLE
FACTS = {"FatoVenda": ("fato_venda", "chave_negocio", "valor_venda_real"), "FatoContasAReceber": ("fato_receber", "id_dim_conta_receber", "valor_atual")}


def updated_duck(sf_dir):
    """DuckDB with the changed rows of the following extract laid over the tables."""
    con = duck(sf_dir)
    for name, key in CHANGED_BY.items():
        old, new = (f"read_parquet('{os.path.join(sf_dir, name + suffix)}.parquet')" for suffix in ("", "_alteracao"))
        same = " AND ".join(f"n.{k} = o.{k}" for k in key)
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {old} o WHERE NOT EXISTS (SELECT 1 FROM {new} n WHERE {same}) UNION ALL BY NAME SELECT * FROM {new}")
    return con


def stored_rows(con, table):
    cur = con.execute(WAREHOUSE_CTES + f"SELECT * FROM {FACTS[table][0]}")
    names = [d[0] for d in cur.description]
    return {row[names.index(FACTS[table][1])]: dict(zip(names, row, strict=True)) for row in cur.fetchall()}


@pytest.fixture(scope="module")
def folder(data_dir):
    """The copy with nulls, repeated rows and repeated keys, where present."""
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.01")


def test_merge_report_and_stale_rows_match_reference_sql(spark, folder):
    report = {r.table_name: r for r in loads.run_warehouse_next_refresh(spark, folder).collect()}
    assert len(report) == 10
    stale = loads.run_stale_fact_rows(spark, folder).collect()
    before, after = duck(folder), updated_duck(folder)
    for table, (_, key, amount) in FACTS.items():
        old, new = stored_rows(before, table), stored_rows(after, table)
        inserted, kept = new.keys() - old.keys(), old.keys() - new.keys()
        updated = [k for k in new.keys() & old.keys() if new[k] != old[k]]
        assert tuple(report[table])[1:] == (len(inserted), len(updated), len(new) - len(inserted) - len(updated), len(kept), len(old) + len(inserted))
        assert updated and inserted
        found = {row.row_key: (row.id_dim_cliente, row.amount) for row in stale if row.table_name == table}
        assert found == {str(k): (old[k]["id_dim_cliente"], old[k][amount]) for k in kept}
    for table in report.keys() - FACTS.keys():
        assert (report[table].inserted, report[table].updated, report[table].kept) == (0, 0, 0)


def test_refreshed_slice_equals_a_full_export(spark, folder):
    rows = analytical_slice.run_slice_incremental_months(spark, folder)
    full = analytical_slice.build_slice(loads.refreshed_warehouse(spark, folder))
    columns = analytical_slice.SLICE_COLUMNS
    assert rows_of([r.asDict() for r in rows.collect()], columns, 6) == rows_of([r.asDict() for r in full.collect()], columns, 6)
    months = {(r.ano, r.mes): r.regravado for r in rows.select("ano", "mes", "regravado").distinct().collect()}

    numbers, changed = set(), set()
    old, new = ({table: stored_rows(con, table) for table in FACTS} for con in (duck(folder), updated_duck(folder)))
    for key, row in new["FatoContasAReceber"].items():
        if old["FatoContasAReceber"].get(key) != row:
            numbers |= {row["numero_nf"], old["FatoContasAReceber"].get(key, row)["numero_nf"]} - {None}
    for key in old["FatoVenda"].keys() | new["FatoVenda"].keys():
        versions = [side["FatoVenda"][key] for side in (old, new) if key in side["FatoVenda"]]
        differs = key in new["FatoVenda"] and (len(versions) == 1 or versions[0] != versions[1])
        changed |= {row["id_dim_tempo_venda"] // 100 for row in versions if differs or row["numero_nf"] in numbers}
    assert {month for month, rewritten in months.items() if rewritten} == {(m // 100, m % 100) for m in changed}
    assert changed and not all(months.values())


def snapshot(spark):
    """Sales in three months, the second with a receivable; then the first is corrected."""
    tables = base_tables()
    tables["nota_fiscal"] = [(i, 2, 1, 1, D(2024, i, 5), f"{i:09d}", None) for i in (1, 2, 3)]
    tables["item_nota_fiscal"] = [(10 + i, i, 100, 1, None, Decimal(5)) for i in (1, 2, 3)]
    tables["parcela"] = [(7, 2, 1, Decimal(5))]
    tables["conta_receber"] = [(70, 7, 2, 1, Decimal(5), Decimal(5), D(2024, 3, 1), None, D(2024, 2, 6))]
    folder = write_snapshot(spark, tables)
    changes = {name: [] for name in CHANGED_BY}
    changes["nota_fiscal"] = [(1, 2, 10, 1, D(2024, 1, 6), "000000001", None), (3, 2, 1, 1, D(2024, 3, 5), "000000003", None)]
    src = Extracts(spark, folder)
    for name, rows in changes.items():
        spark.createDataFrame(rows, src.table(name).schema).write.parquet(f"{folder}/{name}_alteracao.parquet")
    return folder


def test_only_changed_months_are_written(spark):
    folder = snapshot(spark)
    wh = Warehouse(spark, new_run_folder(spark, "slice-months"))
    wh.refresh(Extracts(spark, folder))
    analytical_slice.export_slice(wh)
    files = set(analytical_slice.read_slice(wh).inputFiles())
    assert analytical_slice.refresh_slice(wh) == [] and wh.store.current_version(SLICE) == 1

    src = UpdatedExtracts(spark, folder)
    for _ in range(2):
        wh.load_fact_sales(src)
        wh.load_fact_receivables(src)
        write = wh.store.write
        wh.store.write = lambda *args, **kwargs: write(*args, **{**kwargs, "check": lambda _: 1 / 0})
        if wh.store.current_version(SLICE) == 1:
            with pytest.raises(ZeroDivisionError):  # stopped before its commit: the old slice stays
                analytical_slice.refresh_slice(wh)
            assert set(analytical_slice.read_slice(wh).inputFiles()) == files
        wh.store.write = write
        rewritten = analytical_slice.refresh_slice(wh)
        assert rewritten == ([202401] if wh.report("FatoVenda").changes["updated"] else [])
    now = {name for name in analytical_slice.read_slice(wh).inputFiles()}
    assert {name for name in files if "mes=1" not in name} == now & files and len(now) == 3
    assert {(r.id_dim_cliente, r.data_venda) for r in analytical_slice.read_slice(wh).collect()} == {(10, dt.date(2024, 1, 6)), (1, dt.date(2024, 2, 5)), (1, dt.date(2024, 3, 5))}
    assert wh.load_changes(("FatoVenda",)).collect() == [("FatoVenda", 0, 0, 3, 0, 3)]

    # A receivable of February's invoice is paid, and a customer is renamed who bought in January only.
    paid = src.conta_receber.withColumn("data_recebimento", F.lit(D(2024, 2, 20)).cast("timestamp_ntz")).withColumn("id_situacao", F.lit(1).cast("bigint"))
    wh.load_fact_receivables(src, receivables=paid)
    assert analytical_slice.refresh_slice(wh) == [202402]
    renamed = wh.table("DimCliente").filter("id_dim_cliente = 10").withColumn("cliente", F.lit("Loja Y"))
    wh.merge_batch("DimCliente", renamed)
    assert analytical_slice.refresh_slice(wh) == [202401]
    assert {r.cliente for r in analytical_slice.read_slice_month(wh, 2024, 1).collect()} == {"Loja Y"}
    assert analytical_slice.read_slice(wh).count() == 3
