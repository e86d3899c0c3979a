"""Reports read only their own extracts, notice changed ones, and count broken rows instead of failing."""

import pytest

from armazem.operators import checks, evaluation
from armazem.plans import loads, quality, sales
from armazem.plans.training import _bounded
from armazem.plans.warehouse import loaded_warehouse
from tests.sources import base_tables, write_snapshot


def test_a_table_loads_whatever_state_other_sources_are_in(spark):
    folder = write_snapshot(spark, base_tables() | {"conta_pagar": []})
    assert {r.id_dim_cliente for r in loads.run_load_dim_customer(spark, folder).collect()} >= {1, 2, 10}
    assert sales.run_invoice_totals(spark, folder).count() == 1
    with pytest.raises(checks.LoadError):
        loads.run_load_fact_payables(spark, folder).count()


def test_changed_extracts_give_new_results(spark):
    tables = base_tables()
    folder = write_snapshot(spark, tables)
    before = loads.run_load_dim_customer(spark, folder).count()
    more = spark.createDataFrame([(3, "Carla", None)], spark.read.parquet(f"{folder}/pessoa_fisica.parquet").schema)
    more.write.mode("append").parquet(f"{folder}/pessoa_fisica.parquet")
    assert loads.run_load_dim_customer(spark, folder).count() == before + 1


def test_violations_are_counted_while_the_load_fails(spark):
    tables = base_tables()
    tables["produto"] = [(100, 99, 1, "Suco"), (101, None, 1, "Agua")]
    tables["nota_fiscal"] = [(1, 77, *tables["nota_fiscal"][0][2:])]
    tables["forma_pagamento"] = [(1, "x" * 101)]
    folder = write_snapshot(spark, tables)
    found = {(r.table_name, r.column_name): r.violations for r in quality.run_foreign_key_violations(spark, folder).collect()}
    assert {k: n for k, n in found.items() if n} == {("DimProduto", "id_fornecedor"): 1, ("FatoVenda", "id_dim_vendedor"): 1}
    long = [r for r in quality.run_column_constraint_violations(spark, folder).collect() if r.violations]
    assert [(r.table_name, r.violations) for r in long] == [("DimFormaPagamento", 1)]
    for name in ("DimProduto", "DimFormaPagamento"):
        with pytest.raises(checks.LoadError):
            loaded_warehouse(spark, folder).table(name)


def test_auc_lists_features_without_values(spark):
    rows = spark.createDataFrame([(i % 2, float(i), None) for i in range(10)], "y int, a double, b double")
    for exact in (True, False):
        found = {r.feature: (r["rows"], r.auc) for r in evaluation.auc_by_score(rows, ["a", "b"], "y", exact=exact).collect()}
        assert found["b"] == (0, None) and found["a"][0] == 10 and found["a"][1] == pytest.approx(0.6)


def test_fitted_rows_are_bounded(spark):
    rows = spark.range(20_000)
    assert _bounded(rows, 50_000).count() == 20_000
    assert 1_800 < _bounded(rows, 2_000).count() < 2_200
