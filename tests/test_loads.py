import datetime as dt
import decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from armazem.operators.checks import LoadError
from armazem.plans.loads import sales_line_rejects, stale_rows
from armazem.plans.warehouse import fresh_warehouse
from armazem.sources.extracts import Extracts
from armazem.specs import LOAD_ORDER

from .sources import D, base_tables, write_snapshot


def load(spark, tables, upto=LOAD_ORDER):
    wh = fresh_warehouse(spark, "test-wh")
    wh.refresh(Extracts(spark, write_snapshot(spark, tables)), upto)
    return wh


def test_exact_repeats_collapse_before_trimming(spark):
    t = base_tables()
    t["forma_pagamento"] = [(1, "Pix"), (1, "Pix")]
    wh = load(spark, t, ("DimFormaPagamento",))
    assert wh.table("DimFormaPagamento").collect() == [(1, "Pix")]
    t["forma_pagamento"] = [(1, "Pix"), (1, "Pix ")]
    with pytest.raises(LoadError):
        load(spark, t, ("DimFormaPagamento",))


def test_person_and_company_sharing_an_id_fail_the_customer_load(spark):
    t = base_tables()
    t["pessoa_juridica"] = [(1, "Empresa", "1")]
    wh = fresh_warehouse(spark, "test-wh")
    with pytest.raises(LoadError):
        wh.refresh(Extracts(spark, write_snapshot(spark, t)), ("DimCliente",))
    assert not wh.store.exists("DimCliente")


def test_product_rules(spark):
    t = base_tables()
    t["produto"] = [(100, 10, 1, "Suco"), (102, 10, 99, "Sem categoria")]
    wh = load(spark, t, ("DimFornecedor", "DimProduto"))
    assert [r.id_dim_produto for r in wh.table("DimProduto").collect()] == [100]
    t["produto"] = [(100, 77, 1, "Fornecedor desconhecido")]
    with pytest.raises(LoadError):
        load(spark, t, ("DimFornecedor", "DimProduto"))


def test_customer_dimension_cleaning_and_idempotent_rerun(spark):
    t = base_tables()
    wh = load(spark, t, ("DimCliente",))
    rows = sorted(wh.table("DimCliente").collect())
    assert rows == [(1, "Ana", "Fisica"), (2, "Bruno", "Fisica"), (10, "Loja X", "Juridica")]
    wh.refresh(Extracts(spark, write_snapshot(spark, t)), ("DimCliente",))
    assert sorted(wh.table("DimCliente").collect()) == rows


def test_sales_keys_rejects_and_invoices_without_lines(spark):
    t = base_tables()
    t["nota_fiscal"] = [
        (1, 2, 1, 1, D(2024, 1, 5), "000000001", decimal.Decimal("9.90")),
        (2, 2, 1, 1, D(2024, 1, 6), "000000002", None),
        (3, 2, 999, 1, D(2024, 1, 6), "000000003", None),
    ]
    t["item_nota_fiscal"] = [(10, 1, 100, 2, None, decimal.Decimal("9.90")), (11, 3, 100, 1, None, None), (12, 77, 100, 1, None, None)]
    wh = load(spark, t)
    fact = wh.table("FatoVenda").collect()
    assert [(r.chave_negocio, r.id_dim_tempo_venda, r.valor_total_nf) for r in fact] == [("1_10", 20240105, decimal.Decimal("9.90"))]
    rejects = sorted(sales_line_rejects(wh).collect())
    assert rejects == [(2, None, True, False, False), (3, 11, False, True, False)]
    report = wh.reports["FatoVenda"]
    assert (report.rows_read, report.rows_rejected, report.rows_written) == (3, 2, 1)


def test_unknown_seller_fails_and_leaves_sales_unchanged(spark):
    t = base_tables()
    wh = load(spark, t)
    before = wh.table("FatoVenda").collect()
    t["nota_fiscal"] = [(1, 555, 1, 1, D(2024, 1, 5), "000000001", None)]
    with pytest.raises(LoadError):
        wh.load_fact_sales(Extracts(spark, write_snapshot(spark, t)))
    assert wh.table("FatoVenda").collect() == before


def test_receivable_dates_and_latest_accepted_version(spark):
    t = base_tables()
    t["parcela"] = [(50, 1, 1, decimal.Decimal("5.00")), (51, 1, 2, decimal.Decimal("5.00")), (52, 1, 3, None)]
    t["conta_receber"] = [
        (500, 50, 2, 1, None, None, D(2040, 1, 1), None, D(2024, 1, 1)),
        (501, 51, 1, 1, None, None, D(2024, 2, 1), D(2051, 1, 1), D(2024, 1, 1)),
        (502, 52, 2, 1, None, decimal.Decimal("1.00"), D(2024, 3, 1), None, D(2024, 1, 1)),
        (502, 52, 1, 1, None, decimal.Decimal("2.00"), D(2024, 3, 1), D(2024, 3, 2, 15), D(2024, 2, 1)),
        (502, 52, 1, 1, None, decimal.Decimal("3.00"), None, None, D(2024, 3, 1)),
    ]
    wh = load(spark, t)
    rows = {r.id_dim_conta_receber: r for r in wh.table("FatoContasAReceber").collect()}
    assert set(rows) == {501, 502}
    assert rows[501].id_dim_tempo_recebimento is None
    assert (rows[502].valor_atual, rows[502].id_dim_tempo_recebimento) == (decimal.Decimal("2.00"), 20240302)


def test_receivables_are_checked_while_they_are_written(spark):
    t = base_tables()
    t["parcela"] = [(50, 1, 1, decimal.Decimal("5.00"))]
    t["conta_receber"] = [(500, 50, 2, 1, None, None, D(2024, 2, 1), None, D(2024, 1, 1))]
    wh = load(spark, t)
    staged = {path.name.rpartition("-")[0] for path in Path(wh.root, "staging").glob("FatoContasAReceber*")}
    assert staged == {"FatoContasAReceber_raw", "FatoContasAReceber_transformed"}  # the current versions are written once, as the table
    before = wh.table("FatoContasAReceber").collect()
    t["conta_receber"] = [(500, 50, 2, 99, None, None, D(2024, 2, 1), None, D(2024, 1, 2))]
    with pytest.raises(LoadError, match="id_dim_forma_pagamento resolved: 1"):
        wh.load_fact_receivables(Extracts(spark, write_snapshot(spark, t)))
    assert wh.table("FatoContasAReceber").collect() == before


def test_stored_rows_tell_whether_the_last_load_brought_them(spark):
    t = base_tables()
    t["item_nota_fiscal"] = [(10, 1, 100, 2, None, None), (11, 1, 100, 1, None, None)]
    wh, both = load(spark, t), Extracts(spark, write_snapshot(spark, t))
    one = both.item_nota_fiscal.filter("id = 10")
    assert wh.kept("FatoVenda").count() == 0
    for _ in range(2):
        wh.load_fact_sales(both, lines=one)
        assert [r.chave_negocio for r in wh.kept("FatoVenda").collect()] == ["1_11"]
    assert [(r.row_key, r.reason) for r in stale_rows(wh).filter("table_name = 'FatoVenda'").collect()] == [("1_11", "absent")]
    assert wh.changed_since("FatoVenda", 1).count() == 0
    wh.load_fact_sales(both)
    assert wh.kept("FatoVenda").count() == 0 and wh.report("FatoVenda").changes["unchanged"] == 2


def test_empty_payables_fail_and_empty_receivables_skip(spark):
    t = base_tables()
    t["conta_pagar"] = []
    wh = fresh_warehouse(spark, "test-wh")
    src = Extracts(spark, write_snapshot(spark, t))
    wh.refresh(src, LOAD_ORDER[:-1])
    assert wh.reports["FatoContasAReceber"].skipped
    with pytest.raises(LoadError):
        wh.load_fact_payables(src)


def test_payables_text_is_copied_unchanged(spark):
    t = base_tables()
    t["conta_pagar"] = [
        (1, 1, 1, None, None, dt.date(2024, 1, 1), dt.date(2023, 12, 1), None, "007", "", D(2024, 1, 1)),
        (2, 1, 1, None, None, dt.date(2024, 1, 1), dt.date(2024, 2, 1), None, None, 'a, "b"\nc', D(2024, 1, 1)),
    ]
    wh = load(spark, t)
    rows = sorted(wh.table("FatoContasAPagar").select("id_dim_conta_pagar", "documento", "descricao_pagamento").collect())
    assert rows == [(1, "007", ""), (2, None, 'a, "b"\nc')]


def test_slice_totals_and_missing_receivable(spark):
    from armazem.plans.analytical_slice import export_slice

    t = base_tables()
    t["nota_fiscal"] = [
        (1, 2, 1, 1, D(2024, 1, 5), "000000001", None),
        (2, 2, 1, 1, D(2024, 1, 6), "000000002", None),
    ]
    t["item_nota_fiscal"] = [
        (10, 1, 100, 1, None, decimal.Decimal("30.00")),
        (11, 1, 100, 1, None, decimal.Decimal("70.00")),
        (12, 2, 100, 1, None, decimal.Decimal("5.00")),
    ]
    t["parcela"] = [(50, 1, 1, decimal.Decimal("50.00")), (51, 1, 2, decimal.Decimal("50.00"))]
    t["conta_receber"] = [
        (500, 50, 1, 1, None, None, D(2024, 2, 5), None, D(2024, 1, 5)),
        (501, 51, 1, 1, None, None, D(2024, 3, 5), None, D(2024, 1, 5)),
    ]
    wh = load(spark, t)
    rows = export_slice(wh).collect()
    one = [r for r in rows if r.numero_nf == "000000001"]
    two = [r for r in rows if r.numero_nf == "000000002"]
    assert len(one) == 2 and all(r.valor_total_venda == decimal.Decimal("100.00") for r in one)
    assert len(two) == 1 and two[0].situacao_titulo is None and two[0].descricao_forma_pagamento is None
    assert {(r.ano, r.mes) for r in rows} == {(2024, 1)}
    month = wh.store.read("SliceAnalitico").filter((F.col("ano") == 2024) & (F.col("mes") == 1))
    assert "PartitionFilters" in month._jdf.queryExecution().executedPlan().toString() or month.count() == 3


def test_incremental_receivables_equal_one_full_load_and_rerun_changes_nothing(spark):
    from armazem.plans.loads import receivables_incremental_merge

    t = base_tables()
    t["parcela"] = [(50, 1, 1, decimal.Decimal("5.00")), (51, 1, 2, decimal.Decimal("5.00"))]
    t["conta_receber"] = [
        (500, 50, 2, 1, None, decimal.Decimal("5.00"), D(2024, 2, 1), None, D(2022, 6, 1)),
        (500, 50, 1, 1, None, decimal.Decimal("5.10"), D(2024, 2, 1), D(2024, 2, 3), D(2023, 6, 1)),
        (501, 51, 2, 1, None, decimal.Decimal("5.00"), D(2024, 3, 1), None, D(2022, 6, 1)),
        (501, 51, None, 1, None, decimal.Decimal("9.99"), D(2024, 3, 1), None, D(2023, 6, 1)),
    ]
    full = load(spark, t)
    src = Extracts(spark, write_snapshot(spark, t))
    wh = fresh_warehouse(spark, "test-incremental", lookups=full)
    merged = sorted(receivables_incremental_merge(wh, src).collect())
    assert merged == sorted(full.table("FatoContasAReceber").collect())
    assert {r.id_dim_conta_receber: r.valor_atual for r in merged} == {500: decimal.Decimal("5.10"), 501: decimal.Decimal("5.00")}
    later = src.conta_receber.filter(F.col("atualizado_em") >= F.lit(dt.datetime(2023, 1, 1)))
    wh.load_fact_receivables(src, receivables=later)
    assert sorted(wh.table("FatoContasAReceber").collect()) == merged


def test_stopped_load_leaves_table_unchanged_and_rerun_matches(spark):
    t = base_tables()
    wh = load(spark, t)
    before = sorted(wh.table("FatoVenda").collect())
    write = wh.store.write

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped")

    src = Extracts(spark, write_snapshot(spark, t))

    def stopping_write(table, df, *args, **kwargs):
        if table == "FatoVenda":
            kwargs["check"] = stop
        return write(table, df, *args, **kwargs)

    wh.store.write = stopping_write
    with pytest.raises(RuntimeError):
        wh.load_fact_sales(src)
    wh.store.write = write
    assert sorted(wh.table("FatoVenda").collect()) == before
    wh.refresh(src)
    assert sorted(wh.table("FatoVenda").collect()) == before
