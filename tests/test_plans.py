"""Physical plans keep to the shapes the jobs are designed for."""

from armazem.operators.features import repurchase_labels
from armazem.plans import analytical_slice, facts, modelling, quality, sales
from armazem.plans.warehouse import loaded_warehouse
from armazem.sources.extracts import Extracts

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_or_cartesian_steps(spark, small_dir):
    wh = loaded_warehouse(spark, small_dir)
    src = Extracts(spark, small_dir)
    prepared = facts.prepare_sales(
        src.nota_fiscal, src.item_nota_fiscal, wh.keys("DimProduto"), wh.keys("DimCliente"), wh.keys("DimVendedor"),
        wh.keys("DimFormaPagamento"),
    )
    frames = [
        prepared,
        analytical_slice.build_slice(wh),
        repurchase_labels(analytical_slice.read_slice(analytical_slice.exported_slice(spark, small_dir)), "row"),
        sales.run_supplier_revenue_share(spark, small_dir),
        sales.run_top_customers_by_revenue(spark, small_dir),
    ]
    for df in frames:
        plan = plan_of(df)
        for word in FORBIDDEN:
            assert word not in plan, f"{word} in plan:\n{plan}"


def test_month_read_prunes_partitions_and_scans_prune_columns(spark, small_dir):
    month = analytical_slice.run_read_slice_month(spark, small_dir)
    plan = plan_of(month)
    assert "PartitionFilters: [isnotnull(ano" in plan and "(mes" in plan
    fact = loaded_warehouse(spark, small_dir).table("FatoVenda").select("id_dim_produto").filter("id_dim_produto > 10")
    scan = plan_of(fact)
    assert "ReadSchema: struct<id_dim_produto:bigint>" in scan
    assert "PushedFilters: [IsNotNull(id_dim_produto), GreaterThan(id_dim_produto,10)]" in scan


def test_binned_auc_is_within_tolerance_of_exact(spark, small_dir):
    table = modelling.trained(spark, small_dir).training_table()
    exact = {r.feature: (r.rows, r.auc) for r in modelling.univariate_auc(table, exact=True).collect()}
    binned = {r.feature: (r.rows, r.auc) for r in modelling.univariate_auc(table, exact=False).collect()}
    assert set(exact) == set(binned) == {"valor_total_venda", "quantidade_total_itens", "valor_parcela", "numero_parcela"}
    for f in exact:
        assert exact[f][0] == binned[f][0]
        assert abs(exact[f][1] - binned[f][1]) <= 0.005


def test_references_are_looked_up_once_for_each_value(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large dimensions
    try:
        plan = quality.run_foreign_key_violations(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    inputs = [plan[i + 1] for i, line in enumerate(plan) if "Join LeftAnti" in line]
    assert len(inputs) == 16 and all("Aggregate" in line for line in inputs)


def test_fact_rows_are_shuffled_before_they_grow_wide(spark, small_dir):
    wh, src = loaded_warehouse(spark, small_dir), Extracts(spark, small_dir)
    keys = [wh.keys(name) for name in ("DimProduto", "DimCliente", "DimVendedor", "DimFormaPagamento")]
    matched = facts.receivable_rows(src.conta_receber, src.parcela, src.nota_fiscal)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large dimensions
    try:
        plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (facts.prepare_sales(src.nota_fiscal, src.item_nota_fiscal, *keys), matched)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    last = [next(line for line in plan.splitlines() if "Join" in line) for plan in plans]
    assert "item_nf" in last[0] and "id_parcela" in last[1]
    few = facts.receivable_rows(src.conta_receber, src.parcela, src.nota_fiscal, few=True).select(*matched.columns)
    assert matched.count() == few.count() > 0 and matched.exceptAll(few).isEmpty()


def test_the_slice_names_customers_before_receivables_multiply_the_rows(spark, small_dir):
    plan = analytical_slice.build_slice(loaded_warehouse(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [line for line in plan if "Join LeftOuter" in line]
    order = [next(i for i, line in enumerate(joins) if name in line) for name in ("r_numero_nf", "__id_dim_cliente_r")]
    assert order == sorted(order)  # the outermost join comes first
