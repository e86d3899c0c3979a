"""Sales reports over the sales fact and its dimensions.

Every report aggregates the fact first and joins dimension attributes to
the aggregate, so dimension joins see one row per group rather than one
per line.  Totals for shares are scalar subqueries, not windows over all
groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.functions import invoice_of_key, key_to_date, months_between_starts
from armazem.operators.dimensional import attach
from armazem.operators.features import next_day
from armazem.plans.analytical_slice import invoice_totals as _invoice_totals
from armazem.plans.warehouse import Warehouse, loaded_warehouse
from armazem.plans.warehouse_sql import WAREHOUSE_CTES as _W, key_date as _kd
from armazem.session import work_root

AS_OF = dt.date(2025, 1, 15)


def _sales_dated(sales: DataFrame) -> DataFrame:
    d = key_to_date("id_dim_tempo_venda")
    return sales.withColumn("data", d).withColumn("ano", F.year(d)).withColumn("mes", F.month(d)).withColumn(
        "invoice", invoice_of_key("chave_negocio")
    )


def repurchase_rate_by_customer_type(totals: DataFrame, customers: DataFrame, horizon: int = 90) -> DataFrame:
    """Share of purchases followed by a later purchase of the same customer within ``horizon`` days."""
    purchases = totals.select("id_dim_cliente", key_to_date("id_dim_tempo_venda").alias("data"))
    nxt = next_day(purchases, "id_dim_cliente", "data")
    rows = purchases.join(nxt, ["id_dim_cliente", "data"], "left")
    rows = rows.withColumn("repurchased", F.datediff("__next_day", "data") <= horizon)
    per_customer = rows.groupBy("id_dim_cliente").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(F.col("repurchased")).alias("repurchased")
    )
    typed = attach(per_customer, customers, "id_dim_cliente", "id_dim_cliente", ["tipo_cliente"])
    out = typed.groupBy("tipo_cliente").agg(
        F.sum("purchases").cast("bigint").alias("purchases"), F.sum("repurchased").cast("bigint").alias("repurchased")
    )
    return out.withColumn("rate", (F.col("repurchased") / F.col("purchases")).cast("double"))


def monthly_sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and lines per (year, month, category) of sale."""
    per_product = _sales_dated(sales).groupBy("ano", "mes", "id_dim_produto").agg(
        F.sum("valor_venda_real").alias("revenue"), F.sum("quantidade").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    typed = attach(per_product, products, "id_dim_produto", "id_dim_produto", ["categoria"])
    return typed.groupBy("ano", "mes", "categoria").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def _top(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest revenue (ties by ``key``), with rank 1..n: a top-k report."""
    top = df.filter(F.col("revenue").isNotNull()).orderBy(F.desc("revenue"), F.asc(key)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc(key))).cast("int"))


def top_products_by_revenue(sales: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    per = _sales_dated(sales).groupBy("id_dim_produto").agg(
        F.sum("valor_venda_real").alias("revenue"),
        F.sum("quantidade").cast("bigint").alias("units"),
        F.countDistinct("invoice").alias("invoices"),
    )
    top = _top(per, "id_dim_produto", n)
    named = attach(top, products, "id_dim_produto", "id_dim_produto", ["descricao_produto"])
    return named.select("rank", "id_dim_produto", "descricao_produto", "revenue", "units", "invoices")


def top_customers_by_revenue(sales: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    per = _sales_dated(sales).groupBy("id_dim_cliente").agg(
        F.sum("valor_venda_real").alias("revenue"), F.countDistinct("invoice").alias("invoices")
    )
    top = _top(per, "id_dim_cliente", n)
    named = attach(top, customers, "id_dim_cliente", "id_dim_cliente", ["cliente", "tipo_cliente"])
    return named.select("rank", "id_dim_cliente", "cliente", "tipo_cliente", "revenue", "invoices")


def seller_monthly_performance(sales: DataFrame) -> DataFrame:
    """Revenue, invoices and customers per seller and month, ranked within the month (ties share a rank).

    Sellers are ranked within ranges of revenue; the sellers of a month in
    higher ranges are added, so no task orders a whole month.  An invoice has
    one seller and one customer.
    """
    work_root(sales.sparkSession)
    keys = ["ano", "mes", "id_dim_vendedor"]
    per_invoice = _sales_dated(sales).groupBy(*keys, "id_dim_cliente", "invoice").agg(F.sum("valor_venda_real").alias("revenue"))
    per_customer = per_invoice.groupBy(*keys, "id_dim_cliente").agg(F.sum("revenue").alias("revenue"), F.count("invoice").alias("invoices"))
    per = per_customer.groupBy(*keys).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.count("id_dim_cliente").alias("customers"),
    ).checkpoint()  # read three times below
    edges = per.select(F.percentile_approx("revenue", [i / 100 for i in range(1, 100)], 10000)).scalar()
    place = F.when(F.col("revenue").isNull(), -1).otherwise(F.array_position(F.sort_array(F.array_append(edges, F.col("revenue"))), F.col("revenue")))
    ranged = per.withColumn("__range", place)
    # One row per month and range: a bounded table.
    higher = Window.partitionBy("ano", "mes").orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)
    above = ranged.groupBy("ano", "mes", "__range").agg(F.count(F.lit(1)).alias("n")).select(
        "ano", "mes", "__range", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("__above")
    )
    within = F.rank().over(Window.partitionBy("ano", "mes", "__range").orderBy(F.desc_nulls_last("revenue")))
    ranked = ranged.withColumn("__within", within).join(F.broadcast(above), ["ano", "mes", "__range"])
    return ranked.select(*keys, "revenue", "invoices", "customers", (F.col("__within") + F.col("__above")).cast("int").alias("month_rank"))


def supplier_revenue_share(sales: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    per_product = sales.groupBy("id_dim_produto").agg(F.sum("valor_venda_real").alias("revenue"))
    with_supplier = attach(per_product, products, "id_dim_produto", "id_dim_produto", ["id_fornecedor"])
    per = with_supplier.groupBy("id_fornecedor").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    named = attach(per, suppliers, "id_fornecedor", "id_dim_fornecedor", ["fornecedor"])
    total = per.select(F.sum("revenue")).scalar()
    return named.select(
        "id_fornecedor", "fornecedor", "revenue", (F.col("revenue").cast("double") / total.cast("double")).alias("share")
    )


def payment_method_mix(sales: DataFrame, methods: DataFrame) -> DataFrame:
    per = _sales_dated(sales).groupBy("ano", "id_dim_forma_pagamento").agg(
        F.countDistinct("invoice").alias("invoices"), F.sum("valor_venda_real").alias("revenue")
    )
    # One row per (year, method): a bounded table per year.
    year_total = F.sum("revenue").over(Window.partitionBy("ano"))
    per = per.withColumn("share", F.col("revenue").cast("double") / year_total.cast("double"))
    named = attach(per, methods, "id_dim_forma_pagamento", "id_dim_forma_pagamento", ["descricao_forma_pagamento"], small=True)
    return named.select("ano", "id_dim_forma_pagamento", "descricao_forma_pagamento", "invoices", "revenue", "share")


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    per_invoice = _sales_dated(sales).groupBy("invoice").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantidade").alias("units"))
    return per_invoice.groupBy("lines").agg(F.count(F.lit(1)).alias("invoices"), F.sum("units").cast("bigint").alias("units"))


def yearly_revenue_growth(sales: DataFrame) -> DataFrame:
    per = _sales_dated(sales).groupBy("ano").agg(F.sum("valor_venda_real").alias("revenue"), F.countDistinct("invoice").alias("invoices"))
    prev = per.select((F.col("ano") + 1).alias("ano"), F.col("revenue").alias("prev_revenue"))
    joined = per.join(prev, "ano", "left")
    growth = F.when(F.col("prev_revenue") != 0, F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return joined.select("ano", "revenue", "invoices", growth.alias("growth"))


def customer_rfm(sales: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and value per customer; an invoice has one customer and one day."""
    revenue = F.sum("revenue").alias("revenue")
    per_invoice = _sales_dated(sales).groupBy("id_dim_cliente", "data", "invoice").agg(F.sum("valor_venda_real").alias("revenue"))
    per_day = per_invoice.groupBy("id_dim_cliente", "data").agg(F.count("invoice").alias("invoices"), revenue)
    per = per_day.groupBy("id_dim_cliente").agg(
        F.max("data").alias("last_purchase"),
        F.sum("invoices").cast("bigint").alias("frequency"),
        F.count("data").alias("purchase_days"),
        F.sum("revenue").cast("decimal(28,2)").alias("monetary"),
    )
    return per.select(
        "id_dim_cliente", "last_purchase", F.datediff(F.lit(as_of), F.col("last_purchase")).alias("recency_days"),
        "frequency", "purchase_days", "monetary",
    )


def customer_purchase_gaps(sales: DataFrame, horizon: int = 90) -> DataFrame:
    days = _sales_dated(sales).select("id_dim_cliente", "data")
    gaps = next_day(days, "id_dim_cliente", "data").withColumn("gap", F.datediff("__next_day", "data"))
    per = gaps.groupBy("id_dim_cliente").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("gap").cast("int").alias("min_gap"),
        F.avg("gap").cast("double").alias("avg_gap"),
        F.max("gap").cast("int").alias("max_gap"),
        F.count_if(F.col("gap") <= horizon).alias("within_90"),
    )
    return per.filter(F.col("purchase_days") >= 2)


def first_purchase_cohort_retention(sales: DataFrame) -> DataFrame:
    months = _sales_dated(sales).select("id_dim_cliente", F.trunc("data", "month").alias("month")).distinct()
    cohorts = months.groupBy("id_dim_cliente").agg(F.min("month").alias("cohort"))
    rows = months.join(cohorts, "id_dim_cliente").withColumn("months_since", months_between_starts("month", "cohort"))
    per = rows.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = per.filter(F.col("months_since") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    return per.join(sizes, "cohort").select("cohort", "months_since", "customers", "cohort_size")


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per month by HyperLogLog++ (relative error ``rsd``), and exact lines."""
    per = _sales_dated(sales).groupBy("ano", "mes").agg(
        F.approx_count_distinct("id_dim_cliente", rsd).alias("customers"), F.count(F.lit(1)).alias("lines")
    )
    return per.withColumn("customers", F.least("customers", "lines"))


def approx_invoice_value_quantiles(totals: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90, p99 of invoice totals per customer type by a mergeable quantile sketch."""
    typed = attach(totals.filter(F.col("valor_total_venda").isNotNull()), customers, "id_dim_cliente", "id_dim_cliente", ["tipo_cliente"])
    q = F.percentile_approx(F.col("valor_total_venda").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = typed.groupBy("tipo_cliente").agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
    return per.select("tipo_cliente", "invoices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# -- jobs over one source snapshot -------------------------------------------------


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return loaded_warehouse(spark, source_dir)


def run_invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _invoice_totals(_wh(spark, source_dir).table("FatoVenda"))


def run_repurchase_rate_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return repurchase_rate_by_customer_type(_invoice_totals(wh.table("FatoVenda")), wh.table("DimCliente"))


def run_monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return monthly_sales_by_category(wh.table("FatoVenda"), wh.table("DimProduto"))


def run_top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return top_products_by_revenue(wh.table("FatoVenda"), wh.table("DimProduto"))


def run_top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return top_customers_by_revenue(wh.table("FatoVenda"), wh.table("DimCliente"))


def run_seller_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_monthly_performance(_wh(spark, source_dir).table("FatoVenda"))


def run_supplier_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return supplier_revenue_share(wh.table("FatoVenda"), wh.table("DimProduto"), wh.table("DimFornecedor"))


def run_payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return payment_method_mix(wh.table("FatoVenda"), wh.table("DimFormaPagamento"))


def run_basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_size_distribution(_wh(spark, source_dir).table("FatoVenda"))


def run_yearly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_revenue_growth(_wh(spark, source_dir).table("FatoVenda"))


def run_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rfm(_wh(spark, source_dir).table("FatoVenda"))


def run_customer_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_purchase_gaps(_wh(spark, source_dir).table("FatoVenda"))


def run_first_purchase_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_purchase_cohort_retention(_wh(spark, source_dir).table("FatoVenda"))


def run_approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_monthly(_wh(spark, source_dir).table("FatoVenda"))


def run_approx_invoice_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return approx_invoice_value_quantiles(_invoice_totals(wh.table("FatoVenda")), wh.table("DimCliente"))


# -- reference SQL (DuckDB) of what these jobs return ------------------------------

_FV = f"(SELECT *, {_kd('id_dim_tempo_venda')} AS data, split_part(chave_negocio, '_', 1) AS invoice FROM fato_venda)"

INVOICE_TOTALS_SQL = _W + "SELECT * FROM invoice_totals"
REPURCHASE_RATE_BY_CUSTOMER_TYPE_SQL = _W + f"""
, p AS (SELECT id_dim_cliente, {_kd('id_dim_tempo_venda')} AS d FROM invoice_totals),
days AS (SELECT DISTINCT id_dim_cliente, d FROM p),
nx AS (SELECT id_dim_cliente, d, lead(d) OVER (PARTITION BY id_dim_cliente ORDER BY d) AS nd FROM days)
SELECT c.tipo_cliente, count(*) AS purchases, count(*) FILTER (WHERE nx.nd - p.d <= 90) AS repurchased,
       (count(*) FILTER (WHERE nx.nd - p.d <= 90))::DOUBLE / count(*) AS rate
FROM p JOIN nx USING (id_dim_cliente, d) LEFT JOIN dim_cliente c USING (id_dim_cliente) GROUP BY c.tipo_cliente"""
MONTHLY_SALES_BY_CATEGORY_SQL = _W + f"""
SELECT year(s.data) AS ano, month(s.data) AS mes, p.categoria, sum(s.valor_venda_real) AS revenue,
       CAST(sum(s.quantidade) AS BIGINT) AS units, count(*) AS lines
FROM {_FV} s LEFT JOIN dim_produto p ON s.id_dim_produto = p.id_dim_produto GROUP BY ALL"""
TOP_PRODUCTS_BY_REVENUE_SQL = _W + f"""
, per AS (SELECT id_dim_produto, sum(valor_venda_real) AS revenue, CAST(sum(quantidade) AS BIGINT) AS units,
                 count(DISTINCT invoice) AS invoices FROM {_FV} GROUP BY id_dim_produto HAVING sum(valor_venda_real) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, id_dim_produto) AS INTEGER) AS rank, per.id_dim_produto,
       p.descricao_produto, revenue, units, invoices
FROM per LEFT JOIN dim_produto p USING (id_dim_produto) ORDER BY revenue DESC, id_dim_produto LIMIT 20"""
TOP_CUSTOMERS_BY_REVENUE_SQL = _W + f"""
, per AS (SELECT id_dim_cliente, sum(valor_venda_real) AS revenue, count(DISTINCT invoice) AS invoices
          FROM {_FV} GROUP BY id_dim_cliente HAVING sum(valor_venda_real) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, id_dim_cliente) AS INTEGER) AS rank, per.id_dim_cliente,
       c.cliente, c.tipo_cliente, revenue, invoices
FROM per LEFT JOIN dim_cliente c USING (id_dim_cliente) ORDER BY revenue DESC, id_dim_cliente LIMIT 20"""
SELLER_MONTHLY_PERFORMANCE_SQL = _W + f"""
, per AS (SELECT year(data) AS ano, month(data) AS mes, id_dim_vendedor, sum(valor_venda_real) AS revenue,
                 count(DISTINCT invoice) AS invoices, count(DISTINCT id_dim_cliente) AS customers FROM {_FV} GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY ano, mes ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS month_rank FROM per"""
SUPPLIER_REVENUE_SHARE_SQL = _W + f"""
, per AS (SELECT p.id_fornecedor, sum(s.valor_venda_real) AS revenue FROM {_FV} s
          LEFT JOIN dim_produto p ON s.id_dim_produto = p.id_dim_produto GROUP BY p.id_fornecedor)
SELECT per.id_fornecedor, f.fornecedor, revenue, revenue::DOUBLE / (SELECT sum(revenue) FROM per)::DOUBLE AS share
FROM per LEFT JOIN dim_fornecedor f ON per.id_fornecedor = f.id_dim_fornecedor"""
PAYMENT_METHOD_MIX_SQL = _W + f"""
, per AS (SELECT year(data) AS ano, id_dim_forma_pagamento, count(DISTINCT invoice) AS invoices,
                 sum(valor_venda_real) AS revenue FROM {_FV} GROUP BY ALL)
SELECT ano, per.id_dim_forma_pagamento, f.descricao_forma_pagamento, invoices, revenue,
       revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY ano))::DOUBLE AS share
FROM per LEFT JOIN dim_forma f USING (id_dim_forma_pagamento)"""
BASKET_SIZE_DISTRIBUTION_SQL = _W + f"""
SELECT lines, count(*) AS invoices, CAST(sum(units) AS BIGINT) AS units
FROM (SELECT invoice, count(*) AS lines, sum(quantidade) AS units FROM {_FV} GROUP BY invoice) GROUP BY lines"""
YEARLY_REVENUE_GROWTH_SQL = _W + f"""
, per AS (SELECT year(data) AS ano, sum(valor_venda_real) AS revenue, count(DISTINCT invoice) AS invoices FROM {_FV} GROUP BY 1)
SELECT a.ano, a.revenue, a.invoices,
       CASE WHEN b.revenue <> 0 THEN a.revenue::DOUBLE / b.revenue::DOUBLE - 1 END AS growth
FROM per a LEFT JOIN per b ON b.ano = a.ano - 1"""
CUSTOMER_RFM_SQL = _W + f"""
SELECT id_dim_cliente, max(data) AS last_purchase, CAST(DATE '2025-01-15' - max(data) AS INTEGER) AS recency_days,
       count(DISTINCT invoice) AS frequency, count(DISTINCT data) AS purchase_days, sum(valor_venda_real) AS monetary
FROM {_FV} GROUP BY id_dim_cliente"""
CUSTOMER_PURCHASE_GAPS_SQL = _W + f"""
, days AS (SELECT DISTINCT id_dim_cliente, data FROM {_FV}),
g AS (SELECT id_dim_cliente, lead(data) OVER (PARTITION BY id_dim_cliente ORDER BY data) - data AS gap FROM days)
SELECT id_dim_cliente, count(*) AS purchase_days, CAST(min(gap) AS INTEGER) AS min_gap, avg(gap)::DOUBLE AS avg_gap,
       CAST(max(gap) AS INTEGER) AS max_gap, count(*) FILTER (WHERE gap <= 90) AS within_90
FROM g GROUP BY id_dim_cliente HAVING count(*) >= 2"""
FIRST_PURCHASE_COHORT_RETENTION_SQL = _W + f"""
, m AS (SELECT DISTINCT id_dim_cliente, date_trunc('month', data)::DATE AS month FROM {_FV}),
c AS (SELECT id_dim_cliente, min(month) AS cohort FROM m GROUP BY 1),
per AS (SELECT cohort, CAST((year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS INTEGER) AS months_since,
               count(*) AS customers FROM m JOIN c USING (id_dim_cliente) GROUP BY ALL)
SELECT per.cohort, months_since, per.customers, s.customers AS cohort_size
FROM per JOIN (SELECT cohort, customers FROM per WHERE months_since = 0) s USING (cohort)"""
SALES_DAILY_TOTALS_SQL = _W + f"""
SELECT data, count(*) AS lines, count(DISTINCT invoice) AS invoices, sum(valor_venda_real) AS revenue
FROM {_FV} GROUP BY data"""
