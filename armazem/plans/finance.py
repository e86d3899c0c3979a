"""Receivables and payables reports over the finance facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions import key_to_date
from armazem.operators.dimensional import attach
from armazem.plans.warehouse import loaded_warehouse
from armazem.plans.warehouse_sql import WAREHOUSE_CTES as _W, key_date as _kd

AS_OF = dt.date(2025, 1, 15)

# Aging buckets: (label, upper bound of days past due, inclusive), in order.
AGING_BUCKETS = [("not_due", 0), ("1-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180), ("181-365", 365)]
OVER_LAST_BUCKET = "over_365"


def _aging_bucket(days: F.Column) -> F.Column:
    expr = None
    for label, upper in AGING_BUCKETS:
        expr = F.when(days <= upper, F.lit(label)) if expr is None else expr.when(days <= upper, F.lit(label))
    return expr.otherwise(F.lit(OVER_LAST_BUCKET))


def _zero_money(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0).cast("decimal(28,2)"))


def receivables_aging(receivables: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open receivables by days past due at ``as_of``, with count and balance."""
    open_rows = receivables.filter(F.col("id_dim_tempo_recebimento").isNull())
    days = F.datediff(F.lit(as_of), key_to_date("id_dim_tempo_vencimento"))
    return open_rows.groupBy(_aging_bucket(days).alias("bucket")).agg(
        F.count(F.lit(1)).alias("receivables"), F.sum("valor_atual").cast("decimal(28,2)").alias("balance")
    )


def receivables_delinquency_by_method(receivables: DataFrame, statuses: DataFrame, methods: DataFrame, overdue: str = "atrasado") -> DataFrame:
    """Per payment method: receivables, overdue ones (status text exactly ``overdue``), share and balance."""
    named = attach(receivables, statuses, "id_dim_situacao", "id_dim_situacao", ["situacao_titulo"], small=True)
    is_overdue = F.col("situacao_titulo") == F.lit(overdue)
    per = named.groupBy("id_dim_forma_pagamento").agg(
        F.count(F.lit(1)).alias("receivables"),
        F.count_if(is_overdue).alias("overdue"),
        _zero_money(F.sum(F.when(is_overdue, F.col("valor_atual")))).cast("decimal(28,2)").alias("overdue_balance"),
    )
    per = attach(per, methods, "id_dim_forma_pagamento", "id_dim_forma_pagamento", ["descricao_forma_pagamento"], small=True)
    return per.select(
        "id_dim_forma_pagamento", "descricao_forma_pagamento", "receivables", "overdue",
        (F.col("overdue") / F.col("receivables")).cast("double").alias("overdue_share"), "overdue_balance",
    )


def _delay(receivables: DataFrame) -> DataFrame:
    received = receivables.filter(F.col("id_dim_tempo_recebimento").isNotNull())
    due = key_to_date("id_dim_tempo_vencimento")
    return received.withColumn("due", due).withColumn(
        "delay", F.datediff(key_to_date("id_dim_tempo_recebimento"), due).cast("int")
    )


def days_to_receive_by_month(receivables: DataFrame) -> DataFrame:
    rows = _delay(receivables)
    return rows.groupBy(F.year("due").alias("ano"), F.month("due").alias("mes")).agg(
        F.count(F.lit(1)).alias("received"),
        F.avg("delay").cast("double").alias("avg_delay"),
        F.count_if(F.col("delay") > 0).alias("late"),
        F.max("delay").cast("int").alias("max_delay"),
    )


def payables_due_schedule(payables: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    unpaid = payables.filter(F.col("id_dim_tempo_pagamento").isNull())
    due = key_to_date("id_dim_tempo_vencimento")
    return unpaid.groupBy(F.year(due).alias("ano"), F.month(due).alias("mes")).agg(
        F.count(F.lit(1)).alias("payables"),
        F.sum("valor_atual").cast("decimal(28,2)").alias("amount"),
        F.count_if(due < F.lit(as_of)).alias("overdue_by_as_of"),
    )


def monthly_cash_flow(receivables: DataFrame, payables: DataFrame) -> DataFrame:
    """Received and paid amounts per calendar month of the money movement, and the net."""
    zero = F.lit(None).cast("decimal(18,2)")
    received = key_to_date("id_dim_tempo_recebimento")
    paid = key_to_date("id_dim_tempo_pagamento")
    inflow = receivables.filter(F.col("id_dim_tempo_recebimento").isNotNull()).select(
        F.year(received).alias("ano"), F.month(received).alias("mes"), F.col("valor_atual").alias("inflow"), zero.alias("outflow")
    )
    outflow = payables.filter(F.col("id_dim_tempo_pagamento").isNotNull()).select(
        F.year(paid).alias("ano"), F.month(paid).alias("mes"), zero.alias("inflow"), F.col("valor_atual").alias("outflow")
    )
    per = inflow.unionByName(outflow).groupBy("ano", "mes").agg(
        _zero_money(F.sum("inflow")).cast("decimal(28,2)").alias("inflow"),
        _zero_money(F.sum("outflow")).cast("decimal(28,2)").alias("outflow"),
    )
    return per.withColumn("net", (F.col("inflow") - F.col("outflow")).cast("decimal(29,2)"))


def late_payment_customers(receivables: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    due = key_to_date("id_dim_tempo_vencimento")
    got = key_to_date("id_dim_tempo_recebimento")
    late = got > due
    return receivables.groupBy("id_dim_cliente").agg(
        F.count(F.lit(1)).alias("receivables"),
        F.count_if(got.isNotNull()).alias("received"),
        F.count_if(late).alias("paid_late"),
        F.avg(F.when(late, F.datediff(got, due))).cast("double").alias("avg_days_late"),
        F.count_if(got.isNull() & (due < F.lit(as_of))).alias("open_overdue"),
    )


def approx_days_to_receive_quantiles(receivables: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile of receipt delay per payment method, by a quantile sketch."""
    q = F.percentile_approx("delay", [0.25, 0.5, 0.75, 0.95], accuracy)
    per = _delay(receivables).groupBy("id_dim_forma_pagamento").agg(F.count(F.lit(1)).alias("received"), q.alias("q"))
    return per.select(
        "id_dim_forma_pagamento", "received", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]
    )


def collection_rate_by_due_month(receivables: DataFrame) -> DataFrame:
    """Per (year, month) of the due date: receivables due, how many and how much were received, and the shares."""
    got = F.col("id_dim_tempo_recebimento").isNotNull()
    due = key_to_date("id_dim_tempo_vencimento")
    per = receivables.groupBy(F.year(due).alias("ano"), F.month(due).alias("mes")).agg(
        F.count(F.lit(1)).alias("due"),
        F.count_if(got).alias("received"),
        _zero_money(F.sum("valor_atual")).cast("decimal(28,2)").alias("amount_due"),
        _zero_money(F.sum(F.when(got, F.col("valor_atual")))).cast("decimal(28,2)").alias("amount_received"),
    )
    return per.select(
        "ano", "mes", "due", "received", (F.col("received") / F.col("due")).cast("double").alias("received_share"),
        "amount_due", "amount_received",
        F.try_divide(F.col("amount_received").cast("double"), F.col("amount_due").cast("double")).alias("amount_share"),
    )


# -- jobs over one source snapshot -------------------------------------------------


def run_receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables_aging(loaded_warehouse(spark, source_dir).table("FatoContasAReceber"))


def run_receivables_delinquency_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return receivables_delinquency_by_method(wh.table("FatoContasAReceber"), wh.table("DimSituacaoTitulo"), wh.table("DimFormaPagamento"))


def run_days_to_receive_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return days_to_receive_by_month(loaded_warehouse(spark, source_dir).table("FatoContasAReceber"))


def run_payables_due_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return payables_due_schedule(loaded_warehouse(spark, source_dir).table("FatoContasAPagar"))


def run_monthly_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return monthly_cash_flow(wh.table("FatoContasAReceber"), wh.table("FatoContasAPagar"))


def run_late_payment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_payment_customers(loaded_warehouse(spark, source_dir).table("FatoContasAReceber"))


def run_collection_rate_by_due_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return collection_rate_by_due_month(loaded_warehouse(spark, source_dir).table("FatoContasAReceber"))


def run_approx_days_to_receive_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_days_to_receive_quantiles(loaded_warehouse(spark, source_dir).table("FatoContasAReceber"))


# -- reference SQL (DuckDB) of what these jobs return ------------------------------

_R = f"(SELECT *, {_kd('id_dim_tempo_vencimento')} AS due, {_kd('id_dim_tempo_recebimento')} AS got FROM fato_receber)"

RECEIVABLES_AGING_SQL = _W + f"""
SELECT CASE WHEN dpd <= 0 THEN 'not_due' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90'
            WHEN dpd <= 180 THEN '91-180' WHEN dpd <= 365 THEN '181-365' ELSE 'over_365' END AS bucket,
       count(*) AS receivables, sum(valor_atual) AS balance
FROM (SELECT *, DATE '2025-01-15' - due AS dpd FROM {_R} WHERE got IS NULL) GROUP BY 1"""
RECEIVABLES_DELINQUENCY_BY_METHOD_SQL = _W + """
SELECT r.id_dim_forma_pagamento, f.descricao_forma_pagamento, count(*) AS receivables,
       count(*) FILTER (WHERE s.situacao_titulo = 'atrasado') AS overdue,
       (count(*) FILTER (WHERE s.situacao_titulo = 'atrasado'))::DOUBLE / count(*) AS overdue_share,
       coalesce(sum(r.valor_atual) FILTER (WHERE s.situacao_titulo = 'atrasado'), 0) AS overdue_balance
FROM fato_receber r LEFT JOIN dim_situacao s USING (id_dim_situacao) LEFT JOIN dim_forma f USING (id_dim_forma_pagamento)
GROUP BY 1, 2"""
DAYS_TO_RECEIVE_BY_MONTH_SQL = _W + f"""
SELECT year(due) AS ano, month(due) AS mes, count(*) AS received, avg(got - due)::DOUBLE AS avg_delay,
       count(*) FILTER (WHERE got - due > 0) AS late, CAST(max(got - due) AS INTEGER) AS max_delay
FROM {_R} WHERE got IS NOT NULL GROUP BY 1, 2"""
PAYABLES_DUE_SCHEDULE_SQL = _W + f"""
SELECT year(d) AS ano, month(d) AS mes, count(*) AS payables, sum(valor_atual) AS amount,
       count(*) FILTER (WHERE d < DATE '2025-01-15') AS overdue_by_as_of
FROM (SELECT *, {_kd('id_dim_tempo_vencimento')} AS d FROM fato_pagar WHERE id_dim_tempo_pagamento IS NULL) GROUP BY 1, 2"""
MONTHLY_CASH_FLOW_SQL = _W + f"""
, flows AS (
  SELECT year(got) AS ano, month(got) AS mes, valor_atual AS inflow, NULL::DECIMAL(18,2) AS outflow FROM {_R} WHERE got IS NOT NULL
  UNION ALL
  SELECT year(p) AS ano, month(p) AS mes, NULL, valor_atual
  FROM (SELECT *, {_kd('id_dim_tempo_pagamento')} AS p FROM fato_pagar WHERE id_dim_tempo_pagamento IS NOT NULL))
SELECT ano, mes, coalesce(sum(inflow), 0) AS inflow, coalesce(sum(outflow), 0) AS outflow,
       coalesce(sum(inflow), 0) - coalesce(sum(outflow), 0) AS net
FROM flows GROUP BY 1, 2"""
LATE_PAYMENT_CUSTOMERS_SQL = _W + f"""
SELECT id_dim_cliente, count(*) AS receivables, count(got) AS received, count(*) FILTER (WHERE got > due) AS paid_late,
       avg(got - due) FILTER (WHERE got > due)::DOUBLE AS avg_days_late,
       count(*) FILTER (WHERE got IS NULL AND due < DATE '2025-01-15') AS open_overdue
FROM {_R} GROUP BY 1"""
PAYABLES_STATUS_COUNTS_SQL = _W + """
, cur AS (SELECT * FROM (SELECT DISTINCT * FROM conta_pagar) QUALIFY row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) = 1)
SELECT cur.id_situacao, s.situacao_titulo, count(*) AS payables, sum(cur.valor_atual) AS balance
FROM cur LEFT JOIN dim_situacao s ON cur.id_situacao = s.id_dim_situacao GROUP BY 1, 2"""
COLLECTION_RATE_BY_DUE_MONTH_SQL = _W + f"""
SELECT year(due) AS ano, month(due) AS mes, count(*) AS due, count(got) AS received, count(got)::DOUBLE / count(*) AS received_share,
       coalesce(sum(valor_atual), 0) AS amount_due, coalesce(sum(valor_atual) FILTER (WHERE got IS NOT NULL), 0) AS amount_received,
       CASE WHEN coalesce(sum(valor_atual), 0) <> 0
            THEN coalesce(sum(valor_atual) FILTER (WHERE got IS NOT NULL), 0)::DOUBLE / sum(valor_atual)::DOUBLE END AS amount_share
FROM {_R} GROUP BY 1, 2"""
