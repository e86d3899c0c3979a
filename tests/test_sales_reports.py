"""Sales reports on a few hand-made lines, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from armazem.functions import composite_key
from armazem.plans import sales


@pytest.fixture(scope="module")
def lines(spark):
    """Sellers 1 and 2 tie, 3 has no revenue, 4 sells less; customer 7 buys thrice on two days."""
    rows = [
        (1, 1, 20240105, 7, 1, "60.00"), (1, 2, 20240105, 7, 1, "40.00"),
        (2, 1, 20240105, 7, 2, "100.00"),
        (3, 1, 20240120, 7, 3, None),
        (4, 1, 20240121, 8, 4, "5.50"),
        (5, 1, 20240203, 8, 4, "1.00"),
    ]
    rows = [(*row[:5], row[5] and Decimal(row[5])) for row in rows]
    table = spark.createDataFrame(
        rows, "nf bigint, item bigint, id_dim_tempo_venda int, id_dim_cliente bigint, id_dim_vendedor bigint, valor_venda_real decimal(18,2)"
    )
    return table.withColumn("chave_negocio", composite_key("nf", "item"))


def test_sellers_are_ranked_within_their_month(lines):
    found = {(row.mes, row.id_dim_vendedor): (row.revenue, row.invoices, row.customers, row.month_rank) for row in sales.seller_monthly_performance(lines).collect()}
    assert found == {
        (1, 1): (Decimal("100.00"), 1, 1, 1),
        (1, 2): (Decimal("100.00"), 1, 1, 1),
        (1, 4): (Decimal("5.50"), 1, 1, 3),
        (1, 3): (None, 1, 1, 4),
        (2, 4): (Decimal("1.00"), 1, 1, 1),
    }


def test_seller_ranks_equal_a_count_of_higher_revenues(spark):
    """Thousands of sellers, so that every range of revenue is in use."""
    table = spark.range(3000).select(
        composite_key("id", F.lit(1)).alias("chave_negocio"), F.lit(20240105).alias("id_dim_tempo_venda"), F.lit(1).alias("id_dim_cliente"),
        F.col("id").alias("id_dim_vendedor"), (F.col("id") * 7919 % 1000).cast("decimal(18,2)").alias("valor_venda_real"),
    )
    rows = sales.seller_monthly_performance(table).collect()
    revenues = sorted((row.revenue for row in rows), reverse=True)
    assert len(rows) == 3000 and all(row.month_rank == revenues.index(row.revenue) + 1 for row in rows)


def test_recency_frequency_and_value(lines):
    found = {row.id_dim_cliente: tuple(row)[1:] for row in sales.customer_rfm(lines, dt.date(2024, 2, 10)).collect()}
    assert found == {
        7: (dt.date(2024, 1, 20), 21, 3, 2, Decimal("200.00")),
        8: (dt.date(2024, 2, 3), 7, 2, 2, Decimal("6.50")),
    }
