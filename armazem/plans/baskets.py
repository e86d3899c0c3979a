"""Products that are bought together more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions import invoice_of_key
from armazem.plans.warehouse import loaded_warehouse
from armazem.plans.warehouse_sql import WAREHOUSE_CTES as _W

LEAST_BASKETS = 5
#: Products of one basket that are paired in one task, about.
BLOCK = 1_000


def bought_together(sales: DataFrame, least: int = LEAST_BASKETS, block: int = BLOCK) -> DataFrame:
    """Pairs of products that at least ``least`` invoices have in common, with confidences and lift.

    A product in fewer baskets cannot be in such a pair, so it goes before any
    pairs are made.  A basket of many products is dealt into blocks, and each
    task pairs two of these; pairs are counted before they are shuffled.
    """
    items = sales.select(invoice_of_key("chave_negocio").alias("invoice"), F.col("id_dim_produto").alias("product")).distinct()
    all_baskets = items.select("invoice").distinct().agg(F.count(F.lit(1))).scalar()
    products = items.groupBy("product").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    items = items.join(products.select("product"), "product", "left_semi")
    large = items.groupBy("invoice").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks")).filter("blocks > 1")
    dealt = items.join(large, "invoice", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, every = F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select("invoice", own.alias("i"), every.alias("j"), F.col("product").alias("product_a"))
    second = dealt.select("invoice", every.alias("i"), own.alias("j"), F.col("product").alias("product_b"))
    pairs = first.join(second, ["invoice", "i", "j"]).filter("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= least)
    for side in "ab":
        pairs = pairs.join(products.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    baskets, n_a, n_b = (F.col(c).cast("double") for c in ("baskets", "n_a", "n_b"))
    return pairs.select(
        "product_a", "product_b", "baskets", (baskets / n_a).alias("confidence_a_b"), (baskets / n_b).alias("confidence_b_a"),
        (baskets * all_baskets / (n_a * n_b)).alias("lift"),
    )


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return bought_together(loaded_warehouse(spark, source_dir).table("FatoVenda"))


# -- reference SQL (DuckDB) of what these jobs return ------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = _W + """
, items AS (SELECT DISTINCT split_part(chave_negocio, '_', 1) AS invoice, id_dim_produto AS p FROM fato_venda),
n AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS baskets
          FROM items a JOIN items b ON a.invoice = b.invoice AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, baskets, baskets::DOUBLE / a.n AS confidence_a_b, baskets::DOUBLE / b.n AS confidence_b_a,
       baskets::DOUBLE * (SELECT count(DISTINCT invoice) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN n a ON a.p = product_a JOIN n b ON b.p = product_b"""
