"""Customers registered several times under one tax id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.dimensional import join_counted
from armazem.sources.extracts import Extracts

#: Digits of a valid tax id of a person and of a company.
CPF_DIGITS, CNPJ_DIGITS = 11, 14


def _registered(rows: DataFrame, column: str, digits: int) -> DataFrame:
    """(id_dim_cliente, documento, digits): the digits of each tax id, or NULL if their number is wrong."""
    document = F.regexp_replace(column, "[^0-9]", "")
    return rows.select(F.col("id").alias("id_dim_cliente"), F.when(F.length(document) == digits, document).alias("documento"), F.lit(digits).alias("digits"))


def unify_customers(people: DataFrame, companies: DataFrame) -> DataFrame:
    """Point every customer to the one with the smallest id among those with the same tax id.

    Returns id_dim_cliente, documento, id_cliente_mestre and cadastros, the
    number of customers with that master; one row per distinct id.  Customers
    without a valid tax id are their own masters.  Formatting doesn't matter.
    An id that is both a person and a company fails.  A tax id shared by very
    many customers is counted before the shuffle and joined by broadcast.
    """
    rows = _registered(people, "cpf", CPF_DIGITS).unionByName(_registered(companies, "cnpj", CNPJ_DIGITS))
    both = F.raise_error(F.concat(F.lit("both a person and a company: "), F.col("id_dim_cliente").cast("string"))).cast("string")
    document = F.when(F.min("digits") != F.max("digits"), both).otherwise(F.max("documento"))
    rows = rows.groupBy("id_dim_cliente").agg(document.alias("documento"))
    masters = rows.filter("documento IS NOT NULL").groupBy("documento").agg(F.min("id_dim_cliente").alias("id_cliente_mestre"), F.count(F.lit(1)).alias("cadastros"))
    own = rows.filter("documento IS NULL").select("id_dim_cliente", "documento", F.col("id_dim_cliente").alias("id_cliente_mestre"), F.lit(1).cast("bigint").alias("cadastros"))
    return join_counted(rows, masters, "documento", "cadastros").select(*own.columns).unionByName(own)


def run_unify_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    return unify_customers(src.pessoa_fisica, src.pessoa_juridica)


# -- reference SQL (DuckDB) of what these jobs return ------------------------------

UNIFY_DUPLICATE_CUSTOMERS_SQL = """
WITH parties AS (
  SELECT DISTINCT id, regexp_replace(cpf, '[^0-9]', '', 'g') AS d, 11 AS n FROM pessoa_fisica
  UNION SELECT id, regexp_replace(cnpj, '[^0-9]', '', 'g'), 14 FROM pessoa_juridica),
c AS (SELECT DISTINCT id, CASE WHEN length(d) = n THEN d END AS documento FROM parties)
SELECT id AS id_dim_cliente, documento,
       CASE WHEN documento IS NULL THEN id ELSE min(id) OVER (PARTITION BY documento) END AS id_cliente_mestre,
       CASE WHEN documento IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY documento) END AS cadastros
FROM c"""
