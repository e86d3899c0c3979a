"""Builders of the six cleaned dimensions from the source extracts.

Each dimension has an input (the source rows that enter its load, counted
as rows read) and a cleaning step.  Cleaning collapses rows repeated
exactly *before* trimming text with ``strip_edges``: two rows that
differ only in padding survive as two rows of one id, and the load then
fails on the repeated key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.functions import capitalize_first, strip_edges
from armazem.operators.dimensional import union_tagged


def party_union(people: DataFrame, companies: DataFrame) -> DataFrame:
    """People tagged 'fisica' and companies tagged 'juridica' as (id, nome, tipo), every row kept."""
    return union_tagged(
        {
            "fisica": people.select("id", F.col("nome")),
            "juridica": companies.select("id", F.col("razao_social").alias("nome")),
        },
        tag_col="tipo",
    )


def customer_rows(parties: DataFrame) -> DataFrame:
    """DimCliente rows from the tagged party union: trimmed name and 'Fisica' or 'Juridica'."""
    return parties.distinct().select(
        F.col("id").alias("id_dim_cliente"),
        strip_edges("nome").alias("cliente"),
        capitalize_first("tipo").alias("tipo_cliente"),
    )


def seller_input(people: DataFrame) -> DataFrame:
    return people.select("id", "nome", "cpf")


def seller_rows(people: DataFrame) -> DataFrame:
    """DimVendedor rows: every person, with trimmed name and CPF."""
    return people.distinct().select(
        F.col("id").alias("id_dim_vendedor"),
        strip_edges("nome").alias("nome_vendedor"),
        strip_edges("cpf").alias("cpf"),
    )


def supplier_input(companies: DataFrame) -> DataFrame:
    return companies.select("id", "razao_social", "cnpj")


def supplier_rows(companies: DataFrame) -> DataFrame:
    """DimFornecedor rows: every company, with trimmed name and CNPJ."""
    return companies.distinct().select(
        F.col("id").alias("id_dim_fornecedor"),
        strip_edges("razao_social").alias("fornecedor"),
        strip_edges("cnpj").alias("cnpj_fornecedor"),
    )


def product_input(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products matched to their category; a product without one is left out.

    The category table is a small fixed lookup and is broadcast.
    """
    cats = F.broadcast(categories.select(F.col("id").alias("cat_id"), F.col("descricao").alias("cat_descricao")))
    return products.join(cats, products.id_categoria == cats.cat_id, "inner").select(
        "id", "id_fornecedor", "cat_descricao", "nome"
    )


def product_rows(matched: DataFrame) -> DataFrame:
    """DimProduto rows: category name and supplier id of every categorised product."""
    return matched.distinct().select(
        F.col("id").alias("id_dim_produto"),
        F.col("id_fornecedor"),
        strip_edges("cat_descricao").alias("categoria"),
        strip_edges("nome").alias("descricao_produto"),
    )


def lookup_input(table: DataFrame) -> DataFrame:
    return table.select("id", "descricao")


def payment_method_rows(methods: DataFrame) -> DataFrame:
    """DimFormaPagamento rows with the trimmed description."""
    return methods.distinct().select(
        F.col("id").alias("id_dim_forma_pagamento"), strip_edges("descricao").alias("descricao_forma_pagamento")
    )


def bill_status_rows(statuses: DataFrame) -> DataFrame:
    """DimSituacaoTitulo rows with the trimmed description."""
    return statuses.distinct().select(
        F.col("id").alias("id_dim_situacao"), strip_edges("descricao").alias("situacao_titulo")
    )


def dim_customer(people: DataFrame, companies: DataFrame) -> DataFrame:
    return customer_rows(party_union(people, companies))


def dim_seller(people: DataFrame) -> DataFrame:
    return seller_rows(seller_input(people))


def dim_supplier(companies: DataFrame) -> DataFrame:
    return supplier_rows(supplier_input(companies))


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    return product_rows(product_input(products, categories))


def dim_payment_method(methods: DataFrame) -> DataFrame:
    return payment_method_rows(lookup_input(methods))


def dim_bill_status(statuses: DataFrame) -> DataFrame:
    return bill_status_rows(lookup_input(statuses))
