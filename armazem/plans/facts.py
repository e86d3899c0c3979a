"""Row preparation of the three facts: source matches and key lookups.

Each ``prepare_*`` returns every row that enters its load, with the looked
up keys (``-1`` for a miss) and the fact's columns, before rejection.
``*_REQUIRED`` names the keys whose miss rejects a row, with the flag
column reported for it; ``*_MUST_RESOLVE`` names keys whose miss fails the
whole load instead, because the warehouse has no ``-1`` member to point at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.functions import CALENDAR_END, CALENDAR_START, composite_key, date_key_or_default, date_key_or_null
from armazem.operators.dimensional import UNRESOLVED, lookup_key

SALES_REQUIRED = {
    "missing_product": "id_dim_produto",
    "missing_customer": "id_dim_cliente",
    "missing_sale_date": "id_dim_tempo_venda",
}
SALES_MUST_RESOLVE = ["id_dim_vendedor", "id_dim_forma_pagamento"]

RECEIVABLES_REQUIRED = {
    "missing_status": "id_dim_situacao",
    "missing_customer": "id_dim_cliente",
    "missing_due_date": "id_dim_tempo_vencimento",
}
RECEIVABLES_MUST_RESOLVE = ["id_dim_forma_pagamento"]

PAYABLES_REQUIRED = {
    "missing_status": "id_dim_situacao",
    "missing_issue_date": "id_dim_tempo_emissao",
    "missing_due_date": "id_dim_tempo_vencimento",
}
PAYABLES_MUST_RESOLVE = ["id_dim_forma_pagamento"]


def prepare_sales(
    invoices: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    methods: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    line_join: str = "left",
) -> DataFrame:
    """FatoVenda rows before rejection, with ``id_nota_fiscal`` and ``id_item`` kept.

    Keys are looked up before the header-line join: those of headers shuffle
    invoices rather than lines, and products shuffle lines without their
    header.  ``line_join="inner"`` drops invoices without lines (all of which
    are rejected anyway), which lets the lines be a stream.
    """
    headers = invoices.select(
        F.col("id").alias("id_nota_fiscal"), "id_vendedor", "id_cliente", "id_forma_pagto", "data_venda", "numero_nf", "valor"
    )
    headers = lookup_key(headers, "id_cliente", customers, "id_dim_cliente", "id_dim_cliente").drop("id_cliente")
    headers = lookup_key(headers, "id_vendedor", sellers, "id_dim_vendedor", "id_dim_vendedor").drop("id_vendedor")
    headers = lookup_key(headers, "id_forma_pagto", methods, "id_dim_forma_pagamento", "id_dim_forma_pagamento").drop("id_forma_pagto")
    headers = headers.withColumn("id_dim_tempo_venda", date_key_or_default("data_venda", start, end))
    items = lines.select(
        F.col("id").alias("id_item"),
        F.col("id_nota_fiscal").alias("item_nf"),
        "id_produto",
        "quantidade",
        "valor_unitario",
        "valor_venda_real",
    )
    items = lookup_key(items, "id_produto", products, "id_dim_produto", "id_dim_produto").drop("id_produto")
    if line_join == "inner":
        rows = items.join(headers, headers.id_nota_fiscal == items.item_nf, "inner")
    else:
        rows = headers.join(items, headers.id_nota_fiscal == items.item_nf, "left")
    return rows.select(
        "id_nota_fiscal",
        "id_item",
        composite_key("id_nota_fiscal", "id_item").alias("chave_negocio"),
        F.coalesce("id_dim_produto", F.lit(UNRESOLVED)).alias("id_dim_produto"),  # an invoice without lines
        "id_dim_cliente",
        "id_dim_vendedor",
        "id_dim_forma_pagamento",
        "id_dim_tempo_venda",
        "numero_nf",
        F.col("valor").alias("valor_total_nf"),
        "quantidade",
        "valor_unitario",
        "valor_venda_real",
    )


def receivable_rows(receivables: DataFrame, instalments: DataFrame, invoices: DataFrame, few: bool = False) -> DataFrame:
    """Receivable rows matched to their instalment and invoice; unmatched rows vanish.

    Instalments get their invoice first, so the wider receivables are shuffled
    once.  A batch of ``few`` receivables is matched first instead, so that the
    invoices are only joined with what it needs.  Invoices whose customer was
    looked up already pass ``id_dim_cliente`` on.
    """
    inst = instalments.select(
        F.col("id").alias("parcela_id"),
        F.col("id_nota_fiscal").alias("parcela_nf"),
        F.col("numero").alias("numero_parcela"),
        F.col("valor").alias("valor_parcela"),
    )
    known = [c for c in invoices.columns if c == "id_dim_cliente"]
    inv = invoices.select(F.col("id").alias("nf_id"), "id_cliente", "numero_nf", *known)
    of_instalment, of_invoice = F.col("id_parcela") == F.col("parcela_id"), F.col("parcela_nf") == F.col("nf_id")
    if few:
        rows = receivables.join(inst, of_instalment).join(inv, of_invoice)
    else:
        rows = receivables.join(inst.join(inv, of_invoice), of_instalment)
    return rows.drop("parcela_id", "parcela_nf", "nf_id")


RECEIVABLE_RAW_DDL = (
    "id bigint, id_parcela bigint, id_situacao bigint, id_forma_pagamento bigint, valor_original decimal(18,2), "
    "valor_atual decimal(18,2), vencimento timestamp_ntz, data_recebimento timestamp_ntz, atualizado_em timestamp_ntz, "
    "numero_parcela int, valor_parcela decimal(18,2), id_cliente bigint, numero_nf string, id_dim_cliente bigint"
)


def prepare_receivables(
    matched: DataFrame,
    statuses: DataFrame,
    methods: DataFrame,
    customers: DataFrame | None,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """FatoContasAReceber rows before rejection, with ``atualizado_em`` kept for the version choice.

    Without ``customers``, the rows bring ``id_dim_cliente`` along.
    """
    rows = lookup_key(matched, "id_situacao", statuses, "id_dim_situacao", "id_dim_situacao")
    rows = lookup_key(rows, "id_forma_pagamento", methods, "id_dim_forma_pagamento", "id_dim_forma_pagamento")
    # Customers are many, so their lookup shuffles the rows: it comes last, when only the fact's columns are left.
    rows = rows.select(
        F.col("id").alias("id_dim_conta_receber"),
        "id_dim_situacao",
        "id_dim_forma_pagamento",
        "id_dim_cliente" if customers is None else "id_cliente",
        date_key_or_default("vencimento", start, end).alias("id_dim_tempo_vencimento"),
        date_key_or_null("data_recebimento", start, end).alias("id_dim_tempo_recebimento"),
        "valor_parcela",
        "valor_original",
        "valor_atual",
        "numero_parcela",
        "numero_nf",
        "atualizado_em",
    )
    if customers is None:
        return rows
    columns = ["id_dim_cliente" if c == "id_cliente" else c for c in rows.columns]
    return lookup_key(rows, "id_cliente", customers, "id_dim_cliente", "id_dim_cliente").select(*columns)


PREPARED_RECEIVABLE_DDL = (
    "id_dim_conta_receber bigint, id_dim_situacao bigint, id_dim_forma_pagamento bigint, id_dim_cliente bigint, "
    "id_dim_tempo_vencimento int, id_dim_tempo_recebimento int, valor_parcela decimal(18,2), "
    "valor_original decimal(18,2), valor_atual decimal(18,2), numero_parcela int, numero_nf string, "
    "atualizado_em timestamp_ntz"
)


def prepare_payables(
    payables: DataFrame,
    statuses: DataFrame,
    methods: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """FatoContasAPagar rows before rejection, with ``atualizado_em`` kept for the version choice."""
    rows = lookup_key(payables, "id_situacao", statuses, "id_dim_situacao", "id_dim_situacao")
    rows = lookup_key(rows, "id_forma_pagamento", methods, "id_dim_forma_pagamento", "id_dim_forma_pagamento")
    return rows.select(
        F.col("id").alias("id_dim_conta_pagar"),
        "id_dim_situacao",
        "id_dim_forma_pagamento",
        date_key_or_default("emissao", start, end).alias("id_dim_tempo_emissao"),
        date_key_or_default("vencimento", start, end).alias("id_dim_tempo_vencimento"),
        date_key_or_null("data_pagamento", start, end).alias("id_dim_tempo_pagamento"),
        "valor_original",
        "valor_atual",
        "documento",
        F.col("descricao").alias("descricao_pagamento"),
        "atualizado_em",
    )


PREPARED_PAYABLE_DDL = (
    "id_dim_conta_pagar bigint, id_dim_situacao bigint, id_dim_forma_pagamento bigint, id_dim_tempo_emissao int, "
    "id_dim_tempo_vencimento int, id_dim_tempo_pagamento int, valor_original decimal(18,2), "
    "valor_atual decimal(18,2), documento string, descricao_pagamento string, atualizado_em timestamp_ntz"
)
