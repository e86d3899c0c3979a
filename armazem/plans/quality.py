"""Data-quality reports over the sources and over the rows the loads write."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions import CALENDAR_END, CALENDAR_START, strip_edges
from armazem.operators import checks
from armazem.plans.warehouse import Warehouse, loaded_warehouse
from armazem.sources.extracts import Extracts
from armazem.plans import facts
from armazem.specs import SOURCES, WAREHOUSE
from armazem.plans.warehouse_sql import WAREHOUSE_CTES as _W, WS as _WS

DIMENSION_SOURCES = {
    "pessoa_fisica": "nome",
    "pessoa_juridica": "razao_social",
    "categoria": "descricao",
    "produto": "nome",
    "forma_pagamento": "descricao",
    "situacao_titulo": "descricao",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_profile(name: str, df: DataFrame, text: str) -> DataFrame:
    """rows, distinct_rows, distinct_ids, conflicting_ids, null_text, padded_text of one dimension source."""
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(text).isNull()).alias("null_text"),
        F.count_if(strip_edges(text) != F.col(text)).alias("padded_text"),
    )
    per_id = df.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    distinct_rows = per_id.select(F.sum("n").cast("bigint")).scalar()
    distinct_ids = per_id.select(F.count(F.lit(1))).scalar()
    conflicting = per_id.select(F.count_if(F.col("n") > 1)).scalar()
    return base.select(
        F.lit(name).alias("source_table"), "rows", distinct_rows.alias("distinct_rows"), distinct_ids.alias("distinct_ids"),
        conflicting.alias("conflicting_ids"), "null_text", "padded_text",
    )


def dimension_source_quality(src: Extracts) -> DataFrame:
    return _union([source_profile(n, src.table(n), t) for n, t in DIMENSION_SOURCES.items()])


def key_profile(name: str, df: DataFrame) -> DataFrame:
    """rows, distinct_ids, repeated_ids and extra_copies (rows beyond the distinct rows) of one table.

    Rows of one id are told apart by a 64-bit hash of all columns, so only ids and hashes are shuffled.
    """
    content = F.xxhash64(*df.columns, F.array(*[F.col(c).isNull() for c in df.columns]))
    per_row = df.groupBy("id", content.alias("content")).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.coalesce(F.sum(F.col("n") - F.col("distinct_rows")), F.lit(0)).alias("extra_copies"),
    ).select(F.lit(name).alias("table_name"), "*")


def source_primary_key_duplicates(src: Extracts) -> DataFrame:
    people = src.pessoa_fisica.select("id").distinct()
    companies = src.pessoa_juridica.select("id").distinct()
    shared = people.join(companies, "id", "left_semi").select(F.count(F.lit(1))).scalar()
    return _union([key_profile(n, src.table(n)) for n in SOURCES]).withColumn("shared_party_ids", shared)


DATE_COLUMNS = [
    ("nota_fiscal", "data_venda"),
    ("conta_receber", "vencimento"),
    ("conta_receber", "data_recebimento"),
    ("conta_pagar", "emissao"),
    ("conta_pagar", "vencimento"),
    ("conta_pagar", "data_pagamento"),
]


def date_key_coverage(src: Extracts, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Per looked-up date column: rows, NULL values, dates outside the calendar and resolved dates."""
    parts = []
    for table, col in DATE_COLUMNS:
        day = F.col(col).cast("date")
        inside = day.between(F.lit(start), F.lit(end))
        parts.append(
            src.table(table).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(day.isNull()).alias("null_values"),
                F.count_if(day.isNotNull() & ~inside).alias("outside"),
                F.count_if(inside).alias("resolved"),
            ).select(F.lit(f"{table}.{col}").alias("source_column"), "*")
        )
    return _union(parts)


def invoice_total_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    per = lines.groupBy("id_nota_fiscal").agg(
        F.sum("valor_venda_real").alias("lines_total"), F.count(F.lit(1)).alias("lines")
    )
    joined = invoices.select("id", "numero_nf", "valor").join(per, invoices.id == per.id_nota_fiscal, "inner")
    bad = F.col("valor").isNull() | F.col("lines_total").isNull() | (F.col("valor") != F.col("lines_total"))
    return joined.filter(bad).select(
        "id", "numero_nf", "valor", F.col("lines_total").cast("decimal(28,2)").alias("lines_total"), "lines",
        (F.col("valor") - F.col("lines_total")).cast("decimal(29,2)").alias("difference"),
    )


def instalment_reconciliation(invoices: DataFrame, instalments: DataFrame) -> DataFrame:
    per = instalments.groupBy("id_nota_fiscal").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.sum("valor").cast("decimal(28,2)").alias("instalments_total"),
        F.countDistinct("numero").alias("distinct_numbers"),
        F.min("numero").alias("lo"),
        F.max("numero").alias("hi"),
    )
    ok = (F.col("distinct_numbers") == F.col("instalments")) & (F.col("lo") == 1) & (F.col("hi") == F.col("instalments"))
    per = per.withColumn("numbering_ok", F.coalesce(ok, F.lit(False)))
    joined = invoices.select("id", "valor").join(per, invoices.id == per.id_nota_fiscal, "inner")
    bad = (
        F.col("valor").isNull() | F.col("instalments_total").isNull() | (F.col("valor") != F.col("instalments_total")) | ~F.col("numbering_ok")
    )
    return joined.filter(bad).select("id", "valor", "instalments", "instalments_total", "numbering_ok")


def products_without_category_impact(products: DataFrame, categories: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    cats = F.broadcast(categories.select(F.col("id").alias("cat_id")).distinct())
    left_out = products.join(cats, products.id_categoria == cats.cat_id, "left_anti").select(
        F.col("id").alias("id_produto"), "id_categoria"
    )
    # The few products first, so that only their lines look for an invoice.
    affected = lines.join(left_out.select(F.col("id_produto").alias("p")), lines.id_produto == F.col("p"), "left_semi")
    sold = affected.join(invoices.select(F.col("id").alias("nf")), affected.id_nota_fiscal == F.col("nf"), "left_semi")
    per = sold.groupBy("id_produto").agg(F.count(F.lit(1)).alias("lines"), F.sum("valor_venda_real").cast("decimal(28,2)").alias("revenue"))
    out = left_out.join(per, "id_produto", "left")
    return out.select("id_produto", "id_categoria", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "revenue")


def shared_invoice_numbers(invoices: DataFrame) -> DataFrame:
    per = invoices.filter(F.col("numero_nf").isNotNull()).groupBy("numero_nf").agg(
        F.countDistinct("id").alias("invoices"),
        F.countDistinct("id_cliente").alias("customers"),
        F.min("data_venda").alias("first_sale"),
        F.max("data_venda").alias("last_sale"),
    )
    return per.filter(F.col("invoices") >= 2)


def _checked_rows(wh: Warehouse) -> dict[str, DataFrame]:
    """The rows each load was about to write, before its checks."""

    def staged(name: str, label: str) -> DataFrame:
        path = wh.report(name).staged.get(label)
        return wh.spark.read.parquet(path) if path else wh.table_or_empty(name)

    out = {name: staged(name, "rows") for name in WAREHOUSE if name.startswith("Dim")}
    out["FatoVenda"] = staged("FatoVenda", "prepared").filter(
        reduce(lambda a, b: a & b, [F.col(k) != -1 for k in facts.SALES_REQUIRED.values()])
    )
    return out | {name: staged(name, "current") for name in ("FatoContasAReceber", "FatoContasAPagar")}


FOREIGN_KEYS = [
    ("DimProduto", "id_fornecedor", "DimFornecedor"),
    *[(t, c, ref) for t in ("FatoContasAPagar", "FatoContasAReceber", "FatoVenda") for c, ref in WAREHOUSE[t].references.items()],
]


def foreign_key_violations(wh: Warehouse) -> DataFrame:
    rows = _checked_rows(wh)
    parts = []
    for table, col, ref in FOREIGN_KEYS:
        # Each value is looked up once, however many rows have it.
        values = rows[table].groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        missing = checks.missing_references(values, col, rows[ref], WAREHOUSE[ref].key[0])
        parts.append(
            missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(ref).alias("referenced_table"), "violations"
            )
        )
    return _union(parts)


def column_constraint_violations(wh: Warehouse) -> DataFrame:
    rows = _checked_rows(wh)
    parts = []
    for name, spec in WAREHOUSE.items():
        rules = [
            r for r in checks.column_rules(spec)
            if r[1] != "not_null" or r[0].startswith("id_") or r[0] == "chave_negocio"
        ]
        if rules:
            parts.append(checks.column_violations(rows[name], spec, rules))
    return _union(parts)


# -- jobs over one source snapshot -------------------------------------------------


def run_dimension_source_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_source_quality(Extracts(spark, source_dir))


def run_source_primary_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_primary_key_duplicates(Extracts(spark, source_dir))


def run_date_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_key_coverage(Extracts(spark, source_dir))


def run_invoice_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    return invoice_total_reconciliation(src.nota_fiscal, src.item_nota_fiscal)


def run_instalment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    return instalment_reconciliation(src.nota_fiscal, src.parcela)


def run_products_without_category_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    return products_without_category_impact(src.produto, src.categoria, src.nota_fiscal, src.item_nota_fiscal)


def run_shared_invoice_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_invoice_numbers(Extracts(spark, source_dir).nota_fiscal)


def run_foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return foreign_key_violations(loaded_warehouse(spark, source_dir, check=False))


def run_column_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_constraint_violations(loaded_warehouse(spark, source_dir, check=False))


# -- reference SQL (DuckDB) of what these jobs return ------------------------------


def _profile_sql(table: str, text: str) -> str:
    return f"""
SELECT '{table}' AS source_table, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(DISTINCT id) FROM {table}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {table}) GROUP BY id HAVING count(*) > 1)) AS conflicting_ids,
       (SELECT count(*) FROM {table} WHERE {text} IS NULL) AS null_text,
       (SELECT count(*) FROM {table} WHERE regexp_replace({text}, '^{_WS}+|{_WS}+$', '', 'g') <> {text}) AS padded_text"""


DIMENSION_SOURCE_QUALITY_SQL = " UNION ALL ".join(_profile_sql(t, c) for t, c in DIMENSION_SOURCES.items())


def _keys_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, (SELECT count(DISTINCT id) FROM {table}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS extra_copies,
       (SELECT count(*) FROM (SELECT DISTINCT id FROM pessoa_fisica INTERSECT SELECT DISTINCT id FROM pessoa_juridica)) AS shared_party_ids"""


SOURCE_PRIMARY_KEY_DUPLICATES_SQL = " UNION ALL ".join(_keys_sql(t) for t in SOURCES)


def _coverage_sql(table: str, col: str) -> str:
    d = f"CAST({col} AS DATE)"
    inside = f"{d} BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'"
    return f"""
SELECT '{table}.{col}' AS source_column, count(*) AS rows, count(*) FILTER (WHERE {col} IS NULL) AS null_values,
       count(*) FILTER (WHERE {col} IS NOT NULL AND NOT ({inside})) AS outside, count(*) FILTER (WHERE {inside}) AS resolved
FROM {table}"""


DATE_KEY_COVERAGE_SQL = " UNION ALL ".join(_coverage_sql(t, c) for t, c in DATE_COLUMNS)
INVOICE_TOTAL_RECONCILIATION_SQL = """
SELECT nf.id, nf.numero_nf, nf.valor, l.lines_total, l.lines, nf.valor - l.lines_total AS difference
FROM nota_fiscal nf JOIN (SELECT id_nota_fiscal, sum(valor_venda_real) AS lines_total, count(*) AS lines
                          FROM item_nota_fiscal GROUP BY 1) l ON l.id_nota_fiscal = nf.id
WHERE nf.valor IS NULL OR l.lines_total IS NULL OR nf.valor <> l.lines_total"""
INSTALMENT_RECONCILIATION_SQL = """
SELECT nf.id, nf.valor, p.instalments, p.instalments_total, p.numbering_ok
FROM nota_fiscal nf JOIN (
  SELECT id_nota_fiscal, count(*) AS instalments, sum(valor) AS instalments_total,
         coalesce(count(DISTINCT numero) = count(*) AND min(numero) = 1 AND max(numero) = count(*), false) AS numbering_ok
  FROM parcela GROUP BY 1) p ON p.id_nota_fiscal = nf.id
WHERE nf.valor IS NULL OR p.instalments_total IS NULL OR nf.valor <> p.instalments_total OR NOT p.numbering_ok"""
PRODUCTS_WITHOUT_CATEGORY_IMPACT_SQL = """
SELECT p.id AS id_produto, p.id_categoria, count(l.id) AS lines, sum(l.valor_venda_real) AS revenue
FROM produto p
LEFT JOIN (SELECT i.* FROM item_nota_fiscal i WHERE i.id_nota_fiscal IN (SELECT id FROM nota_fiscal)) l ON l.id_produto = p.id
WHERE p.id_categoria IS NULL OR p.id_categoria NOT IN (SELECT id FROM categoria)
GROUP BY 1, 2"""
SHARED_INVOICE_NUMBERS_SQL = """
SELECT numero_nf, count(DISTINCT id) AS invoices, count(DISTINCT id_cliente) AS customers,
       min(data_venda) AS first_sale, max(data_venda) AS last_sale
FROM nota_fiscal WHERE numero_nf IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2"""


def _fk_sql(table: str, col: str, ref: str) -> str:
    rows = {"DimProduto": "dim_produto", "FatoVenda": "fato_venda", "FatoContasAReceber": "fato_receber", "FatoContasAPagar": "fato_pagar"}[table]
    keys = {
        "DimFornecedor": ("dim_fornecedor", "id_dim_fornecedor"),
        "DimSituacaoTitulo": ("dim_situacao", "id_dim_situacao"),
        "DimFormaPagamento": ("dim_forma", "id_dim_forma_pagamento"),
        "DimCliente": ("dim_cliente", "id_dim_cliente"),
        "DimProduto": ("dim_produto", "id_dim_produto"),
        "DimVendedor": ("dim_vendedor", "id_dim_vendedor"),
        "DimTempo": ("dim_tempo", "id_dim_tempo"),
    }[ref]
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{ref}' AS referenced_table, count(*) AS violations "
        f"FROM {rows} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {keys[1]} FROM {keys[0]})"
    )


FOREIGN_KEY_VIOLATIONS_SQL = (
    _W
    + """, dim_tempo AS (SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS id_dim_tempo
        FROM range(DATE '2010-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d))
"""
    + " UNION ALL ".join(_fk_sql(t, c, r) for t, c, r in FOREIGN_KEYS)
)
