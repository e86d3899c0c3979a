"""The analytical slice: invoice totals flattened with receivables and dimensions.

One row per (invoice total, receivable of the same invoice number), or one
row with NULL receivable columns when the number matches none.  Totals are
aggregated *before* the receivables join, which fixes the grain.  The slice
is written as Parquet partitioned by year and month of sale, so a month's
read touches only that month's files.

An export remembers the table versions that it was made from.  A refresh finds
the months whose sales or receivables changed since, rewrites only these and
leaves the files of all others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions import key_to_date
from armazem.operators.checks import LoadError
from armazem.operators.dimensional import attach
from armazem.plans.warehouse import Warehouse, copied_warehouse, loaded_warehouse
from armazem.plans.warehouse_sql import WAREHOUSE_CTES as _W
from armazem.sources.extracts import UpdatedExtracts

SLICE_COLUMNS = [
    "numero_nf",
    "id_dim_cliente",
    "id_dim_vendedor",
    "id_dim_situacao",
    "id_dim_forma_pagamento",
    "data_venda",
    "data_vencimento",
    "data_recebimento",
    "valor_total_venda",
    "quantidade_total_itens",
    "valor_parcela",
    "numero_parcela",
    "cliente",
    "tipo_cliente",
    "situacao_titulo",
    "descricao_forma_pagamento",
    "ano",
    "mes",
]

SLICE_TABLE = "SliceAnalitico"
#: The warehouse tables whose rows the slice shows.
SLICE_SOURCES = ["FatoVenda", "FatoContasAReceber", "DimCliente", "DimSituacaoTitulo", "DimFormaPagamento"]


def sale_month() -> Column:
    """Year and month (yyyymm) of a sale."""
    return F.floor(F.col("id_dim_tempo_venda") / 100).cast("int")


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Sum of line amounts and quantities per (invoice number, customer, seller, sale date key).

    ``valor_venda_real`` is summed as charged (not times quantity), and the
    repeated header total ``valor_total_nf`` is not summed.  The aggregate
    combines map-side, so a hot customer never concentrates raw lines.
    """
    return sales.groupBy("numero_nf", "id_dim_cliente", "id_dim_vendedor", "id_dim_tempo_venda").agg(
        F.sum("valor_venda_real").alias("valor_total_venda"),
        F.sum("quantidade").cast("bigint").alias("quantidade_total_itens"),
    )


def build_slice(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    """The slice rows from the warehouse tables, with ``ano`` and ``mes`` of the sale; of some months (yyyymm, ascending) or of all."""
    sales = wh.table("FatoVenda")
    if months is not None:
        # The range reaches the scan.
        sales = sales.filter(F.col("id_dim_tempo_venda").between(months[0] * 100, months[-1] * 100 + 99) & sale_month().isin(months))
    totals = invoice_totals(sales).filter(F.col("id_dim_cliente").isNotNull())
    # Before the receivables multiply the rows.
    totals = attach(totals, wh.table("DimCliente"), "id_dim_cliente", "id_dim_cliente", ["cliente", "tipo_cliente"])
    receivables = wh.table("FatoContasAReceber").select(
        F.col("numero_nf").alias("r_numero_nf"),
        "id_dim_situacao",
        "id_dim_forma_pagamento",
        "id_dim_tempo_vencimento",
        "id_dim_tempo_recebimento",
        "valor_parcela",
        "numero_parcela",
    )
    # An invoice total without a number matches nothing; its join key is a
    # hash of the row, flagged never to match, so such totals spread out.
    spread = F.coalesce(F.col("numero_nf"), F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in totals.columns]).cast("string")))
    receivables = receivables.withColumn("__r_null", F.lit(False))
    cond = (spread == F.col("r_numero_nf")) & (F.col("numero_nf").isNull() == F.col("__r_null"))
    rows = totals.join(receivables, cond, "left").drop("r_numero_nf", "__r_null")
    rows = attach(rows, wh.table("DimSituacaoTitulo"), "id_dim_situacao", "id_dim_situacao", ["situacao_titulo"], small=True)
    rows = attach(
        rows, wh.table("DimFormaPagamento"), "id_dim_forma_pagamento", "id_dim_forma_pagamento",
        ["descricao_forma_pagamento"], small=True,
    )
    data_venda = key_to_date("id_dim_tempo_venda")
    return rows.select(
        "numero_nf",
        "id_dim_cliente",
        "id_dim_vendedor",
        "id_dim_situacao",
        "id_dim_forma_pagamento",
        data_venda.alias("data_venda"),
        key_to_date("id_dim_tempo_vencimento").alias("data_vencimento"),
        key_to_date("id_dim_tempo_recebimento").alias("data_recebimento"),
        "valor_total_venda",
        "quantidade_total_itens",
        "valor_parcela",
        "numero_parcela",
        "cliente",
        "tipo_cliente",
        "situacao_titulo",
        "descricao_forma_pagamento",
        F.year(data_venda).alias("ano"),
        F.month(data_venda).alias("mes"),
    )


def _write_months(wh: Warehouse, months: list[int] | None, older: dict[int, list[str]], files_per_month: int | None) -> None:
    """Commit a slice version with the given months, or all, beside the partitions that stay in ``older`` versions."""
    spark: SparkSession = wh.spark
    if files_per_month is None:
        files_per_month = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 64)
    versions = {name: wh.store.current_version(name) for name in SLICE_SOURCES}
    rows = build_slice(wh, months)
    spread = F.pmod(F.xxhash64("numero_nf", "numero_parcela", "id_dim_forma_pagamento"), F.lit(files_per_month))
    rows = rows.repartition("ano", "mes", spread)

    def non_empty(metrics: dict) -> None:
        if not metrics["rows"]:
            raise LoadError("analytical slice is empty")

    wh.store.write(
        SLICE_TABLE, rows, partition_by=["ano", "mes"], observe={"rows": F.count(F.lit(1))}, check=non_empty,
        info={"sources": versions, "older": older},
    )


def export_slice(wh: Warehouse, files_per_month: int | None = None) -> DataFrame:
    """Write the slice partitioned by ``ano``/``mes`` as a new version, and return it read back.

    Rows are spread over ``files_per_month`` writer tasks per month by a
    hash of the row, so one busy month never lands on a single task.  An
    empty slice fails and leaves the previous slice in place.
    """
    for name in SLICE_SOURCES:
        wh.table_or_empty(name)  # a warehouse that loads on demand loads it now, before versions are noted
    _write_months(wh, None, {}, files_per_month)
    return read_slice(wh)


def changed_months(wh: Warehouse, versions: dict[str, int]) -> list[int]:
    """Months of sale (yyyymm) whose slice rows may differ from those of the given table versions.

    A month counts if one of its sales changed, before or after, or if a
    receivable changed that has, before or after, the invoice number of one
    of its sales; a renamed customer, status or payment method changes the
    rows that show it.  The calendar bounds the result.
    """
    changed = {name: wh.changed_since(name, versions[name]) for name in SLICE_SOURCES}
    sold = [wh.table("FatoVenda"), wh.store.read("FatoVenda", versions["FatoVenda"])]
    sold = sold[0].unionByName(sold[1].select(*sold[0].columns)).select("numero_nf", "id_dim_cliente", sale_month().alias("month"))
    numbers = changed["FatoContasAReceber"].select("numero_nf")
    for name, key in {"DimSituacaoTitulo": "id_dim_situacao", "DimFormaPagamento": "id_dim_forma_pagamento"}.items():
        numbers = numbers.unionByName(wh.table("FatoContasAReceber").join(changed[name].select(key), key, "left_semi").select("numero_nf"))
    months = (
        changed["FatoVenda"].select(sale_month().alias("month"))
        .unionByName(sold.join(numbers, "numero_nf", "left_semi").select("month"))
        .unionByName(sold.join(changed["DimCliente"].select("id_dim_cliente"), "id_dim_cliente", "left_semi").select("month"))
    )
    return sorted(row.month for row in months.distinct().collect())


def refresh_slice(wh: Warehouse, files_per_month: int | None = None) -> list[int]:
    """Rewrite the months whose sales or receivables changed since the slice was written; return them (yyyymm).

    The files of all other months stay untouched.  Without changes nothing
    is written.  A failure leaves the previous slice in place.
    """
    versions = wh.store.commit_info(SLICE_TABLE)["sources"]
    months = changed_months(wh, versions)
    if months:
        gone = {f"ano={month // 100}/mes={month % 100}" for month in months}
        older = {version: [part for part in parts if part not in gone] for version, parts in wh.store.partitions(SLICE_TABLE).items()}
        _write_months(wh, months, {version: parts for version, parts in older.items() if parts}, files_per_month)
    return months


def read_slice(wh: Warehouse) -> DataFrame:
    """The newest written slice, columns in slice order."""
    return wh.store.read(SLICE_TABLE).select(*SLICE_COLUMNS)


def read_slice_month(wh: Warehouse, ano: int, mes: int) -> DataFrame:
    """One month of the written slice; the filter on partition columns prunes the other folders."""
    return read_slice(wh).filter((F.col("ano") == ano) & (F.col("mes") == mes))


def sales_without_receivable(slice_rows: DataFrame) -> DataFrame:
    """Per (year, month) of sale: invoice totals that matched no receivable, and their value."""
    return slice_rows.filter(F.col("id_dim_situacao").isNull()).groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("valor_total_venda").cast("decimal(38,2)").alias("value")
    )


_EXPORTED: dict[tuple[str, str], Warehouse] = {}


def exported_slice(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of ``source_dir`` with its slice written, exporting it on first use."""
    wh = loaded_warehouse(spark, source_dir)
    key = (spark.sparkContext.applicationId, wh.root)
    if key not in _EXPORTED or not wh.store.exists(SLICE_TABLE):
        export_slice(wh)
        _EXPORTED[key] = wh
    return wh


def run_export_analytical_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_slice(exported_slice(spark, source_dir))


def run_slice_incremental_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slice after the following extract's sales and receivables, each row with whether its month was rewritten."""
    wh = copied_warehouse(spark, loaded_warehouse(spark, source_dir), "slice-refresh")
    export_slice(wh)
    src = UpdatedExtracts(spark, source_dir)
    wh.load_fact_sales(src)
    wh.load_fact_receivables(src)
    months = refresh_slice(wh)
    return read_slice(wh).withColumn("regravado", (F.col("ano") * 100 + F.col("mes")).isin(months))


def run_read_slice_month(spark: SparkSession, source_dir: str, ano: int = 2023, mes: int = 12) -> DataFrame:
    return read_slice_month(exported_slice(spark, source_dir), ano, mes)


def run_sales_without_receivable(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_without_receivable(read_slice(exported_slice(spark, source_dir)))


# -- reference SQL (DuckDB) of what these jobs return ------------------------------

EXPORT_ANALYTICAL_SLICE_SQL = _W + "SELECT * FROM slice"
READ_SLICE_MONTH_SQL = _W + "SELECT * FROM slice WHERE ano = 2023 AND mes = 12"
SALES_WITHOUT_RECEIVABLE_SQL = _W + """
SELECT ano, mes, count(*) AS sales, CAST(sum(valor_total_venda) AS DECIMAL(38,2)) AS value
FROM slice WHERE id_dim_situacao IS NULL GROUP BY 1, 2"""
