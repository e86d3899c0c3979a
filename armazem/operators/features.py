"""Repurchase labels and the model's feature table.

The next purchase of a row is found without a window over a whole
customer: a customer's distinct purchase days are few (bounded by the date
span, whatever the data size), so the next *day* comes from a window over
distinct (customer, day) pairs, and whether a row has a later row on the
same day from an aggregate per (customer, day).  A customer, or a single
customer-day, holding a large share of the rows never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["valor_total_venda", "quantidade_total_itens", "valor_parcela", "numero_parcela"]
CATEGORICAL_FEATURES = ["tipo_cliente", "situacao_titulo", "descricao_forma_pagamento"]
LABEL = "target_recompra_90d"
MISSING_CATEGORY = "__missing__"


def next_day(df: DataFrame, entity: str, day: str) -> DataFrame:
    """(entity, day, next_day): each distinct day and the entity's next later day."""
    days = df.select(entity, day).filter(F.col(day).isNotNull()).distinct()
    w = Window.partitionBy(entity).orderBy(day)
    return days.withColumn("__next_day", F.lead(day).over(w))


def next_purchase_day_grain(df: DataFrame, entity: str, day: str, out: str = "proxima_compra") -> DataFrame:
    """``out``: the entity's earliest ``day`` strictly after this row's, or NULL."""
    nxt = next_day(df, entity, day)
    return df.join(nxt, [entity, day], "left").withColumnRenamed("__next_day", out)


def next_purchase_row_grain(df: DataFrame, entity: str, day: str, tiebreak: list[str], out: str = "proxima_compra") -> DataFrame:
    """``out``: ``day`` of the entity's next row ordered by (day, *tiebreak), NULLs last.

    A row followed by another row on the same day gets that day (gap 0);
    the last row of a day gets the entity's next day.  The last row of each
    (entity, day) is found by a hash aggregate of the maximum ordering key,
    so even a single entity-day holding a large share of the rows is never
    ordered in one task.  Rows tied on every ordering column are told apart
    by a row id taken at the scan, which decides which of them is last; pass
    a stored table so the id is stable.
    """
    rid = "__rid"
    order = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in tiebreak], F.col(rid).alias(rid))
    rows = df.withColumn(rid, F.monotonically_increasing_id())
    last = rows.filter(F.col(day).isNotNull()).groupBy(entity, day).agg(F.max(order)[rid].alias("__last_rid"))
    last = last.withColumn("__next_day", F.lead(day).over(Window.partitionBy(entity).orderBy(day)))
    joined = rows.join(last, [entity, day], "left")
    value = F.when(F.col(rid) == F.col("__last_rid"), F.col("__next_day")).otherwise(F.col(day))
    return joined.withColumn(out, value).drop(rid, "__last_rid", "__next_day")


def label_within(df: DataFrame, day: str, next_col: str, horizon: int = 90, gap_col: str = "dias_para_proxima_compra", label: str = LABEL) -> DataFrame:
    """Gap in days to ``next_col`` and a 0/1 label: 1 when the gap is at most ``horizon`` (a missing gap gives 0)."""
    gap = F.datediff(F.col(next_col), F.col(day)).cast("int")
    return df.withColumn(gap_col, gap).withColumn(label, F.when(F.col(gap_col) <= horizon, 1).otherwise(0).cast("int"))


LABELLED_COLUMNS = [
    "numero_nf",
    "id_dim_cliente",
    "data_venda",
    "valor_total_venda",
    "quantidade_total_itens",
    "valor_parcela",
    "numero_parcela",
    "tipo_cliente",
    "situacao_titulo",
    "descricao_forma_pagamento",
    "proxima_compra",
    "dias_para_proxima_compra",
    LABEL,
]

ROW_ORDER = ["numero_nf", "numero_parcela", "data_vencimento", "valor_parcela"]


def repurchase_labels(slice_rows: DataFrame, grain: str = "row", horizon: int = 90) -> DataFrame:
    """Label every slice row with its customer's next purchase.

    ``grain="row"`` looks at the next slice row, so every receivable but the
    last of one invoice sees a gap of 0 (the labelling the production model
    is trained with).  ``grain="day"`` looks at the next distinct purchase
    date, so instalments of one invoice never label each other.
    """
    if grain == "row":
        nxt = next_purchase_row_grain(slice_rows, "id_dim_cliente", "data_venda", ROW_ORDER)
    elif grain == "day":
        nxt = next_purchase_day_grain(slice_rows, "id_dim_cliente", "data_venda")
    else:
        raise ValueError(f"grain must be 'row' or 'day', not {grain!r}")
    return label_within(nxt, "data_venda", "proxima_compra", horizon).select(*LABELLED_COLUMNS)


def training_table(labelled: DataFrame, keep_last: bool = False) -> DataFrame:
    """The seven features as doubles and text, and the label, of rows with a next purchase."""
    rows = labelled if keep_last else labelled.filter(F.col("dias_para_proxima_compra").isNotNull())
    return rows.select(
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[F.col(c).cast("string").alias(c) for c in CATEGORICAL_FEATURES],
        F.col(LABEL).cast("int").alias(LABEL),
    )


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and share of each label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.col("rows") / total).alias("share"))


def balanced_weights(train: DataFrame, label: str = LABEL, n_classes: int = 2) -> DataFrame:
    """Weight ``m / (n_classes * m_c)`` of each class, from the class counts of ``train``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (total / (F.lit(n_classes) * F.col("rows"))).alias("weight"))


def with_weights(train: DataFrame, weights: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """``train`` with each row's class weight; the weight table has one row per class and is broadcast."""
    return train.join(F.broadcast(weights.select(label, F.col("weight").alias(out))), label, "left")


def columns_by_type(df: DataFrame, exclude: tuple[str, ...] = (LABEL,)) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature columns from the schema; decimals count as numeric."""
    from pyspark.sql.types import NumericType, StringType

    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    categorical = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
    return numeric, categorical


def fill_category(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(MISSING_CATEGORY))


def category_vocabulary(df: DataFrame, features: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, category, position): distinct values per feature, NULL as '__missing__', in code point order."""
    stacked = None
    for f in features:
        part = df.select(F.lit(f).alias("feature"), fill_category(f).alias("category")).distinct()
        stacked = part if stacked is None else stacked.unionByName(part)
    w = Window.partitionBy("feature").orderBy("category")
    return stacked.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
