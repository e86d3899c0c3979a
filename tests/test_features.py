import datetime as dt

from armazem.operators.features import category_vocabulary, repurchase_labels

SLICE_DDL = (
    "numero_nf string, id_dim_cliente bigint, id_dim_vendedor bigint, id_dim_situacao bigint, id_dim_forma_pagamento bigint, "
    "data_venda date, data_vencimento date, data_recebimento date, valor_total_venda decimal(28,2), "
    "quantidade_total_itens bigint, valor_parcela decimal(18,2), numero_parcela int, cliente string, tipo_cliente string, "
    "situacao_titulo string, descricao_forma_pagamento string, ano int, mes int"
)


def _row(nf, day, parcela):
    return (nf, 7, 1, 1, 1, day, None, None, None, None, None, parcela, "C", "Fisica", "pago", "Pix", day.year, day.month)


def test_row_and_day_grain_labels(spark):
    rows = [
        _row("A", dt.date(2024, 1, 1), 1),
        _row("A", dt.date(2024, 1, 1), 2),
        _row("B", dt.date(2024, 3, 31), 1),
        _row("C", dt.date(2024, 6, 30), 1),
    ]
    df = spark.createDataFrame(rows, SLICE_DDL)
    row = sorted((r.numero_nf, r.numero_parcela, r.dias_para_proxima_compra, r.target_recompra_90d) for r in repurchase_labels(df, "row").collect())
    assert row == [("A", 1, 0, 1), ("A", 2, 90, 1), ("B", 1, 91, 0), ("C", 1, None, 0)]
    day = sorted((r.numero_nf, r.numero_parcela, r.dias_para_proxima_compra, r.target_recompra_90d) for r in repurchase_labels(df, "day").collect())
    assert day == [("A", 1, 90, 1), ("A", 2, 90, 1), ("B", 1, 91, 0), ("C", 1, None, 0)]


def test_vocabulary_orders_by_code_point_with_missing_level(spark):
    df = spark.createDataFrame([("b", None, "x"), ("a", "Z", "x"), ("B", "z", None)], "tipo_cliente string, situacao_titulo string, descricao_forma_pagamento string")
    out = sorted(category_vocabulary(df).collect())
    assert out == [
        ("descricao_forma_pagamento", "__missing__", 0), ("descricao_forma_pagamento", "x", 1),
        ("situacao_titulo", "Z", 0), ("situacao_titulo", "__missing__", 1), ("situacao_titulo", "z", 2),
        ("tipo_cliente", "B", 0), ("tipo_cliente", "a", 1), ("tipo_cliente", "b", 2),
    ]


def test_row_grain_with_exact_copies_marks_one_copy_last(spark):
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [_row("A", day1, 1), _row("A", day1, 1), _row("A", day1, 1), _row("B", day2, 1)]
    df = spark.createDataFrame(rows, SLICE_DDL).repartition(3)
    gaps = sorted((r.numero_nf, r.dias_para_proxima_compra) for r in repurchase_labels(df, "row").collect() if r.numero_nf == "A")
    assert gaps == [("A", 0), ("A", 0), ("A", 31)]


def test_row_grain_orders_missing_values_last(spark):
    day = dt.date(2024, 1, 1)
    rows = [_row("A", day, None), _row("A", day, 2), _row("B", dt.date(2024, 1, 11), 1)]
    out = {(r.numero_nf, r.numero_parcela): r.dias_para_proxima_compra for r in repurchase_labels(spark.createDataFrame(rows, SLICE_DDL), "row").collect()}
    assert out == {("A", 2): 0, ("A", None): 10, ("B", 1): None}
