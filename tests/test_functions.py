import datetime as dt

from pyspark.sql import functions as F

from armazem.functions import capitalize_first, composite_key, date_key, date_key_or_default, date_key_or_null, key_to_date, strip_edges
from armazem.operators.calendar import calendar


def test_strip_edges_removes_unicode_white_space_and_separators(spark):
    # Padded names made up for the test: tab, newline, no-break, ideographic and em spaces, U+001F.
    rows = [("\t Ana \n",), (" 　João \u001f",), ("  ",), (None,), ("in ner",)]
    df = spark.createDataFrame(rows, "s string").select(strip_edges("s").alias("t"))
    assert [r.t for r in df.collect()] == ["Ana", "João", "", None, "in ner"]


def test_capitalize_first_changes_only_the_first_letter(spark):
    df = spark.createDataFrame([("pessoa FISICA",), ("juridica",), (None,)], "s string")
    assert [r[0] for r in df.select(capitalize_first("s")).collect()] == ["Pessoa fisica", "Juridica", None]


def test_composite_key_formats_integers(spark):
    df = spark.createDataFrame([(1, 10), (2, None)], "a bigint, b bigint")
    assert [r[0] for r in df.select(composite_key("a", "b")).collect()] == ["1_10", None]


def test_date_keys_and_calendar(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 2, 29, 23, 59),), (dt.datetime(2009, 12, 31),), (None,)], "d timestamp_ntz"
    )
    out = df.select(date_key_or_default("d").alias("k"), date_key_or_null("d").alias("n")).collect()
    assert [(r.k, r.n) for r in out] == [(20240229, 20240229), (-1, None), (-1, None)]
    back = spark.createDataFrame([(20240229,)], "k int").select(key_to_date("k")).first()[0]
    assert back == dt.date(2024, 2, 29)
    cal = calendar(spark)
    assert cal.count() == 7670
    leap = cal.filter(F.col("id_dim_tempo") == 20240229).first()
    assert (leap.ano, leap.mes, leap.dia, leap.trimestre) == (2024, 2, 29, 1)
    assert cal.select(date_key("data")).subtract(cal.select("id_dim_tempo")).count() == 0


def test_to_text_keeps_null_unless_a_token_is_given(spark):
    from armazem.functions import to_text

    df = spark.createDataFrame([(7,), (None,)], "x bigint")
    assert [r[0] for r in df.select(to_text("x")).collect()] == ["7", None]
    assert [r[0] for r in df.select(to_text("x", "None")).collect()] == ["7", "None"]


def test_columns_by_type_counts_decimals_as_numeric(spark):
    from armazem.operators.features import columns_by_type

    df = spark.createDataFrame([], "a decimal(18,2), b bigint, c string, target_recompra_90d int, d date")
    assert columns_by_type(df) == (["a", "b"], ["c"])
