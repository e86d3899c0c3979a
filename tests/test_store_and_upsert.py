import pytest
from pyspark.sql import functions as F

from armazem.operators.upsert import latest_version, merge_latest, merge_type1
from armazem.plans.warehouse import STAMP, copied_warehouse, fresh_warehouse
from armazem.session import new_run_folder
from armazem.sources.store import TableStore
from armazem.specs import LOAD_ORDER


def test_type1_merge_updates_nulls_inserts_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k bigint, v string")
    once = merge_type1(target, source, ["k"])
    assert sorted(once.collect()) == [(1, "a"), (2, None), (3, "c")]
    twice = merge_type1(once, source, ["k"])
    assert sorted(twice.collect()) == sorted(once.collect())


def test_latest_version_wins(spark):
    df = spark.createDataFrame([(5, 1, 10), (5, 2, 20), (5, 2, 20), (6, 1, 7)], "id bigint, ver int, v int")
    assert sorted(latest_version(df, ["id"], "ver").collect()) == [(5, 2, 20), (6, 1, 7)]
    stored = spark.createDataFrame([(5, 3, 30)], "id bigint, ver int, v int")
    assert sorted(merge_latest(stored, df, ["id"], "ver").collect()) == [(5, 3, 30), (6, 1, 7)]


def test_store_commits_only_after_checks(spark):
    store = TableStore(spark, new_run_folder(spark, "store-test"))
    first = spark.createDataFrame([(1, "a")], "k bigint, v string")
    store.write("T", first)

    def refuse(_metrics):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError):
        store.write("T", spark.createDataFrame([(9, "z")], "k bigint, v string"), check=refuse)
    assert store.read("T").collect() == [(1, "a")]
    store.write("T", merge_type1(store.read("T"), spark.createDataFrame([(2, "b")], "k bigint, v string"), ["k"]))
    assert sorted(store.read("T").collect()) == [(1, "a"), (2, "b")]
    assert store.current_version("T") == 3


def test_store_counts_rows_while_writing(spark):
    store = TableStore(spark, new_run_folder(spark, "store-count"))
    written = store.write("E", spark.range(0).select(F.col("id")), observe={"rows": F.count(F.lit(1))})
    assert written.metrics["rows"] == 0
    assert store.read("E").count() == 0


def test_a_shared_table_reads_the_files_of_its_source_until_it_is_written(spark, tmp_path):
    first, second = TableStore(spark, str(tmp_path / "first")), TableStore(spark, str(tmp_path / "second"))
    first.write("t", spark.range(3))
    second.share("t", first)
    assert second.read("t").count() == 3 and not [*(tmp_path / "second").rglob("*.parquet")]
    second.write("t", second.read("t").filter("id > 0"))
    first.write("t", spark.range(5))
    assert (first.read("t").count(), second.read("t").count(), second.read("t", 1).count()) == (5, 2, 3)
    with pytest.raises(ValueError):
        second.share("t", first)


def test_a_copied_warehouse_writes_no_rows_again(spark, tmp_path):
    source = fresh_warehouse(spark, "copy-source")
    source.load_calendar()
    for name in LOAD_ORDER:
        if name != "DimTempo":
            source.store.write(name, source.table_or_empty(name).withColumn(STAMP, F.lit(1)))
    copy = copied_warehouse(spark, source, "copy")
    assert copy.table("DimTempo").count() == source.table("DimTempo").count() > 0
    assert not copy.store.partitions("DimTempo")[1] and copy.store.commit_info("DimTempo")["shared"] == source.store.path("DimTempo")
    assert copy.load_calendar().changes["unchanged"] == source.table("DimTempo").count()
