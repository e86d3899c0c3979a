"""Relational databases over JDBC: parallel extracts and transactional publishing.

``read_query`` pulls a source query in parallel slices of a numeric column,
so no single task or the driver carries the extract.  ``publish_merge``
batch-writes a DataFrame from the executors into a staging table, then
runs one ``MERGE`` into the target in one transaction on the database:
matching keys are updated, new keys inserted, nothing deleted, and a
failure rolls back and leaves the target as it was.  Only the statement
text travels through the Spark driver, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """The result of ``query``, read as ``partitions`` ranges of ``partition_column``."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS extract")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .options(**(properties or {}))
        .load()
    )


def merge_statement(target: str, staging: str, key: list[str], columns: list[str]) -> str:
    """ANSI ``MERGE`` of ``staging`` into ``target`` on ``key``: update every other column, insert new keys."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in key)
    names = ", ".join(columns)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run ``statements`` in one transaction; roll back on any failure."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def publish_merge(
    df: DataFrame,
    url: str,
    target: str,
    key: list[str],
    create_target_sql: str | None = None,
    properties: dict | None = None,
    staging: str | None = None,
    batch_size: int = 10000,
) -> None:
    """Stage ``df`` into a real table (executors write in batches), then merge it in one transaction.

    ``create_target_sql`` creates the target with its declared types when
    it is absent (the statement should be idempotent for the database, for
    example ``CREATE TABLE IF NOT EXISTS``).  The staging table is a real
    table, because session temporary tables are invisible to executors.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    staging = staging or f"{target}_staging"
    if create_target_sql:
        _execute(spark, url, props, [create_target_sql])
    df.write.mode("overwrite").option("batchsize", str(batch_size)).option("truncate", "true").jdbc(url, staging, properties=props)
    _execute(spark, url, props, [merge_statement(target, staging, key, df.columns)])
