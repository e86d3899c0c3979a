"""Shared pieces of the streaming jobs: sources, idempotent micro-batch commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import _parse_datatype_string

from armazem.sources.store import TableStore


def change_feed(spark: SparkSession, path: str, ddl: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or a glob), read with ``ddl``."""
    reader = spark.readStream.schema(_parse_datatype_string(ddl))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def already_applied(store: TableStore, table: str, batch_id: int) -> bool:
    """True when ``table``'s current version was written by micro-batch ``batch_id`` or a later one.

    A micro-batch replayed after a restart then changes nothing, so each
    batch is applied exactly once even though the sink is plain files.
    """
    if not store.exists(table):
        return False
    return int(store.commit_info(table).get("batch_id", -1)) >= batch_id


def run_to_end(query) -> None:
    """Wait for an available-now query to consume its input, surfacing a failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def extract_feed_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path for streaming an extract: its folder, or a one-file glob when it is a single file."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return path
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"
