"""A folder of warehouse tables with all-or-nothing replacement.

Plain Parquet has no transactions, and overwriting a path that the same
plan reads deletes the input before it is read.  So every write goes to a
new version folder ``<table>/_v<n>`` and becomes visible only when a commit
marker is written into it after the data and any checks have succeeded.
Readers take the newest committed version.  A stopped or failed write
leaves an uncommitted folder that no reader sees, and the next write takes
a higher number.  Version folders start with ``_`` so that a plain Parquet
read of the table folder cannot mix versions.

A write may replace some partitions only.  Its folder then holds just these,
and the marker lists the partitions that stay in the folders of earlier
versions, whose files are neither moved nor copied.

A table may also begin as that of another store, whose files it reads until its
own first write.

This assumes one writer per table, as the loads run in sequence.  Older
versions stay in place; pruning them is left to the storage's retention.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"
_VERSION = re.compile(r"^_v(\d{6})$")


@dataclass
class Written:
    """Result of a committed write."""

    table: str
    path: str
    version: int
    metrics: dict


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._io = jvm.org.apache.commons.io.IOUtils

    # -- file system helpers -------------------------------------------------
    def _versions(self, table: str) -> list[tuple[int, bool]]:
        folder = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                committed = self._fs.exists(self._Path(status.getPath(), COMMIT_MARKER))
                found.append((int(m.group(1)), committed))
        return sorted(found)

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/_v{version:06d}"

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- public API ------------------------------------------------------------
    def current_version(self, table: str) -> int | None:
        committed = [v for v, ok in self._versions(table) if ok]
        return committed[-1] if committed else None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def path(self, table: str, version: int | None = None) -> str:
        version = version or self.current_version(table)
        if version is None:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        return self._version_path(table, version)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The newest committed version of ``table``, or an earlier one."""
        info = self.commit_info(table, version)
        rows = self.spark.read.parquet(info.get("shared") or self.path(table, version))
        for older, parts in info.get("older", {}).items():
            folder = self._version_path(table, int(older))
            rows = rows.unionByName(self.spark.read.option("basePath", folder).parquet(*[f"{folder}/{part}" for part in parts]))
        return rows

    def read_all(self, table: str, ddl: str) -> DataFrame:
        """The rows of all committed versions together, for tables to which every write appends."""
        paths = [self._version_path(table, version) for version, committed in self._versions(table) if committed]
        return self.spark.read.schema(ddl).parquet(*paths) if paths else self.spark.createDataFrame([], ddl)

    def partitions(self, table: str) -> dict[int, list[str]]:
        """The partition folders that make up ``table``, such as 'ano=2024/mes=1', by the version that wrote them."""
        root, found = self._fs.makeQualified(self._Path(self.path(table))), []
        files = self._fs.listFiles(root, True)
        while files.hasNext():
            folder = files.next().getPath().getParent().toString().removeprefix(root.toString()).strip("/")
            if "=" in folder:
                found.append(folder)
        older = {int(version): parts for version, parts in self.commit_info(table).get("older", {}).items()}
        return {self.current_version(table): sorted(set(found)), **older}

    def read_or_empty(self, table: str, ddl: str) -> DataFrame:
        """The table, or an empty frame of the given schema when it was never written."""
        if self.exists(table):
            return self.read(table)
        return self.spark.createDataFrame([], ddl)

    def commit_info(self, table: str, version: int | None = None) -> dict:
        return json.loads(self._read_text(f"{self.path(table, version)}/{COMMIT_MARKER}") or "{}")

    def share(self, table: str, source: TableStore) -> None:
        """Begin ``table`` with the rows that ``source`` has now, read from its files.

        Committed files never change, so later writes to either store don't reach the other.
        """
        info = source.commit_info(table)
        if self._versions(table) or info.get("older"):
            raise ValueError(f"{table} has versions already, or its rows lie in several versions of {source.root}")
        marker = json.dumps({"shared": info.get("shared") or source.path(table)})
        self._write_text(f"{self._version_path(table, 1)}/{COMMIT_MARKER}", marker)

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        observe: dict | None = None,
        check=None,
        info: dict | None = None,
        compression: str | None = None,
    ) -> Written:
        """Write ``df`` as the next version of ``table`` and commit it.

        ``observe`` maps names to aggregate columns computed during the
        write itself (no second pass).  ``check`` receives those metrics and
        may raise to abandon the version before it is committed.
        """
        versions = self._versions(table)
        version = (versions[-1][0] + 1) if versions else 1
        path = self._version_path(table, version)
        metrics: dict = {}
        if observe:
            obs = Observation(f"{table}_v{version}")
            df = df.observe(obs, *[col.alias(name) for name, col in observe.items()])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=compression)
        if observe:
            metrics = {k: v for k, v in obs.get.items()}
        if check is not None:
            check(metrics)
        self._write_text(f"{path}/{COMMIT_MARKER}", json.dumps({"metrics": metrics, **(info or {})}, default=str))
        return Written(table, path, version, metrics)
