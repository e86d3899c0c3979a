"""Session construction and the shared work folder.

Jobs that stage rows, write warehouse tables or keep streaming checkpoints
need a folder every executor can reach.  The folder comes from the
session's ``spark.checkpoint.dir`` setting, which a cluster points at shared
storage.  Only a local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(app_name: str = "armazem", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for staging, tables and checkpoints.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a fresh folder is created once per application and registered as
    the checkpoint folder; on a cluster an unset value is an error, because a
    folder on one machine is invisible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="armazem-")
        _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this call, under the shared work folder."""
    return f"{work_root(spark)}/armazem/{label}-{uuid.uuid4().hex[:12]}"
