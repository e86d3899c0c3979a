"""Payables per status kept current from the payables change feed.

The current version of each payable is streaming state: a per-id
aggregate of ``max(struct(atualizado_em, ...))`` kept in the state store
and checkpointed, so a late older version never overrides a newer one and
a restart resumes where it stopped.  Each micro-batch appends the payables it
changed; status counts are read from the latest row of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.dimensional import attach
from armazem.operators.upsert import latest_version
from armazem.sources.store import TableStore
from armazem.specs import SOURCES
from armazem.streaming.common import already_applied, change_feed, run_to_end

CURRENT = "PayablesCurrent"
CURRENT_DDL = "id bigint, atualizado_em timestamp_ntz, id_situacao bigint, valor_atual decimal(18,2)"


def current_versions(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest version seen of each payable id."""
    latest = F.max(F.struct("atualizado_em", "id_situacao", "valor_atual")).alias("v")
    return feed.groupBy("id").agg(latest).select("id", "v.atualizado_em", "v.id_situacao", "v.valor_atual")


def status_counts(current: DataFrame, statuses: DataFrame) -> DataFrame:
    """Payables and balance per status of the current versions, with the status text."""
    per = current.groupBy("id_situacao").agg(
        F.count(F.lit(1)).alias("payables"), F.sum("valor_atual").cast("decimal(28,2)").alias("balance")
    )
    named = attach(per, statuses, "id_situacao", "id_dim_situacao", ["situacao_titulo"], small=True)
    return named.select("id_situacao", "situacao_titulo", "payables", "balance")


def payables_stream_status_counts(spark: SparkSession, statuses: DataFrame, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    store = TableStore(spark, f"{root}/tables")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if already_applied(store, CURRENT, batch_id):
            return
        store.write(CURRENT, batch, info={"batch_id": batch_id})

    feed = change_feed(spark, feed_path, SOURCES["conta_pagar"], files_per_batch)
    query = (
        current_versions(feed).writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    run_to_end(query)
    return status_counts(latest_version(store.read_all(CURRENT, CURRENT_DDL), ["id"], "atualizado_em"), statuses)
