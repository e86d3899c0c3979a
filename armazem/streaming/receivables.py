"""Receivables fact kept current from the receivables change feed.

Each micro-batch is matched to instalments and invoices (static tables),
looked up and checked by the rules of the batch load.  It appends its accepted
versions, one per receivable, and its rejected rows, each as one committed write;
nothing written before is touched.  Reading the fact takes the latest version of
each receivable, whatever the order of arrival.  Progress is checkpointed; a
batch replayed after a restart is recognised by the batch id recorded with the
last write and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.checks import check_table
from armazem.operators.dimensional import UNRESOLVED, accepted
from armazem.operators.upsert import latest_version
from armazem.plans import facts
from armazem.plans.warehouse import Warehouse
from armazem.sources.extracts import Extracts
from armazem.sources.store import TableStore
from armazem.specs import SOURCES, WAREHOUSE
from armazem.streaming.common import already_applied, change_feed, run_to_end

TABLE = "FatoContasAReceber"
KEY = "id_dim_conta_receber"
REJECTED_DDL = "id bigint, atualizado_em timestamp_ntz, missing_status boolean, missing_customer boolean, missing_due_date boolean"


class ReceivablesStream:
    """Streams receivable changes into a table under ``root``, using ``dims`` for the lookups."""

    def __init__(self, spark: SparkSession, src: Extracts, dims: Warehouse, root: str):
        self.spark = spark
        self.src = src
        self.dims = dims
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/tables")
        self.rejects = TableStore(spark, f"{self.root}/rejects")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if already_applied(self.store, TABLE, batch_id):
            return
        matched = facts.receivable_rows(batch, self.src.parcela, self.src.nota_fiscal, few=True)
        prepared = facts.prepare_receivables(
            matched, self.dims.keys("DimSituacaoTitulo"), self.dims.keys("DimFormaPagamento"), self.dims.keys("DimCliente"),
            self.dims.start, self.dims.end,
        ).persist()
        try:
            required = list(facts.RECEIVABLES_REQUIRED.values())
            flags = [(F.col(k) == UNRESOLVED).alias(f) for f, k in facts.RECEIVABLES_REQUIRED.items()]
            rejected = prepared.filter(~accepted(required)).select(F.col(KEY).alias("id"), "atualizado_em", *flags).distinct()
            if not already_applied(self.rejects, TABLE, batch_id):
                self.rejects.write(TABLE, rejected, info={"batch_id": batch_id})
            arriving = latest_version(prepared.filter(accepted(required)), [KEY], "atualizado_em")
            self.store.write(TABLE, arriving, info={"batch_id": batch_id})
        finally:
            prepared.unpersist()

    def start(self, feed: DataFrame, checkpoint: str):
        """Start the stream over ``feed``; it stops once the available input is consumed."""
        return (
            feed.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def table(self) -> DataFrame:
        """The fact as maintained so far, in the warehouse's columns.

        As in the batch load, a current version whose payment method is unknown
        is an error, while an outdated one doesn't matter.
        """
        current = latest_version(self.store.read_all(TABLE, facts.PREPARED_RECEIVABLE_DDL), [KEY], "atualizado_em")
        unresolved = [(k, "resolved", F.col(k) == UNRESOLVED) for k in facts.RECEIVABLES_MUST_RESOLVE]
        check_table(current, WAREHOUSE[TABLE], extra=unresolved)
        return WAREHOUSE[TABLE].conform(current)

    def rejected(self) -> DataFrame:
        """Rejected changes of every micro-batch so far."""
        return self.rejects.read_all(TABLE, REJECTED_DDL)


def receivables_change_stream(spark: SparkSession, src: Extracts, dims: Warehouse, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume the change feed at ``feed_path`` into a stream-maintained receivables fact."""
    stream = ReceivablesStream(spark, src, dims, root)
    feed = change_feed(spark, feed_path, SOURCES["conta_receber"], files_per_batch)
    run_to_end(stream.start(feed, f"{root}/checkpoint"))
    return stream.table()
