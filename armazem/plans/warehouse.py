"""Loading the warehouse: dimensions, calendar and facts, each all-or-nothing.

A load stages its input in the shared work folder (Parquet, or CSV where
operators inspect the staging files), and commits the merged table as a new
version only after every check has passed.  A check that fails, or a stop at
any point, leaves the table as it was; the staged rows also cut the lineage, so
checks never recompute the sources.

Counts, also those of rows that break a rule, are taken while the rows are
written (``observe``), not by a second pass over them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from armazem.functions import CALENDAR_END, CALENDAR_START
from armazem.operators import checks
from armazem.operators.calendar import calendar
from armazem.operators.dimensional import UNRESOLVED, accepted, lookup_key
from armazem.operators.upsert import latest_version, merge_stamped
from armazem.plans import dimensions as dims
from armazem.plans import facts
from armazem.session import new_run_folder
from armazem.sources.extracts import Extracts, extract_path
from armazem.sources.staging import read_csv, write_csv
from armazem.sources.store import TableStore
from armazem.specs import LOAD_ORDER, SOURCES, WAREHOUSE, TableSpec


#: Technical column of every stored table: the load that last changed the row, negative if the last load did not bring
#: the row.  Readers don't see it.
STAMP = "__carga"
CHANGES = ("inserted", "updated", "unchanged", "kept")


@dataclass
class LoadReport:
    """What one load read, rejected and wrote, and what it did to the stored rows."""

    table: str
    rows_read: int = 0
    rows_rejected: int = 0
    rows_accepted: int = 0
    rows_merged: int = 0
    rows_written: int = 0
    skipped: bool = False
    staged: dict = field(default_factory=dict)
    changes: dict = field(default_factory=dict)


class Warehouse:
    """The ten warehouse tables under one root folder, and the loads that fill them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start: dt.date = CALENDAR_START,
        end: dt.date = CALENDAR_END,
        lookups: "Warehouse | None" = None,
        check: bool = True,
    ):
        """``lookups`` is another warehouse whose dimensions serve key lookups
        for tables this one has not loaded, e.g. to load a fact on its own.
        ``check=False`` writes rows that break rules, so that they can be counted."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/tables")
        self.start = start
        self.end = end
        self.lookups = lookups
        self.check = check
        self.reports: dict[str, LoadReport] = {}

    # -- access ------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.store.read(name).drop(STAMP)

    def changed_since(self, name: str, version: int) -> DataFrame:
        """Rows that loads inserted or updated after ``version`` of a table, as they are now and as they were then.

        The stamps tell them apart, so the two versions are not compared.
        """
        key = list(WAREHOUSE[name].key)
        now = self.store.read(name).filter((F.col(STAMP) > version) | (F.col(STAMP) < -version)).drop(STAMP)
        before = self.store.read(name, version).drop(STAMP).join(now.select(*key), key, "left_semi")
        return now.unionByName(before)

    def kept(self, name: str) -> DataFrame:
        """Stored rows that the table's last load did not bring."""
        rows = self.store.read_or_empty(name, f"{WAREHOUSE[name].ddl}, {STAMP} int")
        return (rows if self.report(name).skipped else rows.filter(F.col(STAMP) < 0)).drop(STAMP)

    def report(self, name: str) -> LoadReport:
        return self.reports[name]

    def table_or_empty(self, name: str) -> DataFrame:
        return self.store.read_or_empty(name, WAREHOUSE[name].ddl).drop(STAMP)

    def keys(self, name: str) -> DataFrame:
        """The key column of a dimension, or an empty key set when it was never loaded."""
        spec = WAREHOUSE[name]
        if self.lookups is not None and not self.store.exists(name):
            return self.lookups.keys(name)
        return self.table_or_empty(name).select(*spec.key)

    # -- staging -----------------------------------------------------------------
    def _staging_path(self, label: str) -> str:
        return f"{self.root}/staging/{label}-{uuid.uuid4().hex[:10]}"

    def stage(self, df: DataFrame, label: str, observe: dict | None = None) -> tuple[DataFrame, dict, str]:
        """Write ``df`` as Parquet in the staging area; return it read back, its metrics and path."""
        path = self._staging_path(label)
        obs = None
        if observe:
            obs = Observation(label)
            df = df.observe(obs, *[c.alias(n) for n, c in observe.items()])
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        metrics = dict(obs.get) if obs else {}
        return self.spark.read.parquet(path), metrics, path

    def stage_csv(self, df: DataFrame, label: str, ddl: str, observe: dict | None = None) -> tuple[DataFrame, dict, str]:
        """Write ``df`` as CSV staging files; return it read back with ``ddl``, its metrics and path."""
        path = self._staging_path(label)
        obs = None
        if observe:
            obs = Observation(label)
            df = df.observe(obs, *[c.alias(n) for n, c in observe.items()])
        write_csv(df, path)
        metrics = dict(obs.get) if obs else {}
        return read_csv(self.spark, path, ddl), metrics, path

    # -- dimension loads ---------------------------------------------------------
    def load_dimension(self, spec: TableSpec, source: DataFrame, clean, on_empty: str = "skip") -> LoadReport:
        """Clean ``source``, check it and merge it, type 1, into ``spec``'s table.

        Fails on a repeated key, a broken column rule or a missing
        referenced key; an empty input is skipped (``on_empty="skip"``) or
        an error (``"fail"``).
        """
        obs, rules = Observation(f"{spec.name}_read"), self._rules(spec)
        rows = spec.conform(clean(source.observe(obs, F.count(F.lit(1)).alias("rows"))))
        staged, staged_metrics, path = self.stage(rows, spec.name, {"rows": F.count(F.lit(1)), **checks.breaking_rows(rules)})
        report = LoadReport(spec.name, rows_read=int(obs.get["rows"]), staged={"rows": path})
        if report.rows_read == 0:
            return self._empty(report, on_empty)
        if self.check:
            checks.require(spec, rules, staged_metrics, checks.repeated_keys(staged, list(spec.key)).count())
        for col, ref in spec.references.items() if self.check else []:
            checks.check_references(staged, col, self.keys(ref), WAREHOUSE[ref].key[0], spec.name, ref)
        report.rows_accepted = report.rows_merged = int(staged_metrics["rows"])
        return self._merge(report, spec, staged)

    def _empty(self, report: LoadReport, on_empty: str) -> LoadReport:
        if on_empty == "fail" and self.check:
            raise checks.LoadError(f"{report.table}: empty input")
        report.skipped = True
        report.rows_written = self.table_or_empty(report.table).count() if self.store.exists(report.table) else 0
        report.changes = {"kept": report.rows_written}
        self.reports[report.table] = report
        return report

    def _merge(self, report: LoadReport, spec: TableSpec, source: DataFrame, rules: list | None = None) -> LoadReport:
        """Write ``source`` merged into the stored table; ``rules`` that its rows must keep are checked before the commit."""
        rules = rules or []
        source, load = spec.conform(source), (self.store.current_version(spec.name) or 0) + 1
        if load == 1:
            merged = source.withColumn(STAMP, F.lit(load)).withColumn("change", F.lit("inserted"))
        else:
            stored = self.store.read(spec.name)
            stored = stored if STAMP in stored.columns else stored.withColumn(STAMP, F.lit(1))
            merged = merge_stamped(stored, source, list(spec.key), STAMP, load)
        obs = Observation(f"{spec.name}_changes")
        counts = {c: F.count_if(F.col("change") == c) for c in CHANGES} | checks.breaking_rows(rules, F.col("change") != "kept")
        merged = merged.observe(obs, *[count.alias(name) for name, count in counts.items()]).drop("change")
        self.store.write(spec.name, merged, check=lambda _: checks.require(spec, rules, obs.get), compression="zstd")
        report.changes = {c: int(obs.get[c]) for c in CHANGES}
        report.rows_written = sum(report.changes.values())
        self.reports[spec.name] = report
        return report

    def load_dim_customer(self, src: Extracts) -> LoadReport:
        return self.load_dimension(WAREHOUSE["DimCliente"], dims.party_union(src.pessoa_fisica, src.pessoa_juridica), dims.customer_rows)

    def load_dim_seller(self, src: Extracts) -> LoadReport:
        return self.load_dimension(WAREHOUSE["DimVendedor"], dims.seller_input(src.pessoa_fisica), dims.seller_rows)

    def load_dim_supplier(self, src: Extracts) -> LoadReport:
        return self.load_dimension(WAREHOUSE["DimFornecedor"], dims.supplier_input(src.pessoa_juridica), dims.supplier_rows)

    def load_dim_product(self, src: Extracts) -> LoadReport:
        matched = dims.product_input(src.produto, src.categoria)
        return self.load_dimension(WAREHOUSE["DimProduto"], matched, dims.product_rows)

    def load_dim_payment_method(self, src: Extracts) -> LoadReport:
        return self.load_dimension(
            WAREHOUSE["DimFormaPagamento"], dims.lookup_input(src.forma_pagamento), dims.payment_method_rows
        )

    def load_dim_bill_status(self, src: Extracts) -> LoadReport:
        return self.load_dimension(
            WAREHOUSE["DimSituacaoTitulo"], dims.lookup_input(src.situacao_titulo), dims.bill_status_rows
        )

    def load_calendar(self) -> LoadReport:
        """DimTempo between the warehouse's calendar bounds, merged so reruns change nothing."""
        spec = WAREHOUSE["DimTempo"]
        rows = calendar(self.spark, self.start, self.end)
        report = LoadReport(spec.name, rows_read=(self.end - self.start).days + 1)
        report.rows_accepted = report.rows_merged = report.rows_read
        return self._merge(report, spec, rows)

    # -- fact loads ----------------------------------------------------------------
    def _rules(self, spec: TableSpec, must_resolve: list[str] = []) -> list:
        """The table's column rules, and that no key without a ``-1`` member is left unresolved; none if rows go unchecked.

        Looked-up keys hold either a dimension key or ``-1``, so once no
        ``-1`` is left every foreign key is satisfied without another join.
        """
        unresolved = [(k, "resolved", F.col(k) == F.lit(UNRESOLVED)) for k in must_resolve]
        return checks.column_rules(spec) + unresolved if self.check else []

    def load_fact_sales(self, src: Extracts, invoices: DataFrame | None = None, lines: DataFrame | None = None) -> LoadReport:
        """FatoVenda: one row per accepted invoice line, merged on ``chave_negocio``."""
        spec = WAREHOUSE["FatoVenda"]
        prepared = facts.prepare_sales(
            src.nota_fiscal if invoices is None else invoices,
            src.item_nota_fiscal if lines is None else lines,
            self.keys("DimProduto"),
            self.keys("DimCliente"),
            self.keys("DimVendedor"),
            self.keys("DimFormaPagamento"),
            self.start,
            self.end,
        )
        ok, rules = accepted(list(facts.SALES_REQUIRED.values())), self._rules(spec, facts.SALES_MUST_RESOLVE)
        counts = {"read": F.count(F.lit(1)), "rejected": F.count_if(~ok), **checks.breaking_rows(rules, ok)}
        staged, m, path = self.stage(prepared, "FatoVenda_prepared", counts)
        report = LoadReport(spec.name, int(m["read"]), int(m["rejected"]), staged={"prepared": path})
        report.rows_accepted = report.rows_read - report.rows_rejected
        if report.rows_read == 0:
            return self._empty(report, "skip")
        rows = staged.filter(ok)
        if self.check:
            # The two numbers that make up ``chave_negocio`` are shorter than their text.
            checks.require(spec, rules, m, checks.repeated_keys(rows, ["id_nota_fiscal", "id_item"]).count())
        report.rows_merged = report.rows_accepted
        return self._merge(report, spec, rows)

    def _load_versioned_fact(
        self, spec: TableSpec, prepared: DataFrame, prepared_ddl: str, required: dict, must_resolve: list[str],
        on_empty: str, report: LoadReport, key: str,
    ) -> LoadReport:
        req = list(required.values())
        staged, m, path = self.stage_csv(
            prepared, f"{spec.name}_transformed", prepared_ddl, {"rejected": F.count_if(~accepted(req))}
        )
        report.rows_rejected = int(m["rejected"])
        report.rows_accepted = report.rows_read - report.rows_rejected
        report.staged["transformed"] = path
        if report.rows_read == 0:
            return self._empty(report, on_empty)
        latest = latest_version(staged.filter(accepted(req)), [key], "atualizado_em")
        self._merge(report, spec, latest, self._rules(spec, must_resolve))
        report.rows_merged = report.rows_written - report.changes["kept"]
        return report

    def load_fact_receivables(self, src: Extracts, receivables: DataFrame | None = None) -> LoadReport:
        """FatoContasAReceber: the latest accepted version of each receivable."""
        spec = WAREHOUSE["FatoContasAReceber"]
        # Invoices are fewer and narrower than their receivables, so customers are looked up there.
        invoices = src.nota_fiscal.select("id", "id_cliente", "numero_nf")
        invoices = lookup_key(invoices, "id_cliente", self.keys("DimCliente"), "id_dim_cliente", "id_dim_cliente")
        matched = facts.receivable_rows(src.conta_receber if receivables is None else receivables, src.parcela, invoices)
        raw, m, raw_path = self.stage_csv(
            matched.select(*[f.split()[0] for f in facts.RECEIVABLE_RAW_DDL.split(", ")]),
            "FatoContasAReceber_raw",
            facts.RECEIVABLE_RAW_DDL,
            {"read": F.count(F.lit(1))},
        )
        report = LoadReport(spec.name, rows_read=int(m["read"]), staged={"raw": raw_path})
        prepared = facts.prepare_receivables(
            raw, self.keys("DimSituacaoTitulo"), self.keys("DimFormaPagamento"), None, self.start, self.end
        )
        return self._load_versioned_fact(
            spec, prepared, facts.PREPARED_RECEIVABLE_DDL, facts.RECEIVABLES_REQUIRED,
            facts.RECEIVABLES_MUST_RESOLVE, "skip", report, "id_dim_conta_receber",
        )

    def load_fact_payables(self, src: Extracts, payables: DataFrame | None = None) -> LoadReport:
        """FatoContasAPagar: the latest accepted version of each payable; empty input fails."""
        spec = WAREHOUSE["FatoContasAPagar"]
        raw, m, raw_path = self.stage_csv(
            src.conta_pagar if payables is None else payables, "FatoContasAPagar_raw", SOURCES["conta_pagar"],
            {"read": F.count(F.lit(1))},
        )
        report = LoadReport(spec.name, rows_read=int(m["read"]), staged={"raw": raw_path})
        prepared = facts.prepare_payables(raw, self.keys("DimSituacaoTitulo"), self.keys("DimFormaPagamento"), self.start, self.end)
        return self._load_versioned_fact(
            spec, prepared, facts.PREPARED_PAYABLE_DDL, facts.PAYABLES_REQUIRED,
            facts.PAYABLES_MUST_RESOLVE, "fail", report, "id_dim_conta_pagar",
        )

    def merge_batch(self, name: str, batch: DataFrame) -> LoadReport:
        """Merge an already cleaned batch, type 1, into table ``name``, all-or-nothing.

        The batch must be unique on the key and pass the table's column
        rules; matching rows are replaced (NULLs included), new keys are
        inserted and nothing is deleted.
        """
        spec = WAREHOUSE[name]
        staged, m, path = self.stage(spec.conform(batch), f"{name}_batch", {"rows": F.count(F.lit(1))})
        report = LoadReport(name, rows_read=int(m["rows"]), staged={"rows": path})
        report.rows_accepted = report.rows_merged = report.rows_read
        checks.check_table(staged, spec, list(spec.key))
        return self._merge(report, spec, staged)

    # -- the whole refresh ---------------------------------------------------------
    def refresh(self, src: Extracts, tables: tuple[str, ...] = LOAD_ORDER) -> list[LoadReport]:
        """Load ``tables`` in the documented order; a failure stops the run, earlier tables stay."""
        steps = {
            "DimCliente": self.load_dim_customer,
            "DimVendedor": self.load_dim_seller,
            "DimFornecedor": self.load_dim_supplier,
            "DimProduto": self.load_dim_product,
            "DimFormaPagamento": self.load_dim_payment_method,
            "DimSituacaoTitulo": self.load_dim_bill_status,
            "DimTempo": lambda _src: self.load_calendar(),
            "FatoVenda": self.load_fact_sales,
            "FatoContasAReceber": self.load_fact_receivables,
            "FatoContasAPagar": self.load_fact_payables,
        }
        return [steps[name](src) for name in LOAD_ORDER if name in tables]

    def load_changes(self, tables: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
        """Per table, the rows its last load inserted, updated, found unchanged and kept, and the rows afterwards."""
        rows = [
            (name, *[report.changes.get(c, 0) for c in CHANGES], report.rows_written)
            for name in tables if (report := self.reports.get(name)) is not None
        ]
        return self.spark.createDataFrame(
            rows, f"table_name string, {', '.join(f'{c} bigint' for c in CHANGES)}, rows_after bigint"
        )

    def load_counts(self, tables: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
        """rows_read, rows_rejected and rows_written of each load that ran, as a small table."""
        rows = [
            (r.table, r.rows_read, r.rows_rejected, r.rows_accepted, r.rows_merged, r.rows_written)
            for name in tables
            if (r := self.reports.get(name)) is not None
        ]
        return self.spark.createDataFrame(
            rows,
            "table_name string, rows_read bigint, rows_rejected bigint, rows_accepted bigint, rows_merged bigint, rows_written bigint",
        )


class SnapshotWarehouse(Warehouse):
    """A warehouse that loads each table from one source snapshot when it is first asked for.

    A fact's load asks for the dimensions it looks keys up in, so a report reads
    only the extracts behind its own tables, whatever state the others are in.
    """

    def __init__(self, spark: SparkSession, root: str, src: Extracts, check: bool = True):
        super().__init__(spark, root, check=check)
        self.src = src
        self.loading: set[str] = set()

    def ensure(self, name: str) -> None:
        if name in LOAD_ORDER and name not in self.reports and name not in self.loading:
            self.loading.add(name)
            try:
                self.refresh(self.src, (name,))
            finally:
                self.loading.discard(name)

    def table(self, name: str) -> DataFrame:
        self.ensure(name)
        return super().table_or_empty(name) if name in LOAD_ORDER else super().table(name)

    def table_or_empty(self, name: str) -> DataFrame:
        self.ensure(name)
        return super().table_or_empty(name)

    def report(self, name: str) -> LoadReport:
        self.ensure(name)
        return super().report(name)

    def load_counts(self, tables: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
        for name in tables:
            self.ensure(name)
        return super().load_counts(tables)


_LOADED: dict[tuple, SnapshotWarehouse] = {}


def _snapshot_version(spark: SparkSession, source_dir: str) -> int:
    """Changes when a file of the extracts is added, removed or rewritten."""
    found = []
    for name in SOURCES:
        path = spark._jvm.org.apache.hadoop.fs.Path(extract_path(source_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)]
    return hash(tuple(sorted(found)))


def loaded_warehouse(spark: SparkSession, source_dir: str, check: bool = True) -> SnapshotWarehouse:
    """The warehouse of the extracts in ``source_dir``, shared by all reports of this application.

    Its tables load on first use.  Changed extracts give a new warehouse.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), _snapshot_version(spark, source_dir), check)
    if key not in _LOADED:
        _LOADED[key] = SnapshotWarehouse(spark, new_run_folder(spark, "warehouse"), Extracts(spark, source_dir), check)
    return _LOADED[key]


def copied_warehouse(spark: SparkSession, source: Warehouse, label: str) -> Warehouse:
    """A warehouse of its own with the tables of ``source``, to be loaded further without touching that one."""
    wh = Warehouse(spark, new_run_folder(spark, label), source.start, source.end)
    for name in LOAD_ORDER:
        rows = source.table(name)
        if source.store.current_version(name) == 1:
            wh.store.share(name, source.store)  # all its rows bear the stamp of the first load
        else:
            wh.store.write(name, rows.withColumn(STAMP, F.lit(1)))
    return wh


def fresh_warehouse(spark: SparkSession, label: str = "warehouse", lookups: Warehouse | None = None) -> Warehouse:
    """An empty warehouse in a new folder of the shared work area."""
    return Warehouse(spark, new_run_folder(spark, label), lookups=lookups)
