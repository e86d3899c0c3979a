"""Reading the source system's extracts.

Each extract is one Parquet dataset named after its source table.  Reading
selects and casts the columns the jobs use, so the scan reads only those
columns and a producer that widens a type cannot change the jobs' types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from armazem.specs import SOURCES


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


#: Extracts that a following extract changes, and the columns by which its rows replace earlier ones.
CHANGED_BY = {"nota_fiscal": ["id"], "item_nota_fiscal": ["id"], "conta_receber": ["id", "atualizado_em"]}


def read_extract(spark: SparkSession, source_dir: str, name: str, suffix: str = "") -> DataFrame:
    """The extract ``name`` under ``source_dir``, with the columns and types of its spec.

    ``suffix`` names another extract of the same columns.
    """
    schema = _parse_datatype_string(SOURCES[name])
    df = spark.read.parquet(extract_path(source_dir, name + suffix))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Extracts:
    """Lazy access to every extract of one source snapshot."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        #: Names of the extracts read so far.
        self.used: set[str] = set()

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        self.used.add(name)
        return read_extract(self.spark, self.source_dir, name)


class UpdatedExtracts(Extracts):
    """A snapshot with the new and changed rows that the source sent since (``*_alteracao``).

    A changed invoice or line replaces the row of its id.  Receivables keep
    all their versions; a version sent again replaces the earlier copy.
    """

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if name not in CHANGED_BY:
            return rows
        changes = read_extract(self.spark, self.source_dir, name, "_alteracao")
        return rows.join(changes.select(*CHANGED_BY[name]), CHANGED_BY[name], "left_anti").unionByName(changes)
