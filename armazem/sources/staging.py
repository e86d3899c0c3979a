"""CSV staging files that round-trip every value.

Loads stage their raw and transformed rows as CSV with a header, so
operators can inspect them.  The options below keep
NULL apart from '' (NULL is an empty unquoted field, '' is ``""``), keep
leading and trailing spaces, keep quotes, commas and line breaks inside
quoted fields, and write timestamps to the microsecond.  Files are always
read back with an explicit schema, so ``007`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


# Stand-in the reader gives unquoted empty fields; a text value equal to it
# would read back as NULL, so it is a control character no extract carries.
READ_NULL_TOKEN = "\u0000"


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as gzipped CSV files with a header under a new folder ``path``."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, compression="gzip").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read staged CSV files with the given schema; a missing folder is an error."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise FileNotFoundError(f"staging folder {path} does not exist")
    # An unquoted empty field is NULL and a quoted one is ''.  The parser
    # hands back READ_NULL_TOKEN for the former, which maps it to NULL.
    read_options = {**CSV_OPTIONS, "nullValue": READ_NULL_TOKEN, "emptyValue": ""}
    return spark.read.schema(ddl).options(**read_options).csv(path)
