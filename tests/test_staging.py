import datetime as dt
import decimal
from pathlib import Path

import pytest

from armazem.session import new_run_folder
from armazem.sources.staging import read_csv, write_csv

DDL = "id bigint, t string, d date, ts timestamp_ntz, m decimal(18,2)"


def test_csv_staging_round_trips_every_value(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 12, 0, 0, 123456), decimal.Decimal("1.50")),
        (3, "007", None, None, decimal.Decimal("-0.01")),
        (4, " x ", None, None, None),
        (5, 'a,"b"\nc', None, None, None),
        (6, '""', None, None, None),
        (7, "\\N", None, None, None),
        (7, "\\N", None, None, None),
        (8, "\t\r\n", None, None, None),
    ]
    df = spark.createDataFrame(rows, DDL)
    folder = new_run_folder(spark, "csv-test")
    write_csv(df, folder)
    back = read_csv(spark, folder, DDL)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_missing_staging_folder_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, new_run_folder(spark, "absent"), DDL)


def test_staged_csv_files_are_compressed(spark):
    folder = write_csv(spark.range(1000).selectExpr("id", "'the same text' AS t"), new_run_folder(spark, "csv-size"))
    files = [path.name for path in Path(folder).glob("part-*")]
    assert files and all(name.endswith(".csv.gz") for name in files)
