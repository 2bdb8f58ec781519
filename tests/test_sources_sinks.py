"""Store-folder sources and CSV sinks on made-up files, plus an exact round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rfmforge.sinks import exports as sinks

FILES_SCHEMA = "file_path string, folder string, file_name string, modified_at timestamp, content binary"
NOW = dt.datetime(2024, 1, 1)

# Made-up export file: Latin-1 text, an alias header, a quoted comma, CRLF line ends.
CSV_A = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
    '536365,85123A,"CAFÉ, WHITE",6,12/1/2010 8:26,2.55,17850.0,United Kingdom\r\n'
    "C536379,D,Discount,-1,2010-12-01 09:41:00,27.5,14527,United Kingdom\r\n"
).encode("latin-1")
# Made-up export file with the other header spellings and a missing customer.
CSV_B = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    "489434,85048,LED,12,2009-12-01 07:45:00,6.95,,Australia\n"
).encode("latin-1")


def _files(spark):
    rows = [
        ("/s/north/a.csv", "north", "a.csv", NOW, bytearray(CSV_A)),
        ("/s/north/b.csv", "north", "b.csv", NOW, bytearray(CSV_B)),
        ("/s/north/old.xlsx", "north", "old.xlsx", NOW, bytearray(b"not read: folder has CSVs")),
        ("/s/north/_tmp.csv", "north", "_tmp.csv", NOW, bytearray(b"hidden")),
        ("/s/north/.x.csv", "north", ".x.csv", NOW, bytearray(b"hidden")),
        ("/s/south/A.CSV", "south", "A.CSV", NOW, bytearray(b"wrong case")),
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


# Made-up lines: ten customers with spends 1 to 10 on ten days, and one without a purchase time.
LINES = [
    (f"{500 + i}", f"{i}", "item", 1, dt.datetime(2011, 1, i, 9), float(i), str(i), "France", "a.csv", NOW) for i in range(1, 11)
] + [("600", "1", "item", 1, None, 5.0, "99", "France", "a.csv", NOW)]


def test_outputs_leave_other_files_alone(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        sinks.write_csv(spark.range(3), str(tmp_path / "notes"))
    assert (tmp_path / "notes" / "mine.txt").read_text() == "keep"


def test_ordinary_read_gives_the_last_run(spark, tmp_path):
    out = str(tmp_path / "ids")
    sinks.write_csv(spark.range(5), out)
    sinks.write_csv(spark.range(3), out)
    assert spark.read.option("header", "true").csv(out).count() == 3
