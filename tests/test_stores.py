"""Store directories and tiles within groups.  All file contents here are made up for the tests."""

from __future__ import annotations

import io
import random
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F

from rfmforge.operators.group_tiles import with_group_tiles
from rfmforge.plans import stores
from rfmforge.sources import directory

HEADER = "InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice,CustomerID"
SHEET = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{}</sheetData></worksheet>'


def workbook(rows: list[list]) -> bytes:
    """A workbook of one sheet: text as inline strings, numbers plain, None as no cell."""

    def cell(value, ref: str) -> str:
        if value is None:
            return ""
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>' if isinstance(value, str) else f'<c r="{ref}"><v>{value}</v></c>'

    body = "".join(f'<row r="{i}">{"".join(cell(v, f"{chr(65 + j)}{i}") for j, v in enumerate(row))}</row>' for i, row in enumerate(rows, 1))
    out, office = io.BytesIO(), "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="{office}"><sheets><sheet name="May" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", SHEET.format(body))
    return out.getvalue()


def sales(customers: int, seed: int) -> list[list]:
    rng = random.Random(seed)
    return [[str(1000 * c + i), "85123A", rng.randint(1, 9), f"2023-{rng.randint(1, 12):02d}-05 10:00:00", 2.5, f"{c}.0"] for c in range(1, customers + 1) for i in range(rng.randint(1, 4))]


def as_csv(rows: list[list], header: str = HEADER) -> bytes:
    return "\r\n".join([header, *(",".join(map(str, row)) for row in rows)]).encode("ISO-8859-1")


def write(folder, name: str, content: bytes) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content)


def test_stores_are_scored_by_themselves(spark, tmp_path):
    write(tmp_path / "north" / "a", "1.csv", as_csv(sales(12, 1)))
    write(tmp_path / "north" / "a", "old.xlsx", b"not read beside CSV files")
    write(tmp_path / "north" / "a", "_part.csv", b"hidden")
    book = [["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"], ["7", "1", 2, 45000.5, 0.00001, "5"], ["8", "1", 4, 45001.5, 1.25, " 5"], ["C9", "1", 1, 45001.5, 3, "6"]]
    write(tmp_path / "south", "b.xlsx", workbook(book))
    first = sorted(map(tuple, stores.store_directory_report(spark, str(tmp_path)).collect()))
    south = [r for r in first if r[0] == "south"]
    assert [(r[2], str(r[3]), str(r[4]), str(r[5])) for r in south] == [(1, "100.00", "5.00", "100.00")]
    assert sum(r[2] for r in first if r[0] == "north/a") == 12
    write(tmp_path / "east", "c.csv", as_csv(sales(40, 2), HEADER.replace("CustomerID", "Client")))
    with pytest.raises(Exception, match="east/c.csv lacks customer_id"):
        stores.store_directory_report(spark, str(tmp_path)).collect()
    more = sorted(map(tuple, stores.store_directory_report(spark, str(tmp_path), spellings={"Client": "customer_id"}).collect()))
    assert [r for r in more if r[0] != "east"] == first and len(more) > len(first)


def test_unusable_files_and_folders_are_named(spark, tmp_path):
    write(tmp_path / "a", "1.csv", as_csv([["1", "x", "many", "2023-01-05 10:00:00", 1, 5]]))
    with pytest.raises(Exception, match="'many' in a/1.csv row 1"):
        stores.store_directory_report(spark, str(tmp_path)).collect()
    write(tmp_path / "only hidden", "_x.csv", b"")
    with pytest.raises(directory.ExportLoadError, match="only hidden"):
        stores.store_directory_report(spark, str(tmp_path))
    (tmp_path / "none").mkdir()
    with pytest.raises(directory.ExportLoadError, match="no files"):
        stores.store_directory_report(spark, str(tmp_path / "none"))


def test_tiles_within_groups_match_sql(spark):
    """One group holds most rows and has many ties; others have fewer rows than tiles."""
    rng = random.Random(3)
    rows = [("big" if i % 3 else f"small {i % 40}", str(i), rng.choice([None, 1, 2, 2, 2, rng.randint(0, 400)])) for i in range(3000)]
    table = spark.createDataFrame(rows, "grp string, customer_id string, value int")
    got = with_group_tiles(table, "grp", {"up": F.col("value"), "down": -F.col("value")})
    frame = table.toPandas()
    order = "NTILE(5) OVER (PARTITION BY grp ORDER BY {} NULLS LAST, customer_id)"
    want = duckdb.sql(f"SELECT grp, customer_id, value, {order.format('value')}, {order.format('-value')} FROM frame").fetchall()
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, ((g, c, None if v is None or v != v else int(v), u, d) for g, c, v, u, d in want)))
