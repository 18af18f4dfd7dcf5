"""Workbook parsing on a workbook built by the test, and the pushed window predicate."""

import datetime as dt
import os
import tempfile
import zipfile

from shotline.sources import tables, workbooks

# A minimal workbook made up for the test: one sheet with a Korean header row.
_WORKBOOK = {
    "[Content_Types].xml": "<Types xmlns='http://schemas.openxmlformats.org/package/2006/content-types'/>",
    "xl/workbook.xml": (
        "<workbook xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main' "
        "xmlns:r='http://schemas.openxmlformats.org/officeDocument/2006/relationships'>"
        "<sheets><sheet name='10호기' sheetId='1' r:id='rId1'/></sheets></workbook>"
    ),
    "xl/_rels/workbook.xml.rels": (
        "<Relationships xmlns='http://schemas.openxmlformats.org/package/2006/relationships'>"
        "<Relationship Id='rId1' Target='worksheets/sheet1.xml' Type='worksheet'/></Relationships>"
    ),
    "xl/sharedStrings.xml": (
        "<sst xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'>"
        "<si><t>생산일자</t></si><si><t>생산수량</t></si><si><t>2026-03-29</t></si></sst>"
    ),
    "xl/worksheets/sheet1.xml": (
        "<worksheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'><sheetData>"
        "<row r='1'><c r='A1' t='s'><v>0</v></c><c r='B1' t='s'><v>1</v></c></row>"
        "<row r='2'><c r='A2' t='s'><v>2</v></c><c r='B2'><v>11549</v></c></row>"
        "<row r='3'><c r='B3' t='inlineStr'><is><t>-</t></is></c></row>"
        "</sheetData></worksheet>"
    ),
}


def test_read_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    with zipfile.ZipFile(os.path.join(folder, "ledger.xlsx"), "w") as zf:
        for name, body in _WORKBOOK.items():
            zf.writestr(name, body)
    df = workbooks.read_workbooks(spark, folder, ["production_date", "produced"], header_names={"생산일자": "production_date", "생산수량": "produced"})
    rows = [tuple(r) for r in df.orderBy("row_no").collect()]
    assert rows == [("ledger.xlsx", "10호기", 1, "2026-03-29", "11549"), ("ledger.xlsx", "10호기", 2, None, "-")]


def test_window_predicate():
    p = tables.window_predicate("TimeStamp", dt.datetime(2026, 3, 1, 12, 0, 0), "'1440' MINUTE")
    assert p == "TimeStamp > TIMESTAMP '2026-03-01 12:00:00' - INTERVAL '1440' MINUTE AND TimeStamp <= TIMESTAMP '2026-03-01 12:00:00'"
