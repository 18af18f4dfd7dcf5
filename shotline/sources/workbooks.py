"""Workbook (.xlsx) sheets read in parallel, one file per task.

An ``.xlsx`` file is a zip of XML parts. Files are listed with Spark's
``binaryFile`` source and parsed inside ``mapInPandas`` with ``zipfile`` and
``xml.etree``: shared strings, the sheet names of the workbook and the cells
of each requested sheet. Every row comes out as text with its file name,
sheet name and data row number (from 1, after the header row).
"""

from __future__ import annotations

import io
import re
import zipfile
from typing import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def parse_workbook(content: bytes, sheets: list[str] | None = None) -> dict[str, list[list[str | None]]]:
    """Rows of text for each sheet (all sheets when ``sheets`` is None)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter("{%s}t" % _NS["m"])))
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = {}
    for sh in book.findall("m:sheets/m:sheet", _NS):
        name = sh.get("name")
        if sheets is not None and name not in sheets:
            continue
        target = targets[sh.get(_REL)].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        root = ET.fromstring(zf.read(path))
        rows = []
        for row in root.findall("m:sheetData/m:row", _NS):
            cells: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                kind, v = c.get("t"), c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    val = shared[int(v.text)]
                elif kind == "inlineStr":
                    val = "".join(t.text or "" for t in c.iter("{%s}t" % _NS["m"]))
                else:
                    val = v.text if v is not None else None
                cells[_column_index(c.get("r"))] = val
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
        out[name] = rows
    return out


def read_workbooks(spark: SparkSession, path: str, columns: list[str], sheets: list[str] | None = None, header_names: dict | None = None) -> DataFrame:
    """Sheets of every workbook under ``path`` as text rows ``(source, sheet, row_no, columns...)``.

    ``header_names`` maps header texts to output column names (e.g. Korean
    headers to snake case); header cells without a mapping are dropped.
    """
    schema = T.StructType(
        [T.StructField("source", T.StringType()), T.StructField("sheet", T.StringType()), T.StructField("row_no", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    mapping = header_names or {c: c for c in columns}
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            recs = []
            for p, content in zip(b["path"], b["content"]):
                source = p.rsplit("/", 1)[-1]
                for sheet, rows in parse_workbook(bytes(content), sheets).items():
                    if not rows:
                        continue
                    head = [mapping.get(h) if h is not None else None for h in rows[0]]
                    for n, row in enumerate(rows[1:], start=1):
                        rec = {"source": source, "sheet": sheet, "row_no": n}
                        for i, name in enumerate(head):
                            if name in columns:
                                rec[name] = row[i] if i < len(row) else None
                        recs.append(rec)
            yield pd.DataFrame(recs, columns=schema.fieldNames())

    return files.mapInPandas(parse, schema)
