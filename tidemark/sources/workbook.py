"""Spreadsheet workbook source: the first sheet of every .xlsx file in a folder.

Spark has no Excel reader, so the folder is read with the ``binaryFile``
source (one row per file) and each task parses its workbooks with the
standard library: a workbook is a zip of XML parts, and only the workbook
index, its relationships, the shared strings and the first sheet are read.
Cells are matched to the header row by column letter; an empty or missing
cell is null. Rows come out typed by the declared schema.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import ship_package

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL = re.compile(r"([A-Z]+)(\d+)")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", NS)
    rid = first.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find("m:is", NS)
        return None if node is None else "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def first_sheet_rows(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header names and data rows (as text) of a workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: dict[int, dict[str, str | None]] = {}
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        for c in row.findall("m:c", NS):
            col, num = _CELL.match(c.get("r")).groups()
            rows.setdefault(int(num), {})[col] = _cell_text(c, shared)
    if not rows:
        return [], []
    order = sorted(rows)
    header_cells = rows[order[0]]
    cols = sorted(header_cells, key=lambda s: (len(s), s))
    header = [header_cells[c] for c in cols]
    data = [[rows[n].get(c) for c in cols] for n in order[1:]]
    return header, data


def _converter(dtype: T.DataType):
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return lambda s: None if s is None or s == "" else int(float(s))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return lambda s: None if s is None or s == "" else float(s)
    return lambda s: None if s is None else s


def _pandas_dtype(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "Int32"
    if isinstance(dtype, T.LongType):
        return "Int64"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "Float64"
    return "string"


def _parse(schema: T.StructType):
    names = schema.fieldNames()
    convert = {f.name: _converter(f.dataType) for f in schema.fields}
    dtypes = {f.name: _pandas_dtype(f.dataType) for f in schema.fields}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                header, data = first_sheet_rows(bytes(content))
                pos = {h: i for i, h in enumerate(header)}
                missing = [n for n in names if n not in pos]
                if missing:
                    raise ValueError(f"workbook lacks columns {missing}")
                cols = {n: pd.array([convert[n](r[pos[n]]) for r in data], dtype=dtypes[n]) for n in names}
                yield pd.DataFrame(cols, columns=names)

    return run


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder``, with a declared schema."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("content")
    return files.mapInPandas(_parse(schema), schema)
