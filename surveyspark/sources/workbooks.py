"""Spreadsheet workbooks (.xlsx): the first sheet of each file, first row as header.

Spark has no Excel source, so the files are read as binary rows and each
executor parses its workbooks with ``zipfile`` and ``xml.etree`` inside
``mapInPandas``: one workbook is one unit of parallel work.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

#: Rows of a workbook that a task holds at once.
ROWS_AT_ONCE = 10_000


class WorkbookError(ValueError):
    """A workbook cannot be read or lacks a declared column."""


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise WorkbookError("workbook has no first sheet")


def parse_workbook(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as text cells (None for an empty cell), read one at a time."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    rows = None  # the element that gathers the rows; emptied after each one
    with zf.open(_first_sheet_path(zf)) as sheet:
        for event, el in ET.iterparse(sheet, ("start", "end")):
            if event == "start":
                rows = el if el.tag == f"{{{_NS['m']}}}sheetData" else rows
            elif el.tag == f"{{{_NS['m']}}}row":
                yield _cells(el, shared)
                rows.clear()


def _cells(row, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for pos, c in enumerate(row.findall("m:c", _NS)):
        ref = c.get("r")
        idx = _col_index(ref) if ref else pos
        kind = c.get("t")
        if kind == "inlineStr":
            value = _text(c.find("m:is", _NS)) if c.find("m:is", _NS) is not None else None
        else:
            v = c.find("m:v", _NS)
            value = None if v is None else v.text
            if kind == "s" and value is not None:
                value = shared[int(value)]
            elif kind == "b" and value is not None:
                value = "TRUE" if value == "1" else "FALSE"
        cells[idx] = value
    return [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def read_workbooks(spark: SparkSession, path_glob: str, schema: StructType) -> DataFrame:
    """Ingest many workbooks into one typed table, columns by header name.

    Cells are read as text and cast by name to the declared types; a whole
    number may be written with a zero fraction.  A
    workbook whose header lacks a declared column fails the job with the
    column's name and the file.
    """
    names = [f.name for f in schema.fields]
    text_schema = StructType([StructField("__path", StringType()),
                              *[StructField(n, StringType()) for n in names]])

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = parse_workbook(content)
                header = next(rows, None)
                if header is None:
                    continue
                missing = [n for n in names if n not in header]
                if missing:
                    raise WorkbookError(f"workbook {path} lacks declared columns {missing}")
                pos = [header.index(n) for n in names]
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame([[path] + [r[i] if i < len(r) else None for i in pos] for r in part],
                                       columns=["__path", *names])

    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    raw = files.mapInPandas(parse, text_schema)
    return raw.select(*[_typed(f).alias(f.name) for f in schema.fields])


def _typed(field: StructField) -> Column:
    """A text cell in its declared type; ``1.0`` is a whole number, and a real fraction in a whole column fails."""
    text = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, IntegralType):
        return text.cast(field.dataType)
    number = text.cast("decimal(38,10)")
    fraction = F.raise_error(F.concat(F.lit(f"column {field.name} holds a fraction: "), text))
    return F.when(number.isNull() | (number == F.floor(number)), number.cast(field.dataType)).otherwise(fraction)
