"""Read spreadsheet workbooks (.xlsx) from a folder as string tables.

Spark has no Excel reader.  Each workbook file is decoded on an executor (a
workbook is a zip of XML parts: the sheet list, shared strings and one part
per sheet), so files are read in parallel and nothing passes through the
driver.  Cells come out as text exactly as stored; empty cells are null.
Rows carry their 0-based position among a sheet's data rows (the first row
is the header), and a global ordinal over all files, by file name then sheet
order, is built from per-file row counts.
"""

from __future__ import annotations

import io
import itertools
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

ROWS_AT_ONCE = 10_000
CELLS_SCHEMA = "path string, sheet string, local_row long, values array<string>, n_cols int"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(_MAIN + "t"))


def _elements(part: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """The elements of one kind in an XML part, each dropped before the next is read."""
    open_elements = []
    for event, element in ET.iterparse(part, ("start", "end")):
        if event == "start":
            open_elements.append(element)
            continue
        open_elements.pop()
        if element.tag == tag:
            yield element
            open_elements[-1].clear()


def sheet_rows(data: bytes, sheet: str | None):
    """Yield (sheet name, 0-based data row, list of values, header width) for one workbook.

    ``sheet`` None takes the first sheet; a missing named sheet raises.  Rows are read one by one,
    so a large sheet is never held as a tree.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        sheets = [(s.get("name"), s.get(_REL + "id")) for s in book.iter(_MAIN + "sheet")]
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL + "Relationship")}
        if sheet is None:
            name, rid = sheets[0]
        else:
            found = [s for s in sheets if s[0] == sheet]
            if not found:
                raise ValueError(f"workbook has no sheet named {sheet!r}")
            name, rid = found[0]
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, _MAIN + "si")]
        target = targets[rid].lstrip("/")
        with zf.open(target if target.startswith("xl/") else "xl/" + target) as part:
            for local, values, width in _data_rows(part, shared):
                yield name, local, values, width


def _data_rows(part: IO[bytes], shared: list[str]) -> Iterator[tuple[int, list, int]]:
    """(0-based data row, list of values, header width) of a sheet's rows after the header."""
    width = None
    for row in _elements(part, _MAIN + "row"):
        cells = {}
        for c in row.iter(_MAIN + "c"):
            col, _ = _CELL_REF.match(c.get("r")).groups()
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c)
            else:
                v = c.find(_MAIN + "v")
                if v is None or v.text is None:
                    continue
                value = shared[int(v.text)] if kind == "s" else v.text
            if value != "":
                cells[_column_index(col)] = value
        r = int(row.get("r")) - 1
        n = max(cells) + 1 if cells else 0
        if r == 0:
            width = n
            continue
        yield r - 1, [cells.get(i) for i in range(max(n, width or 0))], width or 0


def _decoder(sheet: str | None):
    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = ((path, *row) for row in sheet_rows(bytes(content), sheet))
                while part := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame(part, columns=["path", "sheet", "local_row", "values", "n_cols"])
    return decode


def read_cells(spark: SparkSession, folder: str, sheet: str | None = None,
               pattern: str = "*.xlsx") -> DataFrame:
    """(path, sheet, local_row, values, n_cols) for every data row of every workbook."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    return files.repartition(F.col("path")).mapInPandas(_decoder(sheet), CELLS_SCHEMA)


def with_global_ordinal(cells: DataFrame) -> DataFrame:
    """Add ``row_ord``: position over all files by file name, then row."""
    per_file = cells.groupBy("path").agg((F.max("local_row") + 1).alias("n"))
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return cells.join(offsets, "path").withColumn("row_ord", F.col("offset") + F.col("local_row")).drop("offset")


def named_columns(cells: DataFrame, names: list[str], extra: int = 0) -> DataFrame:
    """Name values by position; ``extra`` further columns are kept as ``col_9``, ``col_10``...

    A row that is not as wide has nulls there.
    """
    cols = [F.get("values", F.lit(i)).alias(n) for i, n in enumerate(names)]
    cols += [F.get("values", F.lit(len(names) + i)).alias(f"col_{len(names) + i + 1}") for i in range(extra)]
    return cells.select("row_ord", *cols)


def widest_row(cells: DataFrame) -> int:
    """Number of columns of the widest row (one number computed by the cluster)."""
    row = cells.agg(F.max(F.size("values")).alias("w")).first()
    return int(row["w"] or 0)
