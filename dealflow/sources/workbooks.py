"""Uploaded ``.xlsx`` workbooks -> rows of cells, the shape of ``company_sheet_rows``.

An ``.xlsx`` file is a zip of XML parts.  Each file is decoded where its row
lies, inside ``mapInArrow``: sheet names from the workbook part, shared and
inline strings, and cells placed by their column letters (omitted cells are
null, trailing ones dropped).  Numbers stay text, so date serials such as
``41275`` reach the company loader unchanged.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.keys import dense_index
from dealflow.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_OFFICE = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_REF = re.compile(r"[A-Z]+")
_DATE_COLUMN = 3

#: What a broken upload raises: no zip, cut or damaged parts, missing parts, bad XML or bad references.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, LookupError, ValueError, ArithmeticError, ET.ParseError,
              NotImplementedError, RuntimeError)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el: ET.Element) -> str:
    """The text of a string item: its own or that of its formatted pieces, without reading aids."""
    return "".join(t.text or "" for path in (f"{_MAIN}t", f"{_MAIN}r/{_MAIN}t") for t in el.findall(path))


def _cell(c: ET.Element, column: int, shared: list[str]) -> str | None:
    kind, v = c.get("t", "n"), c.find(f"{_MAIN}v")
    if kind == "inlineStr":
        found = c.find(f"{_MAIN}is")
        return _text(found) or None if found is not None else None
    if v is None or not v.text:
        return None
    if kind == "s":
        return shared[int(v.text)] or None
    # A date is a number of days; its fraction is the time of day.
    return str(int(float(v.text) // 1)) if kind == "n" and column == _DATE_COLUMN else v.text


def _elements(zf: zipfile.ZipFile, part: str, parent: str, tag: str) -> Iterator[ET.Element]:
    """Each ``tag`` directly below ``parent`` in an XML part, read one after the other and then let go."""
    with zf.open(part) as stream:
        path = []
        for event, el in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                path.append(el)
                continue
            path.pop()
            if el.tag == _MAIN + tag and path and path[-1].tag == _MAIN + parent:
                yield el
                path[-1].clear()


def workbook_rows(data: bytes, sheet: str | None = None) -> Iterator[tuple[str, int, list]]:
    """``(sheet, row_no, cells)`` for every non-empty row of every sheet, or of the one named ``sheet``.

    Rows are read one by one; only the table of distinct strings is held.  A
    broken file, or one without that sheet, raises one of :data:`UNREADABLE`,
    maybe after some rows.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in _elements(zf, "xl/sharedStrings.xml", "sst", "si")]
        target = {r.get("Id"): r.get("Target") for r in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))}
        sheets = {s.get("name"): target[s.get(f"{_OFFICE}id")].lstrip("/")
                  for s in ET.fromstring(zf.read("xl/workbook.xml")).findall(f"{_MAIN}sheets/{_MAIN}sheet")}
        for name, part in {sheet: sheets[sheet]}.items() if sheet else sheets.items():
            row_no = 0
            for row in _elements(zf, part if part.startswith("xl/") else f"xl/{part}", "sheetData", "row"):
                row_no, column, cells = int(row.get("r", row_no + 1)), -1, {}
                for c in row.findall(f"{_MAIN}c"):
                    ref = _REF.match(c.get("r", ""))
                    column = _column_index(ref[0]) if ref else column + 1
                    if (value := _cell(c, column, shared)) is not None:
                        cells[column] = value
                if cells:
                    yield name, row_no, [cells.get(i) for i in range(max(cells) + 1)]


def whole_workbook(data: bytes, sheet: str | None, portion: int = 4096) -> Iterator[list[tuple]]:
    """The rows of a file, and the problem None, in portions; of an unreadable file only its problem.

    A file of more than one portion is read to its end before any row is given.
    """
    try:
        rows = workbook_rows(data, sheet)
        first = list(islice(rows, portion))
        if len(first) == portion:
            for _ in rows:
                pass
    except UNREADABLE as problem:
        yield [(None, None, None, f"{type(problem).__name__}: {problem}")]
        return
    rows = workbook_rows(data, sheet) if len(first) == portion else iter(first)
    while part := list(islice(rows, portion)):
        yield [(*r, None) for r in part]


def decode_workbooks(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """``(workbook_id, workbook, content)`` -> ``(workbook_id, workbook, sheet, row_no, cells, problem)``.

    An unreadable file gives one row that only tells its ``problem``.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, name, content in zip(*(batch.column(c) for c in ("workbook_id", "workbook", "content"))):
                for rows in whole_workbook(content.as_py() or b"", sheet):
                    yield pa.RecordBatch.from_pylist(
                        [{"workbook_id": key.as_py(), "workbook": name.as_py(),
                          **dict(zip(("sheet", "row_no", "cells", "problem"), r))} for r in rows], schema)

    schema = pa.schema([("workbook_id", pa.int64()), ("workbook", pa.string()), ("sheet", pa.string()),
                        ("row_no", pa.int32()), ("cells", pa.list_(pa.string())), ("problem", pa.string())])
    ship_package(files.sparkSession)
    return files.select("workbook_id", "workbook", "content").mapInArrow(
        decode, "workbook_id long, workbook string, sheet string, row_no int, cells array<string>, problem string")


def read_company_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """A folder of ``.xlsx`` uploads -> ``(row_id, workbook, sheet, row_no, cells)``; unreadable files give no rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    rows = decode_workbooks(files.select(F.lit(0).cast("long").alias("workbook_id"), F.col("path").alias("workbook"),
                                         "content")).where("problem IS NULL")
    return dense_index(rows, ["workbook", "sheet", "row_no"], "row_id").select(
        "row_id", "workbook", "sheet", "row_no", "cells")
