"""Landed files to the cell grid ``(object_name, member, sheet, sheet_pos, row_idx, cells)``.

Spark reads every file of a landing folder with the ``binaryFile`` source;
each file is decoded on an executor (CSV, CSV members of ZIP archives, and
worksheets of XLSX workbooks) and emitted as grid rows in batches, so files
are decoded in parallel and memory per task is bounded by one file.  Spark's
own CSV reader is not used here because the grid must keep row order,
ragged rows and per-file headers, which a schema-on-read scan discards.
A file that cannot be decoded yields one row with its error instead of rows.

Workbooks are read following the Office Open XML layout: shared and inline
strings, sparse cells, cached formula values, booleans, and date-formatted
numbers (1900 and 1904 date systems) rendered as ISO dates.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
import zipfile
from collections import deque
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.shipping import ship_package

GRID_SCHEMA = "object_name string, member string, sheet string, sheet_pos int, row_idx long, cells array<string>, error string"
GRID_COLUMNS = ["object_name", "member", "sheet", "sheet_pos", "row_idx", "cells", "error"]
BATCH_ROWS = 10_000
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = frozenset(range(14, 23)) | frozenset(range(45, 48))
# Comments and notes can fill cells of any length.
csv.field_size_limit(sys.maxsize)


def file_manifest(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``(path, modification_time, length)`` of every file under ``root``; contents are not read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", F.col("modificationTime").alias("modification_time"), "length")


def read_typed_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True,
                   encoding: str = "UTF-8") -> DataFrame:
    """A typed CSV read for feeds whose layout is fixed: a declared schema, or inferred types.

    Quoted fields may span lines.  Files whose headers differ must go through
    the cell grid instead, because a multi-file CSV read maps columns by
    position.
    """
    reader = spark.read.option("header", header).option("multiLine", True).option("escape", '"') \
        .option("encoding", encoding)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def _text(data: bytes, encodings=("utf-8-sig", "latin-1")) -> str:
    for enc in encodings:
        try:
            return data.decode(enc)
        except UnicodeDecodeError:
            continue
    return data.decode(encodings[-1], errors="replace")


def csv_rows(data: bytes):
    """Rows of a CSV file as lists of cells; an empty field is null."""
    for row in csv.reader(io.StringIO(_text(data), newline="")):
        yield [c if c != "" else None for c in row]


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _serial_to_text(value: float, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    if not date1904 and value < 60:
        base = dt.datetime(1899, 12, 31)
    moment = base + dt.timedelta(days=value)
    if abs(value - round(value)) < 1e-9:
        return moment.date().isoformat()
    return moment.replace(microsecond=0).isoformat(sep=" ")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indices of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dy]|mm?m", code))
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or custom.get(fid, False):
            out.add(i)
    return out


def xlsx_rows(data: bytes):
    """``(sheet, sheet_pos, row_idx, cells)`` for every row present in every worksheet; positions count from 1."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        pr = book.find("m:workbookPr", NS)
        date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("pr:Relationship", NS)}
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        dates = _date_styles(z)
        for sheet_pos, sheet in enumerate(book.iterfind("m:sheets/m:sheet", NS), start=1):
            target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            with z.open(part) as fh:
                for _, row in ET.iterparse(fh):
                    if row.tag != f"{{{NS['m']}}}row":
                        continue
                    cells: dict[int, str | None] = {}
                    for pos, c in enumerate(row.iterfind("m:c", NS)):
                        idx = _col_index(c.get("r")) if c.get("r") else pos
                        t, v = c.get("t"), c.find("m:v", NS)
                        if t == "inlineStr":
                            value = "".join(x.text or "" for x in c.iter(f"{{{NS['m']}}}t"))
                        elif v is None or v.text is None:
                            value = None
                        elif t == "s":
                            value = shared[int(v.text)]
                        elif t == "b":
                            value = "TRUE" if v.text == "1" else "FALSE"
                        elif t in ("str", "e"):
                            value = v.text
                        elif int(c.get("s", "0")) in dates:
                            value = _serial_to_text(float(v.text), date1904)
                        else:
                            value = v.text
                        cells[idx] = value if value != "" else None
                    width = max(cells) + 1 if cells else 0
                    yield sheet.get("name"), sheet_pos, int(row.get("r")) - 1, [cells.get(i) for i in range(width)]
                    row.clear()


def decode_file(name: str, data: bytes):
    """``(member, sheet, sheet_pos, row_idx, cells)`` of one landed file, by its extension."""
    lower = name.lower()
    if lower.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                if info.filename.lower().endswith(".csv") and not info.is_dir():
                    for i, cells in enumerate(csv_rows(z.read(info))):
                        yield info.filename, None, None, i, cells
    elif lower.endswith(".xlsx"):
        for sheet, sheet_pos, i, cells in xlsx_rows(data):
            yield None, sheet, sheet_pos, i, cells
    else:
        for i, cells in enumerate(csv_rows(data)):
            yield None, None, None, i, cells


def _decode_batches(batches):
    for pdf in batches:
        for name, data in zip(pdf["object_name"], pdf["content"]):
            out = []
            # A first pass finds out whether the whole file can be read, so a damaged one leaves no rows.
            try:
                deque(decode_file(name, bytes(data)), maxlen=0)
            except Exception as exc:
                yield pd.DataFrame([(name, None, None, None, None, None, f"{type(exc).__name__}: {exc}")], columns=GRID_COLUMNS)
                continue
            for row in decode_file(name, bytes(data)):
                out.append((name, *row, None))
                if len(out) >= BATCH_ROWS:
                    yield pd.DataFrame(out, columns=GRID_COLUMNS)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=GRID_COLUMNS)


def name_below(root: str, path: Column) -> Column:
    """The path of a file relative to ``root``, from the encoded path that Spark gives it."""
    base = root.rstrip("/") + "/"
    # A plus sign stands for itself in paths.
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, "^(file:(//)?)?" + re.escape(base), "")


def decode_landed(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Decode every file under ``root``; ``object_name`` is the path relative to ``root``.

    The result holds grid rows (``error`` null) and one row per undecodable
    file (``error`` set); ``grid_rows`` and ``decode_failures`` split them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        files = files.option("pathGlobFilter", glob)
    files = files.load(root)
    ship_package(spark)
    return files.select(name_below(root, F.col("path")).alias("object_name"), "content").mapInPandas(_decode_batches, GRID_SCHEMA)


def grid_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).drop("error")


def decode_failures(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNotNull()).select("object_name", "error")
