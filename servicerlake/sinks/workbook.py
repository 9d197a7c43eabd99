"""Unstyled multi-sheet workbooks (Office Open XML), one per key.

The workbook bytes are produced on the executors, one pandas group per
(key, part).  A key's rows are split into parts of about ``max_rows`` by a
hash of the row, so a key that holds a third of all rows becomes several
workbooks instead of one unbounded task; no row is dropped.
"""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Sequence
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicerlake.functions.paths import file_stem
from servicerlake.shipping import ship_package

CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '{sheets}</Types>'
)
SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{n}.xml" '
              'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def column_letter(index: int) -> str:
    """0 -> 'A', 25 -> 'Z', 26 -> 'AA'."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, int | float):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    # Readers of XML turn a plain carriage return into a line feed.
    text = escape(str(value), {"\r": "&#13;"})
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _sheet_xml(columns: Sequence[str], rows: Sequence[Sequence]) -> str:
    out = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{MAIN_NS}"><sheetData>']
    for r, values in enumerate([list(columns), *rows], start=1):
        cells = "".join(_cell(f"{column_letter(c)}{r}", v) for c, v in enumerate(values))
        out.append(f'<row r="{r}">{cells}</row>')
    out.append("</sheetData></worksheet>")
    return "".join(out)


def sheet_titles(names: Sequence[str]) -> list[str]:
    """Sheet names of at most 31 characters, numbered where the cut makes two of them equal (ignoring case)."""
    titles: list[str] = []
    taken: set[str] = set()
    for name in names:
        title, n = name[:31], 1
        while title.lower() in taken:
            n += 1
            title = f"{name[:31 - len(str(n)) - 1]}~{n}"
        taken.add(title.lower())
        titles.append(title)
    return titles


def workbook_bytes(sheets: Sequence[tuple[str, pd.DataFrame]]) -> bytes:
    """A workbook with one sheet per ``(name, frame)``; the frame's columns are the header row."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml",
                   CONTENT_TYPES.format(sheets="".join(SHEET_TYPE.format(n=i + 1) for i in range(len(sheets)))))
        z.writestr("_rels/.rels", ROOT_RELS)
        entries = "".join(f'<sheet name="{escape(name, {'"': "&quot;"})}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, name in enumerate(sheet_titles([name for name, _ in sheets])))
        z.writestr("xl/workbook.xml", f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                                      f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{entries}</sheets>'
                                      f'</workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{SHEET_REL}" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   f'</Relationships>')
        for i, (_, frame) in enumerate(sheets):
            rows = [[None if (isinstance(v, float) and math.isnan(v)) else
                     (v.item() if hasattr(v, "item") else v) for v in rec]
                    for rec in frame.itertuples(index=False, name=None)]
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet_xml(list(frame.columns), rows))
    return buf.getvalue()


EXPORT_SCHEMA = "key string, part int, sheets int, rows long, content binary"


def workbooks_per_key(df: DataFrame, key: str, sheets: Callable[[pd.DataFrame], list[tuple[str, pd.DataFrame]]],
                      order_by: Sequence[str] = (), max_rows: int = 100_000) -> DataFrame:
    """``(key, part, sheets, rows, content)``: one workbook per key, or per part of a large key.

    ``sheets(frame)`` builds the sheets of one workbook from the rows of one
    (key, part) group.  Row counts per key come from a partial aggregate;
    the part of a row is a hash of the row modulo the key's part count.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    parts = counts.select(F.col(key).alias("_key"),
                          F.greatest(F.lit(1), F.ceil(F.col("_n") / max_rows)).cast("int").alias("_parts"))
    cols = [c for c in df.columns]
    tagged = df.join(parts, df[key].eqNullSafe(parts["_key"])).drop("_key").withColumn(
        "_part", F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in cols]), F.col("_parts")).cast("int"))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        k, p = pdf[key].iloc[0], int(pdf["_part"].iloc[0])
        body = pdf[cols]
        if order_by:
            body = body.sort_values(list(order_by), kind="stable")
        made = sheets(body.reset_index(drop=True))
        return pd.DataFrame({"key": [None if pd.isna(k) else str(k)], "part": [p], "sheets": [len(made)],
                             "rows": [len(body)], "content": [workbook_bytes(made)]})

    ship_package(df.sparkSession)
    return tagged.groupBy(key, "_part").applyInPandas(build, EXPORT_SCHEMA)


def write_workbooks(exports: DataFrame, root: str, prefix: str = "") -> DataFrame:
    """Write each workbook to ``root/<prefix><key>-<part>.xlsx`` from the executors; returns the paths."""
    import os

    def write(batches):
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root if "://" in root else os.path.abspath(root))
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            paths = []
            for k, p, content in zip(pdf["key"], pdf["part"], pdf["content"]):
                target = f"{base.rstrip('/')}/{prefix}{file_stem(k)}-{int(p):04d}.xlsx"
                with filesystem.open_output_stream(target) as out:
                    out.write(content)
                paths.append(target)
            yield pd.DataFrame({"key": pdf["key"], "part": pdf["part"], "path": paths})

    ship_package(exports.sparkSession)
    return exports.mapInPandas(write, "key string, part int, path string")
