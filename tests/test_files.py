"""Round trips: grid rows written out as CSV, ZIP and XLSX files decode back to the same rows."""

import csv
import io
import os
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from servicerlake.sinks.workbook import workbook_bytes
from servicerlake.sources import files
from servicerlake.sources.tables import read_table


def _norm(cells):
    cells = [None if c == "" else c for c in (cells or [])]
    while cells and cells[-1] is None:
        cells.pop()
    return tuple(cells)


def _write_csv(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        for cells in rows:
            w.writerow(["" if c is None else c for c in cells])


def test_csv_zip_xlsx_round_trip(spark, odd_dir, tmp_path):
    grid = read_table(spark, odd_dir, "sheet_rows")
    picks = {
        "csv": grid.where(F.col("object_name").startswith("svc-keystone/to-process/") & F.col("member").isNull()),
        "zip": grid.where(F.col("member").isNotNull()),
        "xlsx": grid.where(F.col("object_name").startswith("custody/")),
    }
    expected = {}
    for kind, df in picks.items():
        pdf = df.orderBy("object_name", "member", "sheet", "row_idx").toPandas()
        for (obj, member, sheet), g in pdf.groupby(["object_name", "member", "sheet"], dropna=False, sort=False):
            rows = [list(c) for c in g["cells"]]
            name = obj.replace("/", "_")
            if kind == "csv":
                _write_csv(str(tmp_path / "land" / name), rows)
                for i, c in enumerate(rows):
                    expected[(name, None, None, i)] = _norm(c)
            elif kind == "zip":
                zpath = tmp_path / "land" / name
                buf = io.StringIO()
                w = csv.writer(buf)
                for c in rows:
                    w.writerow(["" if x is None else x for x in c])
                mode = "a" if zpath.exists() else "w"
                with zipfile.ZipFile(zpath, mode) as z:
                    z.writestr(member, buf.getvalue())
                for i, c in enumerate(rows):
                    expected[(name, member, None, i)] = _norm(c)
            else:
                header, body = rows[0], rows[1:]
                frame = pd.DataFrame([[None if x is None else x for x in r] + [None] * (len(header) - len(r))
                                      for r in body], columns=range(len(header)))
                frame.columns = [h if h is not None else "" for h in header]
                with open(tmp_path / "land" / name, "wb") as fh:
                    fh.write(workbook_bytes([(sheet, frame)]))
                for i, c in enumerate(rows):
                    expected[(name, None, sheet, i)] = _norm(c)
    decoded = files.decode_landed(spark, str(tmp_path / "land"))
    assert files.decode_failures(decoded).count() == 0
    got = {(r["object_name"], r["member"], r["sheet"], r["row_idx"]): _norm(r["cells"])
           for r in files.grid_rows(decoded).collect()}
    assert got == expected


# A small workbook written by hand (not by the package's writer), with shared strings,
# a rich-text run, a date-formatted number, a boolean, a cached formula value and sparse cells.
HAND_WORKBOOK = {
    "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                           '<Default Extension="xml" ContentType="application/xml"/></Types>',
    "xl/workbook.xml": '<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                       'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                       '<sheets><sheet name="Loan Tape" sheetId="1" r:id="rId7"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<?xml version="1.0"?><Relationships '
                                  'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                  '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>',
    "xl/sharedStrings.xml": '<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                            '<si><t>Loan Number</t></si><si><r><t>Purchase </t></r><r><t>Date</t></r></si>'
                            '<si><t>0070000001</t></si></sst>',
    "xl/styles.xml": '<?xml version="1.0"?><styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                     '<numFmts count="1"><numFmt numFmtId="164" formatCode="mm/dd/yyyy"/></numFmts>'
                     '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
    "xl/worksheets/data.xml": '<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                              '<sheetData>'
                              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                              '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3" t="b"><v>1</v></c>'
                              '<c r="C3" s="1"><v>45292</v></c><c r="D3"><f>1+1</f><v>2</v></c></row>'
                              '</sheetData></worksheet>',
}


def test_hand_written_workbook(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "tape.xlsx", "w") as z:
        for name, text in HAND_WORKBOOK.items():
            z.writestr(name, text)
    # A deliberately corrupted workbook, made up for the test.
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip")
    decoded = files.decode_landed(spark, str(tmp_path))
    rows = sorted((r["row_idx"], list(r["cells"])) for r in files.grid_rows(decoded).collect())
    assert rows == [(0, ["Loan Number", None, "Purchase Date"]), (2, ["0070000001", "TRUE", "2024-01-01", "2"])]
    assert [r["object_name"] for r in files.decode_failures(decoded).collect()] == ["broken.xlsx"]


def test_manifest_lists_without_reading(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.csv").write_text("h1,h2\n1,2\n")
    (tmp_path / "y.csv").write_text("h\n")
    got = {os.path.basename(r["path"]): r["length"] for r in files.file_manifest(spark, str(tmp_path)).collect()}
    assert got == {"x.csv": 10, "y.csv": 2}
