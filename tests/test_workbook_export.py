import io
import re
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from servicerlake.plans import pipeline
from servicerlake.sinks.workbook import column_letter, sheet_titles, workbook_bytes, workbooks_per_key, write_workbooks


def _read_sheet(content: bytes, n: int) -> list[list[str]]:
    """Tiny reader for the test: the text of each row's cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        xml = z.read(f"xl/worksheets/sheet{n}.xml").decode("utf-8")
    rows = re.findall(r"<row [^>]*>(.*?)</row>", xml)
    return [re.findall(r"<(?:t|v)[^>]*>(.*?)</(?:t|v)>", r) for r in rows]


def test_column_letters():
    assert [column_letter(i) for i in (0, 25, 26, 701, 702)] == ["A", "Z", "AA", "ZZ", "AAA"]


def test_workbook_round_trip():
    frame = pd.DataFrame({"name": ["a & b", None, "c"], "n": [1, 2, 3]})
    content = workbook_bytes([("First", frame), ("Second", frame.head(1))])
    assert _read_sheet(content, 1) == [["name", "n"], ["a &amp; b", "1"], ["2"], ["c", "3"]]
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        assert "xl/worksheets/sheet2.xml" in z.namelist()


def test_cut_sheet_names_stay_unique():
    names = ["x" * 40, "X" * 35, "short", "short"]
    titles = sheet_titles(names)
    assert len({t.lower() for t in titles}) == 4 and max(map(len, titles)) == 31 and titles[2] == "short"


def test_similar_keys_get_workbooks_of_their_own(spark, tmp_path):
    df = spark.createDataFrame([("A B", 1), ("A_B", 2), ("A&B", 3)], "k string, v int")
    books = workbooks_per_key(df, "k", lambda f: [("Rows", f)])
    assert len({r["path"] for r in write_workbooks(books, str(tmp_path)).collect()}) == 3
    assert len(list(tmp_path.glob("*.xlsx"))) == 3


def test_hot_key_is_split_into_parts_without_losing_rows(spark):
    rows = [("hot", i) for i in range(2500)] + [("cold", i) for i in range(7)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = workbooks_per_key(df, "k", lambda f: [("Rows", f)], ["v"], max_rows=1000).collect()
    per_key = {}
    for r in out:
        per_key.setdefault(r["key"], []).append(r["rows"])
    assert sum(per_key["hot"]) == 2500 and len(per_key["hot"]) == 3
    assert per_key["cold"] == [7] and per_key[None] == [1]


def test_per_key_export_covers_every_loan(spark, tables_dir):
    out = pipeline.per_key_workbook_export(spark, tables_dir)
    loans = pipeline.formatted_loan_tape(spark, tables_dir).count()
    got = out.where(F.col("key_kind") == "originator").agg(F.sum("rows")).first()[0]
    assert got == loans
    keys = [r[0] for r in out.where(F.col("key_kind") == "originator").select("key").collect()]
    assert len(keys) == len({k.strip().upper() for k in keys})
    sample = out.where(F.col("key_kind") == "originator").first()
    assert _read_sheet(sample["content"], 1)[0][0] == "loan_number"
