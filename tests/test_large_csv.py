"""CSV files that several tasks decode, against a plain reader."""

import csv
import io
import random

import pytest

from servicerlake.sources import large_csv
from servicerlake.sources.files import name_below


@pytest.fixture
def small_blocks(spark):
    """Blocks of 2,000 bytes, so that small files are split many times."""
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def made_up_table(seed: int, rows: int) -> list[list[str]]:
    """Made-up cells with the characters that matter to CSV; some are longer than a block."""
    rng = random.Random(seed)
    pieces = ["a", "é", '"', ",", "\n", "\r\n", "\r", " ", "007", "NA", "\t", ""]
    cell = lambda: "".join(rng.choice(pieces) for _ in range(rng.choice([0, 1, 3, 8]))) * rng.choice([1] * 60 + [900])
    return [[cell() for _ in range(rng.randint(0, 4))] for _ in range(rows)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_line_breaks_across_blocks(spark, small_blocks, tmp_path, ending):
    want = {}
    for seed in range(4):
        text = io.StringIO(newline="")
        csv.writer(text, lineterminator=ending, quoting=csv.QUOTE_ALL if seed % 2 else csv.QUOTE_MINIMAL).writerows(made_up_table(seed, 300))
        name = f"in+1 (%20)/file {seed}.csv"
        (tmp_path / name).parent.mkdir(exist_ok=True)
        # The last record of some files has no line break.
        (tmp_path / name).write_bytes(text.getvalue().encode() + (b"last,one" if seed > 1 else b""))
        plain = csv.reader(io.StringIO((tmp_path / name).read_bytes().decode(), newline=""))
        want |= {(name, i): [c or None for c in row] for i, row in enumerate(plain)}
    decoded = large_csv.decode_csv_files(spark, str(tmp_path))
    found = decoded.collect()
    assert len(found) == len(want)
    assert {(r.object_name, r.row_pos): r.cells for r in found} == want
    blocks = spark.read.text(str(tmp_path), lineSep="\n", recursiveFileLookup=True).rdd.getNumPartitions()
    assert blocks > 20


def test_other_encodings_marks_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'\xef\xbb\xbf"x, y",1\r\n\r\ncaf\xe9,\r\n')
    (tmp_path / "empty.csv").write_bytes(b"")
    found = large_csv.decode_csv_files(spark, str(tmp_path)).orderBy("row_pos").collect()
    assert [(r.object_name, r.row_pos, r.cells) for r in found] == [("a.csv", 0, ["x, y", "1"]), ("a.csv", 1, []), ("a.csv", 2, ["café", None])]


def test_folder_keeps_filled_rows_and_their_places(spark, tmp_path):
    (tmp_path / "a.csv").write_text("h,\n,\n\nx,,y,,\n")
    found = large_csv.decode_folder(spark, str(tmp_path)).orderBy("row_pos").collect()
    assert [(r.row_pos, r.cells) for r in found] == [(0, ["h"]), (3, ["x", None, "y"])]


def test_names_are_relative_and_decoded(spark):
    paths = spark.createDataFrame([("file:///land/a%20b/c+d%25.csv",), ("file:/land/e.csv",)], "path string")
    assert [r[0] for r in paths.select(name_below("/land/", paths["path"])).collect()] == ["a b/c+d%.csv", "e.csv"]
