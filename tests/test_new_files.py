"""Later runs and late files: nothing that was stored is lost, and nothing is stored twice.

All file names and cells are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from servicerlake.functions.money import parse_money, parse_percent
from servicerlake.plans import controls, ingest
from servicerlake.sources import files
from servicerlake.streaming import ingest as arrival
from servicerlake.streaming.common import run_until_idle

GRID = "object_name string, member string, sheet string, row_idx long, cells array<string>"
FOLDER = "svc-keystone/to-process/"


def grid(spark, *names):
    rows = []
    for name in names:
        rows += [(FOLDER + name, None, None, 0, ["Loan Number", "Balance", "State", "Note"]),
                 (FOLDER + name, None, None, 1, ["0000000001", "5", "TX", name])]
    return spark.createDataFrame(rows, GRID)


def stored_files(spark, path):
    return sorted(r[0].removeprefix(FOLDER) for r in spark.read.parquet(path).select("object_name").distinct().collect())


def test_two_runs_of_one_date_keep_both_files_and_rejects(spark, tmp_path):
    first, second = ("20240105_LoanMaster.csv", "20240231_LoanMaster.csv"), ("20240105_LoanMaster (2).csv", "20240232_LoanMaster.csv")
    for run in (first, second, first, second):
        ingest.write_servicer_tables(grid(spark, *run), str(tmp_path))
    assert stored_files(spark, str(tmp_path / "tables")) == sorted((first[0], second[0]))
    assert stored_files(spark, str(tmp_path / "rejects")) == sorted((first[1], second[1]))
    rows = ingest.servicer_csv_ingest_frame(grid(spark, first[0], second[0])).count()
    assert spark.read.parquet(str(tmp_path / "tables")).count() == rows


def test_a_repeated_batch_replaces_what_it_wrote(spark, tmp_path):
    for _ in range(2):
        ingest.write_servicer_tables(grid(spark, "20240105_LoanMaster.csv"), str(tmp_path), batch="monday")
    assert spark.read.parquet(str(tmp_path / "tables")).count() == \
        ingest.servicer_csv_ingest_frame(grid(spark, "20240105_LoanMaster.csv")).count()


def test_events_and_rows_meet_in_either_order(spark, tmp_path):
    first, second, third, bare = (f"2024010{n}_LoanMaster.csv" for n in (5, 6, 7, 8))
    events, rows, out = tmp_path / "events", tmp_path / "rows", str(tmp_path / "out")
    put = lambda df, path: df.coalesce(1).write.mode("append").parquet(str(path))
    announce = lambda *names: put(spark.createDataFrame([(FOLDER + n, "OBJECT_FINALIZE") for n in names], "object_name string, event_type string"), events)

    def run():
        run_until_idle(arrival.start_ingest_stream(spark, str(events), str(rows), out, str(tmp_path / "checkpoint")))
        return sorted(r.object_name.removeprefix(FOLDER) for r in arrival.ingested(spark, out).where("column_pos = 1").collect())

    announce(first, second)
    put(grid(spark, first, third), rows)
    assert run() == [first]
    # Rows land after their event, without another event.
    put(grid(spark, second), rows)
    assert run() == [first, second]
    # The event comes after the rows; an earlier file is announced again, and one has a header only.
    announce(third, first, bare)
    put(grid(spark, bare).where("row_idx = 0"), rows)
    assert run() == [first, second, third]
    assert [(r.object_name.removeprefix(FOLDER), r.reject_reason) for r in arrival.rejected(spark, out).collect()] == [(bare, "no_data_rows")]
    put(grid(spark, bare).where("row_idx > 0"), rows)
    assert run() == [first, second, third, bare]
    assert arrival.rejected(spark, out).count() == 0
    assert arrival.ingested(spark, out).count() == ingest.servicer_csv_ingest_frame(grid(spark, first, second, third, bare)).count()


def test_only_plain_numbers_are_numbers(spark):
    texts = ["nan", "Infinity", "5d", "1e2", "-3.5", "+.5", "", None, "7."]
    row = lambda f: [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(f(F.col("t"))).collect()]
    assert row(parse_percent) == [None, None, None, 100.0, -3.5, 0.5, None, None, 7.0]
    assert row(parse_money)[:2] == [None, None]


def test_the_written_marker_closes_the_gate(spark, tmp_path):
    day = dt.date(2024, 3, 5)
    stale = spark.createDataFrame([("feed", 7, "a.csv", "2024-02-01")],
                                  "servicers string, buffer_days int, latest_file string, last_modified_time string")
    assert controls.write_stale_marker(stale, str(tmp_path), "daily_core", day, push_log=False)
    assert not list(tmp_path.iterdir())
    assert controls.write_stale_marker(stale, str(tmp_path), "daily_core", day)
    names = [str(p.relative_to(tmp_path)) for p in tmp_path.rglob("*.log") if p.is_file()]
    events = spark.createDataFrame([(n, "OBJECT_FINALIZE") for n in names], "object_name string, event_type string")
    runs = spark.createDataFrame([("daily_core", dt.datetime(2024, 3, 5, 14))], "pipeline string, run_finished_time timestamp_ntz")
    assert [r.gate_open for r in controls.report_publish_gate_frame(runs, events).collect()] == [False]


def test_long_cells_and_damaged_files(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n1," + "x" * 200_000 + "\n")
    (tmp_path / "damaged.zip").write_bytes(b"PK not an archive")
    decoded = files.decode_landed(spark, str(tmp_path))
    assert {r.object_name: len(r.cells[1]) for r in files.grid_rows(decoded).where("row_idx = 1").collect()} == {"long.csv": 200_000}
    assert [r.object_name for r in files.decode_failures(decoded).collect()] == ["damaged.zip"]
