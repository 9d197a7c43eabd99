import datetime as dt
import os

from pyspark.sql import functions as F

from servicerlake.plans import feeds
from servicerlake.sources.tables import read_table


def test_all_feed_rejects_have_reasons(spark, tables_dir):
    t = lambda n: read_table(spark, tables_dir, n)
    rej = feeds.all_feed_rejects_frame(t("landed_objects"), t("sheet_rows"), t("api_replies"))
    assert rej.where(F.col("reason").isNull()).count() == 0
    per_file = rej.groupBy("feed", "object_name", "detail", "reason").count()
    assert rej.count() == per_file.count() > 0


def test_each_lender_workbook_feeds_its_own_tables_once(spark):
    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    # Made-up workbooks: name, sheets, hours until they land.
    books = [("nbk tape 2024-05-01.xlsx", ["Cover", "Loan Tape", "Consolidated"], 2),
             ("nbk tape 2024-05-01 again.xlsx", ["Loan Tape"], 5),
             ("hcb payoff 2024-05-01.xlsx", ["Sheet1"], 1),
             ("nbk transaction tape 2024-05-01.xlsx", ["Loan Tape", "Transactions"], 1),
             ("month agg 2024-05-01.xlsx", ["Sheet1"], 1),
             ("wsf tape 2024-05-01.xlsx", ["Other"], 1),
             ("secur payoff.xlsx", ["Sheet1"], 1),
             ("notes.txt", [], 1)]
    events = spark.createDataFrame(
        [("OBJECT_FINALIZE", f"repo/{name}", day + dt.timedelta(hours=h)) for name, _, h in books],
        "event_type string, object_name string, updated_at timestamp")
    rows = spark.createDataFrame(
        [(f"repo/{name}", None, sheet, i, cells) for name, sheets, _ in books for sheet in sheets
         for i, cells in enumerate([["Loan Id"], [sheet]])],
        "object_name string, member string, sheet string, row_idx long, cells array<string>")
    out = feeds.lender_tape_ingest_frame(rows, events).collect()
    assert sorted((r["table_name"], r["object_name"], r["column_name"], r["value"]) for r in out) == [
        ("aggregate", "repo/month agg 2024-05-01.xlsx", "LoanId", "Sheet1"),
        ("consolidated_nbk", "repo/nbk tape 2024-05-01.xlsx", "LoanId", "Consolidated"),
        ("payoff_hcb", "repo/hcb payoff 2024-05-01.xlsx", "LoanId", "Sheet1"),
        ("tape_nbk", "repo/nbk tape 2024-05-01.xlsx", "LoanId", "Loan Tape"),
        ("transaction_nbk", "repo/nbk transaction tape 2024-05-01.xlsx", "LoanId", "Transactions")]
    assert {(r["object_name"][5:], r["reason"]) for r in feeds.lender_rejects_frame(rows, events).collect()} == {
        ("nbk tape 2024-05-01 again.xlsx", "date_already_landed"), ("wsf tape 2024-05-01.xlsx", "no_sheet"),
        ("secur payoff.xlsx", "no_date"), ("notes.txt", "not_workbook")}


def test_two_runs_keep_both_runs_files_and_rejects(spark, tmp_path):
    day = dt.date(2024, 5, 1)
    row = lambda feed, table, name: (feed, table, day, name, None, None, 1, 1, "a", "x")
    types = ", ".join(f"{n} {t}" for n, t in feeds.LONG_SCHEMA)
    reject_types = ", ".join(f"{n} {t}" for n, t in feeds.REJECT_SCHEMA)
    # Made-up files; the second lender tape is of a date that the first run has written.
    runs = [([row("custody", "c", "1.xlsx"), row("lender_workbook", "tape_nbk", "2.xlsx")], [("custody", "bad1", None, "no_date")]),
            ([row("custody", "c", "3.xlsx"), row("lender_workbook", "tape_nbk", "4.xlsx")], [("custody", "bad2", None, "no_date")])]
    for landed, rejects in [*runs, runs[0]]:
        feeds.write_all_feeds(spark.createDataFrame(landed, types), spark.createDataFrame(rejects, reject_types), str(tmp_path))
    stored = lambda part: sorted(r.object_name for r in spark.read.parquet(str(tmp_path / part)).collect())
    assert stored("tables") == ["1.xlsx", "2.xlsx", "3.xlsx"] and stored("rejects") == ["bad1", "bad2"]
