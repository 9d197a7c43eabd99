"""The feed table: date forms, header rules and rejects; all file names and cells are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicerlake.functions.dates import last_date_in
from servicerlake.plans import catalogue
from servicerlake.sinks import uploads

DATES = [
    ("M_d_yyyy", "svc/6_3_2024_Loans.xlsx", dt.date(2024, 6, 3)), ("M_d_yyyy", "svc/06_13_2024_Loans.xlsx", dt.date(2024, 6, 13)),
    ("MM.dd.yyyy", "a/Balances 02.29.2024.xlsx", dt.date(2024, 2, 29)), ("MM.dd.yyyy", "a/Balances 02.30.2024.xlsx", None),
    ("MM dd yyyy", "a/Tape 12 31 2023.xlsx", dt.date(2023, 12, 31)), ("yyyy_MM_dd", "a/Trial_2024_01_05.xlsx", dt.date(2024, 1, 5)),
    ("MM_dd_yy", "a/monthly_expense_01_31_24.xlsx", dt.date(2024, 1, 31)), ("yyyy-MM-dd", "a/2024-05-06/Report 7.xlsx", dt.date(2024, 5, 6)),
    ("MMM yyyy", "a/Rates Mar 2024.xlsx", dt.date(2024, 3, 1)), ("MM.dd.yy", "a/Mods 03.04.24.xlsx", dt.date(2024, 3, 4)),
    ("MMddyy", "a/Loans_030424.csv", dt.date(2024, 3, 4)), ("M.d.yyyy", "a/AM 9.4.2023.xlsx", dt.date(2023, 9, 4)),
    ("yyyyMMdd", "a/20240101/b_20240203.csv", dt.date(2024, 2, 3)), ("yyyyMMdd", "a/none.csv", None), ("MMddyy", "a/x_20240101.csv", None),
]


def test_every_date_form(spark):
    rows = spark.createDataFrame([(f, p) for f, p, _ in DATES], "form string, path string")
    found = [r[0] for r in rows.select(last_date_in(F.col("path"), F.col("form"))).collect()]
    # An underscore joins words in other forms but bounds a date here.
    assert found == [d for _, _, d in DATES]


FILES = {
    "svc-monthly/6_28_2024_LoanMaster.xlsx": ("S", [["Loan Number", "30Day", "Loan Number"], ["1", "NULL", "2"]]),
    "trial-balance/2024_06_28 Trial.xlsx": ("S", [["Int.Rate", "", "!x"], ["5", "6", "7"], ["8"]]),
    "trial-balance/MONTHLY_EXPENSE 06_30_24.xlsx": ("S", [["A"], ["1"]]),
    "special-servicing/2024-06-28/Workout (2).xlsx": ("S", [["Banner"], ["x"], None, ["y"], ["No", "Id", "Loan", "UPB"], ["1", "2", "L1", "9"]]),
    "remittance/June 06.30.2024.xlsx": ("LOAN_LEVEL", [["Loan"], ["L2"]]),
    "remittance/July 07.31.2024.xlsx": ("Other", [["Loan"], ["L3"]]),
    "servicer-reports/Arrears_062824.csv": (None, [["a", "b", "c"], ["1", "2", "3"]]),
    "modifications/Mods 13.40.24.xlsx": ("Modifications", [["a"], ["1"]]),
    "bi-exports/late_loans/X_20240628.csv": (None, [["Loan #"]]),
    "elsewhere/20240628.csv": (None, [["a"], ["1"]]),
}


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(name, None, sheet, i, cells) for name, (sheet, lines) in FILES.items() for i, cells in enumerate(lines) if cells is not None]
    grid = spark.createDataFrame(rows, "object_name string, member string, sheet string, row_idx long, cells array<string>")
    when = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(k, "b", name, "OBJECT_FINALIZE", when) for k, name in enumerate([*FILES, "svc-monthly/"])],
                                   "event_id long, bucket string, object_name string, event_type string, updated_at timestamp")
    return grid, events


def test_feeds_of_the_table(spark, landed):
    found = catalogue.feed_catalogue_ingest_frame(*landed, catalogue.feed_table(spark))
    assert sorted((r.table_name, str(r.ingestion_date), r.data_date or "", r.row_idx, r.column_pos, r.column_name, r.value or "") for r in found.collect()) == [
        ("LoanMaster", "2024-06-28", "", 1, 1, "loan_number", "1"), ("LoanMaster", "2024-06-28", "", 1, 2, "30_day", ""),
        ("LoanMaster", "2024-06-28", "", 1, 3, "loan_number1", "2"), ("Workout", "2024-06-28", "06/28/2024", 5, 3, "Loan", "L1"),
        ("Workout", "2024-06-28", "06/28/2024", 5, 4, "UPB", "9"), ("monthly_expense", "2024-06-30", "", 1, 1, "A", "1"),
        ("monthly_remittance", "2024-06-30", "06/30/2024", 1, 1, "Loan", "L2"), ("trial_balance", "2024-06-28", "", 1, 1, "Int_Rate", "5"),
        ("trial_balance", "2024-06-28", "", 1, 3, "!x", "7"), ("trial_balance", "2024-06-28", "", 2, 1, "Int_Rate", "8"),
        ("trial_balance", "2024-06-28", "", 2, 3, "!x", "")]
    rejects = catalogue.catalogue_rejects_frame(*landed, catalogue.feed_table(spark))
    assert {r.object_name.split("/")[0]: r.reject_reason for r in rejects.collect()} == {
        "remittance": "no_rows", "servicer-reports": "too_few_columns", "modifications": "bad_date", "bi-exports": "no_data_rows"}


def test_a_feed_is_added_as_a_row(spark, landed):
    feeds = catalogue.feed_table(spark, [catalogue.Feed("new", "elsewhere/", "yyyyMMdd", "new")])
    assert [(r.feed, r.value) for r in catalogue.feed_catalogue_ingest_frame(*landed, feeds).collect()] == [("new", "1")]


def test_the_grid_is_read_twice(spark, landed, tables_dir):
    plan = catalogue.feed_catalogue_ingest(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cells") and sum("Relation [object_name" in line and "cells" in line for line in plan.splitlines()) <= 3


def test_loading_the_feed_table_twice(spark, landed, tmp_path):
    grid, events = landed
    for _ in range(2):
        catalogue.write_catalogue(grid, events, catalogue.feed_table(spark), str(tmp_path))
        assert uploads.current_rows(spark, str(tmp_path)).count() == 11
