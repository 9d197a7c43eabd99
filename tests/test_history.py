"""Histories and comparisons against SQL, and on small cases worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from servicerlake.plans import history

CASES = [
    (history.loan_status_history, history.LOAN_STATUS_HISTORY_SQL),
    (history.payment_status_comparator, history.PAYMENT_STATUS_COMPARATOR_SQL),
    (history.portfolio_rollforward, history.PORTFOLIO_ROLLFORWARD_SQL),
    (history.reconciliation_history, history.RECONCILIATION_HISTORY_SQL),
    (history.one_sided_loans_estimate, history.ONE_SIDED_LOANS_SQL),
]


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, matches_sql, job, sql, folder):
    folder = request.getfixturevalue(folder)
    matches_sql(job(spark, folder), sql, folder)


def day(n):
    return dt.date(2024, 1, 5) + dt.timedelta(weeks=n)


def test_versions_of_a_loan_that_leaves_and_returns(spark):
    # Four snapshots; loan 1 is missing from the third, loan 2 loses its servicer, loan 3 was loaded twice.
    rows = [(1, day(0), "1", "s", "x", None), (2, day(1), "1", "s", "x", None), (3, day(3), "1", "s", "x", None),
            (4, day(0), "2", "s", "x", "A"), (5, day(1), "2", "s", "x", None), (6, day(2), "2", "s", "x", None),
            (7, day(2), "3", "s", "old", "A"), (8, day(2), "3", "s", "new", "A"), (8, day(2), "3", "s", "new", "A")]
    tape = spark.createDataFrame(rows, "record_id long, as_of_date date, loan_number string, stage string, loan_status string, servicer string")
    found = sorted((tuple(r) for r in history.loan_status_history_frame(tape).collect()), key=str)
    assert found == sorted([
        ("1", day(0), day(2), False, "s", "x", None), ("1", day(3), None, True, "s", "x", None),
        ("2", day(0), day(1), False, "s", "x", "A"), ("2", day(1), day(3), False, "s", "x", None),
        ("3", day(2), day(3), False, "s", "new", "A")], key=str)


def test_valid_versions_are_the_loans_of_every_snapshot(spark, tables_dir):
    tape = spark.read.parquet(os.path.join(tables_dir, "loan_tape.parquet"))
    versions = history.loan_status_history_frame(tape)
    dates = tape.select("as_of_date").distinct()
    valid = versions.join(dates, (F.col("valid_from") <= F.col("as_of_date")) & (F.col("isactive") | (F.col("valid_to") > F.col("as_of_date"))))
    loans = tape.select("as_of_date", "loan_number").distinct()
    assert valid.count() == loans.count()
    assert valid.select("as_of_date", "loan_number").exceptAll(loans).count() == 0


def test_rollforward_by_hand(spark):
    tape = spark.createDataFrame(
        [(1, dt.date(2024, 1, 26), "1", "post_close", " Acme", 100.0), (2, dt.date(2024, 2, 23), "1", "post_close", "ACME ", 130.0),
         (3, dt.date(2024, 2, 16), "1", "post_close", "Acme", 999.0), (4, dt.date(2024, 2, 23), "2", "post_close", "Beta", 50.0),
         (5, dt.date(2024, 2, 23), "3", "pre_close", "Acme", 7.0), (6, dt.date(2024, 3, 29), "2", "post_close", "Beta", None)],
        "record_id long, as_of_date date, loan_number string, stage string, originator string, current_upb double")
    activity = spark.createDataFrame(
        [(1, "Draw ", dt.date(2024, 2, 1), "acme", 40.0), (2, "CURTAILMENT", dt.date(2024, 2, 23), "acme", 10.5), (2, "CURTAILMENT", dt.date(2024, 2, 23), "acme", 10.5),
         (3, "Purchase", dt.date(2024, 1, 26), "Beta", 50.0), (4, "Payoff", dt.date(2024, 2, 24), "Beta", 50.0), (5, "Payoff", dt.date(2024, 3, 1), "Gone", None),
         (6, "Fee", dt.date(2024, 3, 1), "None", 1.0)],
        "activity_id long, activity_type string, activity_date date, originator string, amount double")
    found = {(r.month.month, r.originator): tuple(r)[4:] for r in history.portfolio_rollforward_frame(tape, activity).collect()}
    assert found == {(2, "ACME"): (100, 0, 40, 10.5, 0, 130, 0.5), (2, "BETA"): (0, 0, 0, 0, 0, 50, 50),
                     (3, "ACME"): (130, 0, 0, 0, 0, 0, -130), (3, "BETA"): (50, 0, 0, 0, 50, 0, 0), (3, "GONE"): (0, 0, 0, 0, 0, 0, 0)}


def test_a_group_that_vanishes_and_returns(spark):
    run = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, "by_state", "CA", 5, 4, run(1)), (2, "by_state", "TX", 2, 2, run(1)), (3, "by_state", "TX", 3, 2, run(2)), (4, "by_state", "CA", 6, 4, run(3)),
            (5, "by_state", "CA", 7, 4, run(3)), (6, "loan_count", None, 9, 9, run(2))]
    audit = spark.createDataFrame(rows, "audit_id long, check string, group_value string, prod_loan_count long, np_loan_count long, updated_at timestamp")
    found = {(r.group_value, r.updated_at.day): (r.prod_loan_count, r.gap, r.prod_change, r.np_change, r.gap_change)
             for r in history.reconciliation_history_frame(audit).collect()}
    assert found == {("CA", 1): (5, 1, None, None, None), ("TX", 1): (2, 0, None, None, None), ("CA", 2): (0, 0, -5, -4, -1), ("TX", 2): (3, 1, 1, 0, 1),
                     ("CA", 3): (7, 3, 7, 4, 3), ("TX", 3): (0, 0, -3, -2, -1), (None, 2): (9, 0, None, None, None)}


def test_one_sided_loans_of_large_groups_are_close(spark):
    # Production holds 0 to 79,999, the other environment every third loan and 5,000 of its own.
    loans = spark.range(85_000).select(F.col("id").alias("loan_id"), F.lit("CA").alias("loan_state"), F.lit("x").alias("loan_status"),
                                       F.lit(None).cast("string").alias("source_servicer"), F.timestamp_seconds(F.col("id") % 2 * 86400).alias("updated_at"))
    rows = loans.where("loan_id < 80000").withColumn("environment", F.lit("prod")).unionByName(
        loans.where("loan_id % 3 = 0 or loan_id >= 80000").withColumn("environment", F.lit("np")))
    last = history.one_sided_loans_estimate_frame(rows).where("check = 'by_state' and as_of_date = date'1970-01-02'").first()
    assert abs(last.prod_only - 53_333) < 0.05 * 85_000 and abs(last.np_only - 5_000) < 0.05 * 85_000


def test_comparison_summary_ends_with_the_grand_total(spark, tables_dir, tmp_path):
    findings = history.payment_status_comparator(spark, tables_dir).cache()
    history.write_comparison_summary(findings, str(tmp_path / "summary.csv"))
    lines = (tmp_path / "summary.csv").read_text().splitlines()
    total = findings.agg(F.count("*"), F.round(F.sum("difference"), 2)).first()
    assert lines[0] == "month,finding,loans,difference"
    last = lines[-1].split(",")
    assert last[1] == "all" and int(last[2]) == total[0] and float(last[3]) == pytest.approx(total[1], abs=0.05)
