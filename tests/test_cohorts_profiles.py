"""Cohorts, late postings, loan coverage and column profiles against SQL, and on small cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicerlake.plans import cohorts, profiles, weekly

CASES = [
    (cohorts.vintage_delinquency, cohorts.VINTAGE_DELINQUENCY_SQL),
    (cohorts.weekly_volume_revisions, cohorts.WEEKLY_VOLUME_REVISIONS_SQL),
    (profiles.loan_source_coverage, profiles.LOAN_SOURCE_COVERAGE_SQL),
    (profiles.servicer_column_profile, profiles.SERVICER_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, matches_sql, job, sql, folder):
    folder = request.getfixturevalue(folder)
    matches_sql(job(spark, folder), sql, folder)


def test_a_vintage_that_cures_and_is_not_reported(spark):
    month = lambda n: dt.date(2024, n, 1)
    loans = spark.createDataFrame([("1", dt.date(2024, 1, 20)), ("2", dt.date(2024, 1, 2)), ("3", dt.date(2024, 3, 5))],
                                  "loan_number string, purchase_date date")
    chosen = spark.createDataFrame([(month(n), f"f{n}") for n in (1, 2, 3, 4)], "month date, object_name string")
    # Loan 1 is late in February only, on one of its two rows; loan 3 was late before its purchase; April's file is empty.
    paid = spark.createDataFrame([("f1", "1", None), ("f2", "1", "Current"), ("f2", "1", "60-89"), ("f2", "3", "REO"), ("f3", "1", "Current"),
                                  ("f3", "2", "REO"), ("f3", "3", "30-59"), ("f2", "9", "REO")], "file_name string, loan_number string, mba string")
    found = {(r.vintage.month, r.month.month): tuple(r)[2:] for r in cohorts.vintage_delinquency_frame(loans, chosen, paid).collect()}
    assert found == {(1, 1): (0, 2, 1, 0, 0, 0.0), (1, 2): (1, 2, 1, 1, 1, 0.5), (1, 3): (2, 2, 2, 1, 2, 1.0), (1, 4): (3, 2, 0, 0, 2, 1.0),
                     (3, 3): (0, 1, 1, 0, 0, 0.0), (3, 4): (1, 1, 0, 0, 0, 0.0)}


def test_last_revision_is_the_weekly_volume(spark, tables_dir):
    revisions = cohorts.weekly_volume_revisions(spark, tables_dir)
    last = {(r.week_start, r.series): (r.amount, r.n, r.total) for r in revisions.groupBy("week_start", "series").agg(
        F.max_by("amount", "posted_week").alias("amount"), F.max_by("activity_count", "posted_week").alias("n"),
        F.sum("count_change").alias("total")).collect()}
    for week in weekly.weekly_volume(spark, tables_dir).collect():
        for series in ("purchase", "draw", "payoff"):
            amount, n, total = last.get((week.week_start, series), (0, 0, 0))
            assert (n, total) == (week[f"{series}_count"],) * 2
            assert amount == pytest.approx(week[f"{series}_amount"], abs=0.01)


def test_loan_numbers_are_trimmed_and_never_cut(spark):
    text = lambda *values: spark.createDataFrame([(v,) for v in values], "n string")
    ids = spark.createDataFrame([(7,), (12345678901,), (None,)], "id long").select(profiles.padded_loan_id(F.col("id")))
    coverage = profiles.loan_source_coverage_frame({"a": text(" 0000000007", "x", "x", "", None, "  "), "b": ids})
    assert sorted(map(tuple, coverage.collect())) == [("0000000007", True, True, 2), ("12345678901", False, True, 1), ("x", True, False, 1)]


@pytest.mark.parametrize("values,kind", [
    (["0", "-1.50", None], "number"), (["007"], "text"), (["1", "2024-02-29"], "text"), (["2024-02-29", "02/28/2023"], "date"),
    (["2023-02-29"], "text"), (["1\n"], "text"), (["1."], "text"), (["2/8/2023"], "text"), ([None], "empty"), ([" 1"], "text")])
def test_type_that_fits(spark, values, kind):
    cells = spark.createDataFrame([("t", "c", "f", dt.date(2024, 1, 1), v) for v in values],
                                  "table_name string, column_name string, object_name string, ingestion_date date, value string")
    assert profiles.column_profile_frame(cells).first().value_type == kind


def test_combinations_are_written_as_one_file(spark, tmp_path):
    text = lambda *values: spark.createDataFrame([(v,) for v in values], "n string")
    coverage = profiles.loan_source_coverage_frame({"a": text("1", "2", "3"), "b": text("3")})
    profiles.write_source_combinations(coverage, str(tmp_path / "combinations.csv"))
    head, *rows = (tmp_path / "combinations.csv").read_text().splitlines()
    assert head == '"in_a","in_b","source_count","loans"' and sorted(rows) == ['"true","false","1","2"', '"true","true","2","1"']
