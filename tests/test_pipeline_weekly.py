import re

import pytest

from servicerlake.plans import pipeline, weekly

CASES = [
    (pipeline.distinct_loan_counts, pipeline.DISTINCT_LOAN_COUNTS_SQL),
    (pipeline.approx_distinct_loans, pipeline.APPROX_DISTINCT_LOANS_SQL),
    (pipeline.channel_percent, pipeline.CHANNEL_PERCENT_SQL),
    (pipeline.combined_channel_share, pipeline.COMBINED_CHANNEL_SHARE_SQL),
    (pipeline.day_over_day_balance, pipeline.DAY_OVER_DAY_BALANCE_SQL),
    (pipeline.originator_product_crosstab, pipeline.ORIGINATOR_PRODUCT_CROSSTAB_SQL),
    (pipeline.status_summary, pipeline.STATUS_SUMMARY_SQL),
    (pipeline.originator_performance, pipeline.ORIGINATOR_PERFORMANCE_SQL),
    (pipeline.formatted_loan_tape, pipeline.FORMATTED_LOAN_TAPE_SQL),
    (pipeline.purchased_loans_weekly, pipeline.PURCHASED_LOANS_WEEKLY_SQL),
    (pipeline.diligence_split_extracts, pipeline.DILIGENCE_SPLIT_EXTRACTS_SQL),
    (weekly.weekly_volume, weekly.WEEKLY_VOLUME_SQL),
    (weekly.top_states_weekly, weekly.TOP_STATES_WEEKLY_SQL),
    (weekly.rolling_weekly_means, weekly.ROLLING_WEEKLY_MEANS_SQL),
    (weekly.rolling_four_week_change, weekly.ROLLING_FOUR_WEEK_CHANGE_SQL),
    (weekly.year_over_year_weekly, weekly.YEAR_OVER_YEAR_WEEKLY_SQL),
    (weekly.weighted_coupon_weekly, weekly.WEIGHTED_COUPON_WEEKLY_SQL),
    (weekly.risk_score_allocation, weekly.RISK_SCORE_ALLOCATION_SQL),
    (weekly.credit_mix_shares, weekly.CREDIT_MIX_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, matches_sql, job, sql):
    matches_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, matches_sql, job, sql):
    matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_warehouse_line_exposure_matches_sql(spark, tables_dir, odd_dir, matches_sql):
    for folder in (tables_dir, odd_dir):
        got = matches_sql(weekly.warehouse_line_exposure(spark, folder), weekly.WAREHOUSE_LINE_EXPOSURE_SQL, folder)
        assert len(got) > 0


def test_pipeline_status_transitions_match_sql(spark, tables_dir, odd_dir, matches_sql):
    for folder in (tables_dir, odd_dir):
        got = matches_sql(pipeline.pipeline_status_transitions(spark, folder),
                          pipeline.PIPELINE_STATUS_TRANSITIONS_SQL, folder)
        assert len(got) > 0


def test_status_transitions_never_join_the_statuses_of_all_loans(spark, tables_dir):
    plan = pipeline.pipeline_status_transitions(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 1 and not re.search(r"loan_number#\d+ = loan_number#\d+", joins[0])


def test_loan_sketches_roll_up_within_tolerance(spark, tables_dir):
    from pyspark.sql import functions as F

    from servicerlake.sources.tables import read_table
    tape = read_table(spark, tables_dir, "loan_tape")
    sketches = pipeline.distinct_loan_sketches_frame(tape)
    by_year = {r["year"]: r["approx_loans"] for r in
               pipeline.rollup_loan_sketches(sketches, F.year("month").alias("year")).collect()}
    exact = {r["year"]: r["n"] for r in tape.groupBy(F.year("as_of_date").alias("year"))
             .agg(F.count_distinct("loan_number").alias("n")).collect()}
    assert by_year.keys() == exact.keys()
    for y, n in exact.items():
        assert abs(by_year[y] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_merchant_report_and_its_turned_file(spark, request, matches_sql, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    report = weekly.merchant_weekly_report(spark, folder)
    got = matches_sql(report, weekly.MERCHANT_WEEKLY_REPORT_SQL, folder)
    weekly.write_merchant_report(report, str(tmp_path / "report.csv"))
    lines = [line.split(",") for line in (tmp_path / "report.csv").read_text().splitlines()]
    assert [line[0] for line in lines] == ["metric", *got.columns[1:]] and {len(line) for line in lines} == {len(got) + 1}
