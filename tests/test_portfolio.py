import datetime as dt

from servicerlake.plans import portfolio


def test_month_end_selection_matches_sql(spark, tables_dir, matches_sql):
    df = portfolio.month_end_snapshot_selection(spark, tables_dir)
    got = matches_sql(df, portfolio.MONTH_END_SNAPSHOTS_SQL, tables_dir,
                      ["month", "month_end", "file_date", "object_name"])
    assert len(got) > 0


def test_monthly_delinquency_matches_sql(spark, tables_dir, matches_sql):
    df = portfolio.monthly_delinquency(spark, tables_dir)
    matches_sql(df, portfolio.MONTHLY_DELINQUENCY_SQL, tables_dir)


def test_balance_share_legacy_matches_sql(spark, tables_dir, matches_sql):
    matches_sql(portfolio.balance_share_legacy(spark, tables_dir), portfolio.BALANCE_SHARE_LEGACY_SQL, tables_dir)


def test_monthly_delinquency_worked_case(spark):
    # Hand-computed case: null bucket left out, derived buckets present at zero.
    chosen = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 1, 31), "pst/2024/1/31/a.xlsx")],
        "month date, month_end date, file_date date, object_name string")
    rows = spark.createDataFrame(
        [("pst/2024/1/31/a.xlsx", 1, "MBA", "L1", "Bridge", "Current", 500.0),
         ("pst/2024/1/31/a.xlsx", 2, "MBA", "L2", "Bridge", "60-89", 200.0),
         ("pst/2024/1/31/a.xlsx", 3, "MBA", "L3", "Bridge", "REO", 100.0),
         ("pst/2024/1/31/a.xlsx", 4, "MBA", "L4", "DSCR", "Current", 200.0),
         ("pst/2024/1/31/a.xlsx", 4, "MBA", "L4", "DSCR", "Current", 200.0),
         ("pst/2024/1/31/a.xlsx", 5, "MBA", "L5", "DSCR", None, 50.0)],
        "file_name string, row_idx long, mba_header string, loan_number string, product string, mba string, "
        "upb_actual_ending double")
    out = {(r["product"], r["mba"]): (r["upb_actual_ending"], r["pct_of_upb"])
           for r in portfolio.monthly_delinquency_frame(chosen, rows).collect()}
    assert out[("Total", "Current")] == (700.0, 70.0)
    assert out[("Total", "60+")] == (200.0, 20.0)
    assert out[("Total", "60+ & REO")] == (300.0, 30.0)
    assert out[("BRIDGE", "60+ & REO")] == (300.0, 37.5)
    assert out[("BRIDGE", "Current")] == (500.0, 62.5)
    assert out[("DSCR", "Current")] == (200.0, 100.0)
    assert out[("DSCR", "60+")] == (0.0, 0.0)
    assert len(out) == 13


def test_unprocessed_snapshots(spark):
    chosen = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 31), "a"), (dt.date(2024, 2, 1), dt.date(2024, 2, 29), "b")],
        "month date, file_date date, object_name string")
    ledger = spark.createDataFrame([("a", True), (None, False)], "file_name string, is_processed boolean")
    got = portfolio.unprocessed_snapshots_frame(chosen, ledger).collect()
    assert [r["object_name"] for r in got] == ["b"]
    empty = spark.createDataFrame([], "file_name string, is_processed boolean")
    assert portfolio.unprocessed_snapshots_frame(chosen, empty).count() == 2


def test_roll_rates_match_sql(spark, tables_dir, odd_dir, matches_sql):
    for folder in (tables_dir, odd_dir):
        matches_sql(portfolio.delinquency_roll_rates(spark, folder), portfolio.DELINQUENCY_ROLL_RATES_SQL, folder)


def test_roll_rates_hand_case(spark):
    # Two month ends: L1 cures, L2 rolls to 60-89, L3 exits, L4 is new; L1 appears twice in the second file.
    chosen = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "a"), (dt.date(2024, 2, 1), "b")], "month date, object_name string")
    rows = spark.createDataFrame(
        [("a", 1, "L1", "30-59", 10.0), ("a", 2, "L2", "30-59", 20.0), ("a", 3, "L3", "Current", 30.0),
         ("b", 1, "L1", "30-59", 11.0), ("b", 5, "L1", "Current", 12.0), ("b", 2, "L2", "60-89", 21.0),
         ("b", 4, "L4", None, 40.0)],
        "file_name string, row_idx long, loan_number string, mba string, upb_actual_ending double")
    got = {(r["from_bucket"], r["to_bucket"]): (r["loans"], r["roll_rate"])
           for r in portfolio.delinquency_roll_rates_frame(chosen, rows).collect()}
    assert got == {("30-59", "Current"): (1, 0.5), ("30-59", "60-89"): (1, 0.5), ("Current", "exited"): (1, 1.0),
                   ("new", "unknown"): (1, None)}
