from pyspark.sql import functions as F

from servicerlake.plans import reports, weekly
from servicerlake.sources.tables import read_table


def test_section_stack_holds_every_block_in_layout_order(spark, tables_dir):
    long = reports.report_section_stack(spark, tables_dir)
    rows = long.collect()
    sections = {r["section"] for r in rows}
    assert sections == {"volume", "rolling", "change", "yoy", "coupon", "credit_mix", "risk"}
    orders = [r["line_order"] for r in rows]
    assert orders == sorted(orders)
    vol = weekly.weekly_volume(spark, tables_dir)
    purchases = {str(r["week_start"]): r["purchase_amount"] for r in vol.collect()}
    stacked = {r["period"]: r["value"] for r in rows if r["line"] == "purchase_amount"}
    assert stacked == purchases


def test_trend_report_has_a_column_for_every_week(spark, tables_dir):
    wide = reports.weekly_trend_report(spark, tables_dir)
    purchases = {str(r["week_start"]): r["purchase_amount"] for r in weekly.weekly_volume(spark, tables_dir).collect()}
    row = wide.where((F.col("section") == "volume") & (F.col("line") == "purchase_amount")).collect()
    assert len(row) == 1 and {week: row[0][week] for week in purchases} == purchases
    assert {"prior_week", "trailing_4_weeks", "baseline"} & set(wide.columns)


def test_dashboard_sections(spark, tables_dir):
    dash = reports.daily_funding_dashboard(spark, tables_dir)
    sections = {r[0] for r in dash.select("section").distinct().collect()}
    assert {"gate", "channel_share_pre_close", "channel_share_all", "crosstab", "day_over_day_all"} <= sections
    totals = dash.where((F.col("section") == "crosstab") & (F.col("row_label") == "Total")
                        & (F.col("column_label") == "Total")).collect()
    tape = read_table(spark, tables_dir, "loan_tape")
    latest = tape.select(F.max("as_of_date")).first()[0]
    loans = tape.where(F.col("as_of_date") == latest).select("loan_number").distinct().count()
    assert [r["value"] for r in totals] == [str(loans)]
