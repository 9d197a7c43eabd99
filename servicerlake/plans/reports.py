"""Composite report tables: the weekly trend report and the daily funding dashboard.

These assemble the metric jobs of ``plans.weekly``, ``plans.pipeline`` and
``plans.controls`` into long report tables (one row per section, line and
period) that a presentation layer can lay out; styling and delivery are not
part of this package.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.functions.money import format_money
from servicerlake.operators.materialize import materialize
from servicerlake.operators.stack import block, layout_table, stack_sections, wide_form
from servicerlake.plans import controls, pipeline, weekly
from servicerlake.sources.tables import read_table

# Report lines of the weekly trend report, in presentation order: (section, line, label).
TREND_LAYOUT = (
    ("volume", "purchase_amount", "Purchases"),
    ("volume", "purchase_count", "Purchase count"),
    ("volume", "draw_amount", "Draws"),
    ("volume", "draw_count", "Draw count"),
    ("volume", "payoff_amount", "Payoffs"),
    ("volume", "payoff_count", "Payoff count"),
    ("rolling", "purchase_amount_mean_4", "Purchases, 4-week mean"),
    ("rolling", "purchase_amount_mean_8", "Purchases, 8-week mean"),
    ("rolling", "draw_amount_mean_4", "Draws, 4-week mean"),
    ("rolling", "draw_amount_mean_8", "Draws, 8-week mean"),
    ("rolling", "payoff_amount_mean_4", "Payoffs, 4-week mean"),
    ("rolling", "payoff_amount_mean_8", "Payoffs, 8-week mean"),
    ("change", "purchase_amount_change", "Purchases, 4-week mean change"),
    ("change", "draw_amount_change", "Draws, 4-week mean change"),
    ("change", "payoff_amount_change", "Payoffs, 4-week mean change"),
    ("yoy", "purchase_amount_yoy", "Purchases, year over year"),
    ("yoy", "draw_amount_yoy", "Draws, year over year"),
    ("yoy", "payoff_amount_yoy", "Payoffs, year over year"),
    ("coupon", "gross_coupon", "Gross coupon"),
    ("coupon", "net_coupon", "Net coupon"),
    ("coupon", "fico", "Credit score"),
    ("coupon", "ltv", "Loan-to-value"),
    ("coupon", "spread", "Spread"),
    ("credit_mix", "experienced", "Experienced borrowers %"),
    ("credit_mix", "high_balance", "High balance %"),
    ("credit_mix", "purchase", "Purchase loans %"),
    ("credit_mix", "sfr", "Single-family %"),
)


def trend_blocks(tape: DataFrame, activity: DataFrame, as_of: F.Column,
                 baseline: tuple[dt.date, dt.date]) -> list[DataFrame]:
    # Every block starts from the weekly volume or from the latest row of each loan; both are derived once.
    vol = materialize(weekly.weekly_volume_frame(activity))
    series = weekly.weekly_series(vol)
    loans = materialize(weekly.purchased_loans(tape, *weekly.COUPON_METRICS, *weekly.CREDIT_MIX_COLUMNS, "risk_score"))
    counts = [c for c in vol.columns if c != "week_start"]
    rolling = weekly.rolling_weekly_means_frame(series)
    change = weekly.rolling_four_week_change_frame(series)
    yoy = weekly.year_over_year_weekly_frame(series)
    coupon = weekly.weighted_coupon_weekly_frame(loans)
    mix = weekly.credit_mix_shares_frame(loans)
    risk = weekly.risk_score_allocation_frame(loans, as_of, F.lit(baseline[0]), F.lit(baseline[1]))
    per_series = lambda df, suffix, col: df.select(
        "week_start", F.concat("series", F.lit(suffix)).alias("line"), F.col(col).alias("value"))
    return [
        block(vol, "volume", F.col("week_start"), [(c, F.col(c)) for c in counts]),
        per_series(rolling, "_mean_4", "mean_4").unionByName(per_series(rolling, "_mean_8", "mean_8"))
        .select(F.lit("rolling").alias("section"), "line", F.col("week_start").cast("string").alias("period"),
                "value"),
        per_series(change, "_change", "change").select(
            F.lit("change").alias("section"), "line", F.col("week_start").cast("string").alias("period"), "value"),
        per_series(yoy, "_yoy", "yoy_change").select(
            F.lit("yoy").alias("section"), "line", F.col("week_start").cast("string").alias("period"), "value"),
        coupon.select(F.lit("coupon").alias("section"), F.col("metric").alias("line"),
                      F.col("week_start").cast("string").alias("period"), F.col("weighted_value").alias("value")),
        mix.select(F.lit("credit_mix").alias("section"), F.col("metric").alias("line"),
                   F.col("week_start").cast("string").alias("period"), F.col("pct").alias("value")),
        risk.select(F.lit("risk").alias("section"),
                    F.concat(F.lit("risk_score_"), F.coalesce(F.col("risk_score").cast("string"), F.lit("none")))
                    .alias("line"), F.col("period"), F.col("share").alias("value")),
    ]


def report_section_stack_frame(spark: SparkSession, tape: DataFrame, activity: DataFrame, as_of: F.Column,
                               baseline: tuple[dt.date, dt.date] = weekly.DEFAULT_BASELINE) -> DataFrame:
    return stack_sections(trend_blocks(tape, activity, as_of, baseline), layout_table(spark, TREND_LAYOUT))


def trend_wide(long: DataFrame) -> DataFrame:
    """Wide form of the report: one row per line, one column per period (every week, then the risk periods).

    Only the period labels are collected: one per calendar week.
    """
    periods = [r[0] for r in long.select("period").distinct().orderBy("period").collect()]
    return wide_form(long, periods)


def report_section_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    tape = read_table(spark, tables_dir, "loan_tape")
    return report_section_stack_frame(spark, tape, read_table(spark, tables_dir, "loan_activity"),
                                      pipeline.report_day_after_snapshot(tape))


def weekly_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly trend report in its wide form, over every week of the activity and the purchases."""
    return trend_wide(materialize(report_section_stack(spark, tables_dir)))


# ---------------------------------------------------------------- daily funding dashboard

def daily_funding_dashboard_frame(tape: DataFrame, run_log: DataFrame, events: DataFrame,
                                  as_of_date: F.Column) -> DataFrame:
    """Dashboard rows ``(section, row_label, column_label, value)`` as display text.

    Sections: the publish gate of each pipeline on the latest run day, channel
    shares (pre-close, and both stages together), day-over-day balances by
    originator with totals, and the originator by product crosstab.
    """
    gate = controls.report_publish_gate_frame(run_log, events)
    last_day = gate.select(F.max("day")).scalar()
    gate_rows = gate.where(F.col("day") == last_day).select(
        F.lit("gate").alias("section"), F.col("pipeline").alias("row_label"),
        F.lit("gate_open").alias("column_label"), F.col("gate_open").cast("string").alias("value"))
    # One snapshot date feeds three sections; it is materialised once instead of re-scanned per section.
    snap = materialize(pipeline.snapshot(tape, as_of_date).select(
        "record_id", "stage", "channel", "originator", "product_type", "loan_number", "current_upb"))
    shares = pipeline.channel_percent_frame(snap).select(
        F.lit("channel_share_pre_close").alias("section"), F.col("channel").alias("row_label"),
        F.lit("pct_upb").alias("column_label"), F.format_number("pct_upb", 2).alias("value"))
    combined = pipeline.combined_channel_share_frame(snap).select(
        F.lit("channel_share_all").alias("section"), F.col("channel").alias("row_label"),
        F.lit("pct_upb").alias("column_label"), F.format_number("pct_upb", 2).alias("value"))
    dod = pipeline.day_over_day_balance_frame(tape, as_of_date)
    dod_rows = dod.select(
        F.concat(F.lit("day_over_day_"), F.col("stage")).alias("section"),
        F.when(F.col("is_total"), F.lit("Grand Total")).otherwise(F.col("originator")).alias("row_label"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_label"), format_money(F.col(c)).alias("value"))
                            for c in ("balance_today", "balance_prior", "change")])).alias("x"),
    ).select("section", "row_label", "x.column_label", "x.value")
    cross = pipeline.originator_product_crosstab_frame(snap).select(
        F.lit("crosstab").alias("section"),
        F.when(F.col("all_originators"), F.lit("Total")).otherwise(F.col("originator")).alias("row_label"),
        F.when(F.col("all_products"), F.lit("Total")).otherwise(F.coalesce("product_type", F.lit("(none)")))
        .alias("column_label"),
        F.col("loans").cast("string").alias("value"))
    return gate_rows.unionByName(shares).unionByName(combined).unionByName(dod_rows).unionByName(cross)


def daily_funding_dashboard(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    tape = read_table(spark, tables_dir, "loan_tape")
    day = pipeline.latest_snapshot_date(tape) if as_of_date is None else F.lit(as_of_date)
    return daily_funding_dashboard_frame(tape, read_table(spark, tables_dir, "run_log"),
                                         read_table(spark, tables_dir, "landed_objects"), day)
