"""How groups of loans and weeks change after the fact: delinquency by purchase month, and late-posted volume.

Plan shape: loan-level rows are reduced to one row per loan and month, or per week,
series and posting week, in one shuffle.  The running totals are windows over these
results, whose size is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.functions.dates import week_start
from servicerlake.operators.dedupe import drop_reloaded
from servicerlake.plans.portfolio import (
    DEFAULT_AS_OF, DEFAULT_YEAR_FLOOR, MONTH_END_SNAPSHOTS_SQL, REO, SIXTY_PLUS, month_end_snapshots_frame,
)
from servicerlake.plans.weekly import PURCHASED_LOANS_SQL, REPORTED_TYPES, purchased_loans
from servicerlake.sources.tables import read_table


def vintage_delinquency_frame(loans: DataFrame, chosen: DataFrame, payment_status: DataFrame) -> DataFrame:
    """Per purchase month and later month-end: loans reported, delinquent by 60 days or more, and ever delinquent.

    ``loans`` holds each purchased loan once, ``chosen`` the month-end file of each month.
    A vintage has a row for every such month from its own on, also without reported loans.
    """
    bought = loans.select("loan_number", F.trunc("purchase_date", "month").alias("vintage"))
    files = F.broadcast(chosen.select("month", F.col("object_name").alias("file_name")))
    late = F.coalesce(F.col("mba").isin(*SIXTY_PLUS, REO), F.lit(False))
    paid = payment_status.select("file_name", "loan_number", late.alias("late")).join(files, "file_name").drop("file_name")
    # Rows of one loan stay together from the join on, so the grouping and the window need no further shuffle.
    states = (bought.join(paid, "loan_number").where(F.col("month") >= F.col("vintage"))
              .groupBy("loan_number", "vintage", "month").agg(F.bool_or("late").alias("late")))
    first_late = F.min(F.when(F.col("late"), F.col("month"))).over(Window.partitionBy("loan_number"))
    seen = states.withColumn("first_late", first_late).groupBy("vintage", "month").agg(
        F.count("*").alias("reported"), F.count_if("late").alias("delinquent"),
        F.count_if(F.col("first_late") == F.col("month")).alias("newly"))
    months = chosen.agg(F.sort_array(F.collect_set("month")).alias("months"))
    sizes = bought.groupBy("vintage").agg(F.count("*").alias("loans")).join(F.broadcast(months))
    grid = sizes.select("vintage", "loans", F.explode(F.filter("months", lambda m: m >= F.col("vintage"))).alias("month"))
    so_far = Window.partitionBy("vintage").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    age = (F.year("month") - F.year("vintage")) * 12 + F.month("month") - F.month("vintage")
    return grid.join(seen, ["vintage", "month"], "left").withColumn("ever_delinquent", F.sum(count("newly")).over(so_far)).select(
        "vintage", "month", age.cast("int").alias("age"), "loans", count("reported").alias("reported"), count("delinquent").alias("delinquent"),
        "ever_delinquent", (F.col("ever_delinquent") / F.col("loans")).alias("ever_rate"))


VINTAGE_DELINQUENCY_SQL = f"""
WITH l AS (SELECT loan_number, date_trunc('month', purchase_date)::DATE AS vintage FROM {PURCHASED_LOANS_SQL}),
c AS ({MONTH_END_SNAPSHOTS_SQL}),
p AS (SELECT c.month, loan_number, coalesce(bool_or(mba IN ('60-89', '90-119', '120+', 'REO')), false) AS late
      FROM payment_status JOIN c ON file_name = object_name GROUP BY ALL),
g AS (SELECT l.vintage, c.month, l.loan_number, p.late,
             EXISTS (SELECT 1 FROM p q WHERE q.loan_number = l.loan_number AND q.late AND q.month BETWEEN l.vintage AND c.month) AS ever
      FROM l JOIN c ON c.month >= l.vintage LEFT JOIN p ON p.month = c.month AND p.loan_number = l.loan_number)
SELECT vintage, month, date_diff('month', vintage, month)::INTEGER AS age, count(*) AS loans, count(late) AS reported,
       count(*) FILTER (late) AS delinquent, count(*) FILTER (ever) AS ever_delinquent, count(*) FILTER (ever) / count(*) AS ever_rate
FROM g GROUP BY vintage, month
"""


def weekly_volume_revisions_frame(activity: DataFrame) -> DataFrame:
    """Per week and series, what each posting week added to the volume, and the volume as known by its end.

    Null amounts count as 0; reversals are negative amounts and lower the volume.
    """
    rows = drop_reloaded(activity.select("activity_id", "activity_type", "activity_date", "posted_at", "amount"), ["activity_id"])
    series = F.lower(F.trim("activity_type"))
    changes = (rows.where(series.isin(*[name for name, _ in REPORTED_TYPES]))
               .groupBy(week_start(F.col("activity_date")).alias("week_start"), series.alias("series"),
                        week_start(F.col("posted_at").cast("date")).alias("posted_week"))
               .agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("change"), F.count("*").alias("count_change")))
    so_far = Window.partitionBy("week_start", "series").orderBy("posted_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "week_start", "series", "posted_week", F.round("change", 2).alias("amount_change"), "count_change",
        F.round(F.sum("change").over(so_far), 2).alias("amount"), F.sum("count_change").over(so_far).alias("activity_count"))


WEEKLY_VOLUME_REVISIONS_SQL = """
WITH a AS (SELECT DISTINCT activity_id, lower(trim(activity_type)) AS series, coalesce(amount, 0) AS amount,
                  (activity_date - CAST(dayofweek(activity_date) AS INTEGER))::DATE AS week_start,
                  (posted_at::DATE - CAST(dayofweek(posted_at::DATE) AS INTEGER))::DATE AS posted_week
           FROM loan_activity WHERE lower(trim(activity_type)) IN ('purchase', 'draw', 'payoff')),
w AS (SELECT DISTINCT week_start, series, posted_week FROM a)
SELECT w.week_start, w.series, w.posted_week, round(coalesce(sum(amount) FILTER (a.posted_week = w.posted_week), 0), 2) AS amount_change,
       count(*) FILTER (a.posted_week = w.posted_week) AS count_change, round(sum(amount), 2) AS amount, count(*) AS activity_count
FROM w JOIN a ON a.week_start = w.week_start AND a.series = w.series AND a.posted_week <= w.posted_week
GROUP BY ALL
"""


def vintage_delinquency(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        year_floor: int = DEFAULT_YEAR_FLOOR) -> DataFrame:
    t = lambda name: read_table(spark, tables_dir, name)
    chosen = month_end_snapshots_frame(t("landed_objects"), F.lit(as_of), year_floor)
    return vintage_delinquency_frame(purchased_loans(t("loan_tape")), chosen, t("payment_status"))


def weekly_volume_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_volume_revisions_frame(read_table(spark, tables_dir, "loan_activity"))
