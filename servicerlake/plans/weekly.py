"""Weekly trend metrics of purchases, draws and payoffs.

Money movements (``loan_activity``) are bucketed into Sunday weeks and
aggregated with a partial+final hash aggregate (one originator carries a
large share of rows; partial aggregation keeps that from concentrating in one
task).  The result is laid on a gap-free week spine whose size is bounded by
the calendar, so every window below (rolling means, lags) runs over a few
hundred rows per series, partitioned by series.

Loan-level weekly metrics read each loan once from ``loan_tape``: the row of
its latest snapshot (then greatest record id), chosen by a partial ``max_by``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.functions.dates import week_start
from servicerlake.operators.dedupe import drop_reloaded
from servicerlake.operators.materialize import materialize
from servicerlake.operators.spine import week_spine
from servicerlake.plans.pipeline import latest_loan_rows, report_day_after_snapshot
from servicerlake.sinks.parquet import write_text_file
from servicerlake.sources.tables import read_table

# Activity types reported weekly, as (type after trim/lower-case, column prefix).
REPORTED_TYPES = (("purchase", "purchase"), ("draw", "draw"), ("payoff", "payoff"))
SERIES = ("purchase_amount", "draw_amount", "payoff_amount")
# States reported on their own in the weekly state matrix; the rest are pooled.
TOP_STATES = ("CA", "CO", "AZ", "WA", "OR", "TX", "MO")
OTHER_STATES = "Non-Top 7"
COUPON_METRICS = ("gross_coupon", "net_coupon", "fico", "ltv", "spread")
CREDIT_MIX_COLUMNS = ("state", "borrower_experience", "purpose", "property_type")

DEFAULT_BASELINE = (dt.date(2023, 1, 1), dt.date(2023, 6, 30))


def activity_rows(activity: DataFrame) -> DataFrame:
    """Activity with copies removed, a normalized type and its Sunday week."""
    rows = drop_reloaded(activity.select("activity_id", "activity_type", "amount", "state", "activity_date"),
                         ["activity_id"])
    return rows.select(
        "activity_id", F.lower(F.trim("activity_type")).alias("type"), "amount", "state",
        week_start(F.col("activity_date")).alias("week_start"))


def weekly_sums(rows: DataFrame) -> DataFrame:
    """Per week: amount sums (null amounts as 0) and row counts of each reported type."""
    aggs = []
    for t, prefix in REPORTED_TYPES:
        is_t = F.col("type") == t
        aggs.append(F.sum(F.when(is_t, F.coalesce("amount", F.lit(0.0)))).alias(f"{prefix}_amount"))
        aggs.append(F.count(F.when(is_t, F.lit(1))).alias(f"{prefix}_count"))
    return rows.groupBy("week_start").agg(*aggs)


def weekly_volume_frame(activity: DataFrame) -> DataFrame:
    rows = activity_rows(activity)
    spine = week_spine(rows.select("week_start"))
    sums = weekly_sums(rows)
    cols = []
    for _, prefix in REPORTED_TYPES:
        cols.append(F.coalesce(f"{prefix}_amount", F.lit(0.0)).alias(f"{prefix}_amount"))
        cols.append(F.coalesce(f"{prefix}_count", F.lit(0)).cast("long").alias(f"{prefix}_count"))
    return spine.join(sums, "week_start", "left").select("week_start", *cols)


def top_states_weekly_frame(activity: DataFrame) -> DataFrame:
    rows = activity_rows(activity)
    spine = week_spine(rows.select("week_start"))
    state = F.upper(F.trim("state"))
    group = F.when(state.isin(*TOP_STATES), state).otherwise(F.lit(OTHER_STATES))
    sums = (rows.where(F.col("type") == "purchase")
            .groupBy("week_start", group.alias("state_group"))
            .agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("purchase_amount")))
    grid = spine.select("week_start", F.explode(F.array(*[F.lit(s) for s in (*TOP_STATES, OTHER_STATES)]))
                        .alias("state_group"))
    cells = grid.join(sums, ["week_start", "state_group"], "left").select(
        "week_start", "state_group", F.coalesce("purchase_amount", F.lit(0.0)).alias("purchase_amount"))
    totals = cells.groupBy("week_start").agg(F.sum("purchase_amount").alias("purchase_amount")) \
        .select("week_start", F.lit("Total").alias("state_group"), "purchase_amount")
    return cells.unionByName(totals)


def weekly_series(volume: DataFrame) -> DataFrame:
    """Long form ``(week_start, series, value)`` of the amounts of ``weekly_volume_frame``."""
    return volume.select("week_start", F.explode(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in SERIES])).alias("x")) \
        .select("week_start", "x.series", "x.value")


def _by_series() -> Window:
    return Window.partitionBy("series").orderBy("week_start")


def rolling_weekly_means_frame(series: DataFrame) -> DataFrame:
    w = _by_series()
    return series.select("week_start", "series", "value",
                    F.avg("value").over(w.rowsBetween(-3, 0)).alias("mean_4"),
                    F.avg("value").over(w.rowsBetween(-7, 0)).alias("mean_8"))


def rolling_four_week_change_frame(series: DataFrame) -> DataFrame:
    """Change of the trailing 4-week mean against 4 weeks earlier (lag 4 on the gap-free spine)."""
    w = _by_series()
    m = series.select("week_start", "series", F.avg("value").over(w.rowsBetween(-3, 0)).alias("mean_4"))
    m = m.withColumn("prior_mean_4", F.lag("mean_4", 4).over(w))
    return m.select("week_start", "series", "mean_4", "prior_mean_4",
                    F.when(F.col("prior_mean_4") != 0,
                           (F.col("mean_4") - F.col("prior_mean_4")) / F.col("prior_mean_4")).alias("change"))


def year_over_year_weekly_frame(series: DataFrame) -> DataFrame:
    """Each week against the week 364 days (52 spine weeks) earlier."""
    s = series.withColumn("prior_value", F.lag("value", 52).over(_by_series()))
    return s.select("week_start", "series", "value", "prior_value",
                    F.when(F.col("prior_value") != 0,
                           (F.col("value") - F.col("prior_value")) / F.col("prior_value")).alias("yoy_change"))


def purchased_loans(tape: DataFrame, *columns: str) -> DataFrame:
    """Each purchased loan once, from its latest row: its purchase week, balance and ``columns``."""
    loans = latest_loan_rows(tape.select("loan_number", "as_of_date", "record_id", "purchase_date", "original_balance",
                                         *columns)).where(F.col("purchase_date").isNotNull())
    return loans.withColumn("week_start", week_start(F.col("purchase_date")))


def weighted_coupon_weekly_frame(loans: DataFrame) -> DataFrame:
    """Balance-weighted means of ``purchased_loans`` with the columns ``COUPON_METRICS``."""
    w = F.col("original_balance")
    aggs = [F.count("*").alias("loans")]
    for m in COUPON_METRICS:
        v = F.col(m).cast("double")
        aggs.append(F.sum(v * w).alias(f"{m}_vw"))
        aggs.append(F.sum(F.when(v.isNotNull(), w)).alias(f"{m}_w"))
    agg = loans.groupBy("week_start").agg(*aggs)
    return agg.select("week_start", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 F.try_divide(F.col(f"{m}_vw"), F.col(f"{m}_w")).alias("weighted_value"))
        for m in COUPON_METRICS])).alias("x"), "loans") \
        .select("week_start", "x.metric", "x.weighted_value", "loans")


def merchant_weekly_report_frame(activity: DataFrame, tape: DataFrame) -> DataFrame:
    """Purchases of every week side by side: state groups, total, count, trailing means and weighted coupon."""
    # A row per week, used by the means and for the counts.
    volume = materialize(weekly_volume_frame(activity))
    names = {state: state for state in TOP_STATES} | {OTHER_STATES: "non_top_7"}
    states = top_states_weekly_frame(activity).groupBy("week_start").agg(*[
        F.sum(F.when(F.col("state_group") == group, F.col("purchase_amount")).otherwise(0.0)).alias(name) for group, name in names.items()])
    means = rolling_weekly_means_frame(weekly_series(volume)).where("series = 'purchase_amount'").select(
        "week_start", F.col("mean_4").alias("rolling_4"), F.col("mean_8").alias("rolling_8"))
    coupons = weighted_coupon_weekly_frame(purchased_loans(tape, *COUPON_METRICS)).where("metric = 'gross_coupon'").select(
        "week_start", F.col("weighted_value").alias("wac"))
    return volume.join(states, "week_start").join(means, "week_start").join(coupons, "week_start", "left").select(
        "week_start", *names.values(), F.col("purchase_amount").alias("total_amount"), F.col("purchase_count").alias("total_count"),
        "rolling_4", "rolling_8", "wac")


def write_merchant_report(report: DataFrame, path: str) -> None:
    """Write the report turned as one delimited file: a line per metric, a column per week.

    It has a few numbers per week of the calendar, so it is written by the driver.
    """
    turned = report.orderBy("week_start").toPandas().set_index("week_start").T
    write_text_file(report.sparkSession, path, turned.to_csv(index_label="metric"))


def risk_score_allocation_frame(loans: DataFrame, as_of: Column, baseline_start: Column,
                                baseline_end: Column) -> DataFrame:
    """Balance shares by risk score and period of ``purchased_loans`` with the column ``risk_score``."""
    p = F.col("purchase_date")
    periods = F.array_compact(F.array(
        F.when(p.between(F.date_sub(as_of, 7), F.date_sub(as_of, 1)), F.lit("prior_week")),
        F.when(p.between(F.date_sub(as_of, 28), F.date_sub(as_of, 1)), F.lit("trailing_4_weeks")),
        F.when(p.between(baseline_start, baseline_end), F.lit("baseline")),
    ))
    agg = (loans.select(F.explode(periods).alias("period"), "risk_score", "original_balance")
           .groupBy("period", "risk_score")
           .agg(F.count("*").alias("loans"), F.sum("original_balance").alias("balance")))
    total = F.sum("balance").over(Window.partitionBy("period"))
    return agg.select("period", "risk_score", "loans", "balance",
                      F.when(total != 0, F.col("balance") * 100 / total).alias("share"))


def credit_mix_tests() -> list[tuple[str, Column]]:
    """Credit-mix tests of a purchased loan; a null attribute does not pass."""
    ca = F.coalesce(F.upper(F.trim("state")) == "CA", F.lit(False))
    high = F.when(ca, F.col("original_balance") >= 1_000_000).otherwise(F.col("original_balance") >= 750_000)
    return [
        ("experienced", F.col("borrower_experience") >= 3),
        ("high_balance", high),
        ("purchase", F.col("purpose") == "Purchase"),
        ("sfr", F.col("property_type") == "SFR"),
    ]


def credit_mix_shares_frame(loans: DataFrame) -> DataFrame:
    """Shares of each credit-mix test in ``purchased_loans`` with the columns ``CREDIT_MIX_COLUMNS``."""
    tests = credit_mix_tests()
    aggs = [F.sum("original_balance").alias("_all")] + [
        F.sum(F.when(F.coalesce(t, F.lit(False)), F.col("original_balance")).otherwise(0.0)).alias(name)
        for name, t in tests]
    agg = loans.groupBy("week_start").agg(*aggs)
    return agg.select("week_start", F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.try_divide(F.col(name) * 100, F.col("_all")).alias("pct"))
        for name, _ in tests])).alias("x")).select("week_start", "x.metric", "x.pct")


# ---------------------------------------------------------------- runners

def _activity(spark, tables_dir):
    return read_table(spark, tables_dir, "loan_activity")


def _series(spark, tables_dir):
    return weekly_series(weekly_volume_frame(_activity(spark, tables_dir)))


def weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_volume_frame(_activity(spark, tables_dir))


def top_states_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_states_weekly_frame(_activity(spark, tables_dir))


def rolling_weekly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_weekly_means_frame(_series(spark, tables_dir))


def rolling_four_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_four_week_change_frame(_series(spark, tables_dir))


def year_over_year_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_over_year_weekly_frame(_series(spark, tables_dir))


def weighted_coupon_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_coupon_weekly_frame(purchased_loans(read_table(spark, tables_dir, "loan_tape"), *COUPON_METRICS))


def risk_score_allocation(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                          baseline_start: dt.date = DEFAULT_BASELINE[0],
                          baseline_end: dt.date = DEFAULT_BASELINE[1]) -> DataFrame:
    tape = read_table(spark, tables_dir, "loan_tape")
    day = report_day_after_snapshot(tape) if as_of is None else F.lit(as_of)
    return risk_score_allocation_frame(purchased_loans(tape, "risk_score"), day, F.lit(baseline_start), F.lit(baseline_end))


def credit_mix_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_mix_shares_frame(purchased_loans(read_table(spark, tables_dir, "loan_tape"), *CREDIT_MIX_COLUMNS))


# ---------------------------------------------------------------- reference SQL (DuckDB), for tests

ACTIVITY_ROWS_SQL = """(SELECT DISTINCT ON (activity_id) activity_id, lower(trim(activity_type)) AS type, amount, state,
       (activity_date - CAST(dayofweek(activity_date) AS INTEGER))::DATE AS week_start FROM loan_activity)"""

WEEKLY_VOLUME_SQL = f"""
WITH r AS {ACTIVITY_ROWS_SQL},
spine AS (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM r)
SELECT s.week_start,
       coalesce(sum(CASE WHEN type = 'purchase' THEN coalesce(amount, 0) END), 0) AS purchase_amount,
       count(CASE WHEN type = 'purchase' THEN 1 END) AS purchase_count,
       coalesce(sum(CASE WHEN type = 'draw' THEN coalesce(amount, 0) END), 0) AS draw_amount,
       count(CASE WHEN type = 'draw' THEN 1 END) AS draw_count,
       coalesce(sum(CASE WHEN type = 'payoff' THEN coalesce(amount, 0) END), 0) AS payoff_amount,
       count(CASE WHEN type = 'payoff' THEN 1 END) AS payoff_count
FROM spine s LEFT JOIN r USING (week_start) GROUP BY s.week_start
"""

TOP_STATES_WEEKLY_SQL = f"""
WITH r AS {ACTIVITY_ROWS_SQL},
spine AS (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM r),
g AS (SELECT unnest(['CA', 'CO', 'AZ', 'WA', 'OR', 'TX', 'MO', 'Non-Top 7']) AS state_group),
p AS (SELECT week_start, CASE WHEN upper(trim(state)) IN ('CA', 'CO', 'AZ', 'WA', 'OR', 'TX', 'MO')
                              THEN upper(trim(state)) ELSE 'Non-Top 7' END AS state_group,
             coalesce(amount, 0) AS amount FROM r WHERE type = 'purchase'),
cells AS (SELECT s.week_start, g.state_group, coalesce(sum(p.amount), 0) AS purchase_amount
          FROM spine s CROSS JOIN g LEFT JOIN p ON p.week_start = s.week_start AND p.state_group = g.state_group
          GROUP BY ALL)
SELECT * FROM cells
UNION ALL SELECT week_start, 'Total', sum(purchase_amount) FROM cells GROUP BY week_start
"""

WEEKLY_SERIES_SQL = f"""(
    WITH v AS ({WEEKLY_VOLUME_SQL})
    SELECT week_start, 'purchase_amount' AS series, purchase_amount AS value FROM v
    UNION ALL SELECT week_start, 'draw_amount', draw_amount FROM v
    UNION ALL SELECT week_start, 'payoff_amount', payoff_amount FROM v)"""

ROLLING_WEEKLY_MEANS_SQL = f"""
SELECT week_start, series, value,
       avg(value) OVER (PARTITION BY series ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS mean_4,
       avg(value) OVER (PARTITION BY series ORDER BY week_start ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS mean_8
FROM {WEEKLY_SERIES_SQL}
"""

ROLLING_FOUR_WEEK_CHANGE_SQL = f"""
WITH m AS (SELECT week_start, series,
       avg(value) OVER (PARTITION BY series ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS mean_4
       FROM {WEEKLY_SERIES_SQL})
SELECT a.week_start, a.series, a.mean_4, b.mean_4 AS prior_mean_4,
       CASE WHEN b.mean_4 <> 0 THEN (a.mean_4 - b.mean_4) / b.mean_4 END AS change
FROM m a LEFT JOIN m b ON b.series = a.series AND b.week_start = (a.week_start - 28)::DATE
"""

YEAR_OVER_YEAR_WEEKLY_SQL = f"""
WITH s AS {WEEKLY_SERIES_SQL}
SELECT a.week_start, a.series, a.value, b.value AS prior_value,
       CASE WHEN b.value <> 0 THEN (a.value - b.value) / b.value END AS yoy_change
FROM s a LEFT JOIN s b ON b.series = a.series AND b.week_start = (a.week_start - 364)::DATE
"""

PURCHASED_LOANS_SQL = """(SELECT *, (purchase_date - CAST(dayofweek(purchase_date) AS INTEGER))::DATE AS week_start
    FROM (SELECT * FROM loan_tape
          QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY as_of_date DESC, record_id DESC) = 1)
    WHERE purchase_date IS NOT NULL)"""

WEIGHTED_COUPON_WEEKLY_SQL = f"""
WITH l AS {PURCHASED_LOANS_SQL},
m AS (SELECT week_start, 'gross_coupon' AS metric, gross_coupon::DOUBLE AS v, original_balance AS w FROM l
      UNION ALL SELECT week_start, 'net_coupon', net_coupon::DOUBLE, original_balance FROM l
      UNION ALL SELECT week_start, 'fico', fico::DOUBLE, original_balance FROM l
      UNION ALL SELECT week_start, 'ltv', ltv::DOUBLE, original_balance FROM l
      UNION ALL SELECT week_start, 'spread', spread::DOUBLE, original_balance FROM l)
SELECT week_start, metric,
       CASE WHEN sum(CASE WHEN v IS NOT NULL THEN w END) <> 0
            THEN sum(v * w) / sum(CASE WHEN v IS NOT NULL THEN w END) END AS weighted_value,
       count(*) AS loans
FROM m GROUP BY ALL
"""

RISK_SCORE_ALLOCATION_SQL = f"""
WITH a AS (SELECT (max(as_of_date) + 1)::DATE AS as_of FROM loan_tape),
l AS (SELECT * FROM loan_tape
      QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY as_of_date DESC, record_id DESC) = 1),
p AS (
    SELECT 'prior_week' AS period, risk_score, original_balance FROM l, a
    WHERE purchase_date BETWEEN (a.as_of - 7)::DATE AND (a.as_of - 1)::DATE
    UNION ALL SELECT 'trailing_4_weeks', risk_score, original_balance FROM l, a
    WHERE purchase_date BETWEEN (a.as_of - 28)::DATE AND (a.as_of - 1)::DATE
    UNION ALL SELECT 'baseline', risk_score, original_balance FROM l
    WHERE purchase_date BETWEEN DATE '{DEFAULT_BASELINE[0].isoformat()}' AND DATE '{DEFAULT_BASELINE[1].isoformat()}'),
g AS (SELECT period, risk_score, count(*) AS loans, sum(original_balance) AS balance FROM p GROUP BY ALL)
SELECT period, risk_score, loans, balance,
       CASE WHEN sum(balance) OVER (PARTITION BY period) <> 0
            THEN 100 * balance / sum(balance) OVER (PARTITION BY period) END AS share
FROM g
"""

CREDIT_MIX_SHARES_SQL = f"""
WITH l AS {PURCHASED_LOANS_SQL},
g AS (SELECT week_start, sum(original_balance) AS total,
             sum(CASE WHEN borrower_experience >= 3 THEN original_balance ELSE 0 END) AS experienced,
             sum(CASE WHEN (CASE WHEN coalesce(upper(trim(state)) = 'CA', FALSE) THEN original_balance >= 1000000
                                 ELSE original_balance >= 750000 END) THEN original_balance ELSE 0 END) AS high_balance,
             sum(CASE WHEN purpose = 'Purchase' THEN original_balance ELSE 0 END) AS purchase,
             sum(CASE WHEN property_type = 'SFR' THEN original_balance ELSE 0 END) AS sfr
      FROM l GROUP BY week_start)
SELECT week_start, 'experienced' AS metric, CASE WHEN total <> 0 THEN 100 * experienced / total END AS pct FROM g
UNION ALL SELECT week_start, 'high_balance', CASE WHEN total <> 0 THEN 100 * high_balance / total END FROM g
UNION ALL SELECT week_start, 'purchase', CASE WHEN total <> 0 THEN 100 * purchase / total END FROM g
UNION ALL SELECT week_start, 'sfr', CASE WHEN total <> 0 THEN 100 * sfr / total END FROM g
"""


# ---------------------------------------------------------------- warehouse line exposure

# Sign of each activity type in a warehouse line's funded balance.
LINE_FLOW_SIGN = (("purchase", 1.0), ("draw", 1.0), ("payoff", -1.0), ("curtailment", -1.0))


def warehouse_line_exposure_frame(activity: DataFrame) -> DataFrame:
    """Weekly net funding per warehouse line and its running total since the first week.

    Purchases and draws add to a line's funded balance; payoffs and
    curtailments reduce it (reversals carry their own sign).  Every line gets
    every week of the spine, so the running total is defined each week; the
    running sum is a window partitioned by line over calendar weeks.
    """
    rows = drop_reloaded(activity.select("activity_id", "activity_type", "amount", "warehouse_line",
                                         "activity_date"), ["activity_id"])
    typ = F.lower(F.trim("activity_type"))
    sign = F.coalesce(*[F.when(typ == t, F.lit(s)) for t, s in LINE_FLOW_SIGN])
    flows = rows.select(F.coalesce("warehouse_line", F.lit("(none)")).alias("warehouse_line"),
                        week_start(F.col("activity_date")).alias("week_start"),
                        (sign * F.coalesce("amount", F.lit(0.0))).alias("flow")).where(F.col("flow").isNotNull())
    weekly = flows.groupBy("warehouse_line", "week_start").agg(F.sum("flow").alias("net_funding"))
    weeks = rows.select(week_start(F.col("activity_date")).alias("w"))
    lo, hi = weeks.select(F.min("w")).scalar(), weeks.select(F.max("w")).scalar()
    grid = weekly.select("warehouse_line").distinct().select(
        "warehouse_line", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = grid.join(weekly, ["warehouse_line", "week_start"], "left").withColumn(
        "net_funding", F.coalesce("net_funding", F.lit(0.0)))
    running = Window.partitionBy("warehouse_line").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("warehouse_line", "week_start", "net_funding",
                         F.sum("net_funding").over(running).alias("funded_balance"))


def warehouse_line_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_line_exposure_frame(_activity(spark, tables_dir))


WAREHOUSE_LINE_EXPOSURE_SQL = """
WITH r AS (SELECT DISTINCT ON (activity_id) * FROM loan_activity),
f AS (SELECT coalesce(warehouse_line, '(none)') AS warehouse_line,
             (activity_date - CAST(dayofweek(activity_date) AS INTEGER))::DATE AS week_start,
             CASE lower(trim(activity_type)) WHEN 'purchase' THEN 1.0 WHEN 'draw' THEN 1.0 WHEN 'payoff' THEN -1.0
                  WHEN 'curtailment' THEN -1.0 END * coalesce(amount, 0) AS flow
      FROM r),
w AS (SELECT warehouse_line, week_start, sum(flow) AS net_funding FROM f WHERE flow IS NOT NULL GROUP BY ALL),
b AS (SELECT min((activity_date - CAST(dayofweek(activity_date) AS INTEGER))::DATE) AS lo,
             max((activity_date - CAST(dayofweek(activity_date) AS INTEGER))::DATE) AS hi FROM r),
g AS (SELECT l.warehouse_line, unnest(generate_series(b.lo, b.hi, INTERVAL 7 DAY))::DATE AS week_start
      FROM (SELECT DISTINCT warehouse_line FROM w) l, b)
SELECT g.warehouse_line, g.week_start, coalesce(w.net_funding, 0) AS net_funding,
       sum(coalesce(w.net_funding, 0)) OVER (PARTITION BY g.warehouse_line ORDER BY g.week_start
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS funded_balance
FROM g LEFT JOIN w USING (warehouse_line, week_start)
"""


def merchant_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_weekly_report_frame(read_table(spark, tables_dir, "loan_activity"), read_table(spark, tables_dir, "loan_tape"))


MERCHANT_WEEKLY_REPORT_SQL = f"""
WITH v AS ({WEEKLY_VOLUME_SQL}), s AS ({TOP_STATES_WEEKLY_SQL}), m AS ({ROLLING_WEEKLY_MEANS_SQL}), c AS ({WEIGHTED_COUPON_WEEKLY_SQL}),
g AS (SELECT week_start, {", ".join(f"sum(purchase_amount) FILTER (state_group = '{g}') AS " + f'"{n}"' for g, n in [*zip(TOP_STATES, TOP_STATES), (OTHER_STATES, "non_top_7")])}
      FROM s GROUP BY week_start)
SELECT week_start, CA, CO, AZ, WA, "OR", TX, MO, non_top_7, v.purchase_amount AS total_amount, v.purchase_count AS total_count,
       m.mean_4 AS rolling_4, m.mean_8 AS rolling_8, c.weighted_value AS wac
FROM v JOIN g USING (week_start) JOIN (SELECT * FROM m WHERE series = 'purchase_amount') m USING (week_start)
LEFT JOIN (SELECT * FROM c WHERE metric = 'gross_coupon') c USING (week_start)
"""
