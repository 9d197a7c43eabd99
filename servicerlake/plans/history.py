"""How the book develops over time, and where two sources of it disagree.

Snapshots, month-end files and stored reconciliation runs are states at certain
dates.  The jobs here turn them into histories: validity periods of loans, monthly
rollforwards, changes from run to run, and findings of one source against another.

Plan shape: dates are mapped to periods through small calendar tables (a row per
snapshot or day, so bounded by the calendar and safe to broadcast), never by range
joins.  Two sides of a comparison are stacked and aggregated by key in one shuffle,
which also keeps what only one side has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.functions.dates import utc_date
from servicerlake.operators.asof import asof_join
from servicerlake.operators.dedupe import drop_reloaded, latest_row
from servicerlake.plans.controls import NON_PROD, PROD, RECONCILIATION_CHECKS
from servicerlake.plans.pipeline import POST_CLOSE, clean_originator
from servicerlake.plans.portfolio import DEFAULT_AS_OF, DEFAULT_YEAR_FLOOR, MONTH_END_SNAPSHOTS_SQL, month_end_snapshots_frame
from servicerlake.sinks.parquet import write_text_file
from servicerlake.sources.tables import read_table

STATUS_COLUMNS = ("stage", "loan_status", "servicer")
# Activity types that move a balance, and how: (type after trim and lower case, column, sign).
FLOWS = (("purchase", "purchases", 1), ("draw", "draws", 1), ("curtailment", "curtailments", -1), ("payoff", "payoffs", -1))
# Loan sets are exact up to 2^14 loans; beyond, their estimates are off by less than 1 % as a rule.
SKETCH_LOG_SIZE = 14


# ---------------------------------------------------------------- loan status history

def loan_status_history_frame(tape: DataFrame) -> DataFrame:
    """Each loan's versions: from when to when the snapshots hold it with one stage, status and servicer.

    Equal neighbouring snapshots are condensed into one row.  A snapshot without the
    loan ends its version.  ``valid_to`` is the first snapshot after the version's last,
    null while that is the latest one.
    """
    calendar = tape.select("as_of_date").distinct().withColumn("next_date", F.lead("as_of_date").over(Window.orderBy("as_of_date")))
    states = latest_row(tape.select("loan_number", "as_of_date", "record_id", *STATUS_COLUMNS), ["loan_number", "as_of_date"], ["record_id"])
    by_loan = Window.partitionBy("loan_number").orderBy("as_of_date")
    state = F.struct(*STATUS_COLUMNS)
    begins = ~(F.lag("next_date").over(by_loan).eqNullSafe(F.col("as_of_date")) & F.lag(state).over(by_loan).eqNullSafe(state))
    runs = states.join(F.broadcast(calendar), "as_of_date").withColumn("begins", begins.cast("int")) \
        .withColumn("version", F.sum("begins").over(by_loan))
    # All rows of a version have the same state.
    found = runs.groupBy("loan_number", "version").agg(
        F.min("as_of_date").alias("valid_from"), F.max_by("next_date", "as_of_date").alias("valid_to"), F.min(state).alias("state"))
    return found.select("loan_number", "valid_from", "valid_to", F.col("valid_to").isNull().alias("isactive"), "state.*")


_LOAN_VERSIONS_SQL = """
WITH s AS (SELECT as_of_date, row_number() OVER (ORDER BY as_of_date) AS n, lead(as_of_date) OVER (ORDER BY as_of_date) AS nxt
           FROM (SELECT DISTINCT as_of_date FROM loan_tape)),
t AS (SELECT loan_number, n, nxt, as_of_date, stage, loan_status, servicer FROM loan_tape JOIN s USING (as_of_date)
      QUALIFY row_number() OVER (PARTITION BY loan_number, as_of_date ORDER BY record_id DESC) = 1),
i AS (SELECT *, n - row_number() OVER (PARTITION BY loan_number, stage, loan_status, servicer ORDER BY n) AS island FROM t)
SELECT loan_number, min(as_of_date) AS valid_from, arg_max(coalesce(nxt, DATE '9999-01-01'), n) AS last,
       stage, loan_status, servicer
FROM i GROUP BY loan_number, stage, loan_status, servicer, island
"""
LOAN_STATUS_HISTORY_SQL = f"""
SELECT loan_number, valid_from, nullif(last, DATE '9999-01-01') AS valid_to, last = DATE '9999-01-01' AS isactive,
       stage, loan_status, servicer
FROM ({_LOAN_VERSIONS_SQL})
"""


# ---------------------------------------------------------------- payment status against the warehouse

def payment_status_comparator_frame(landed: DataFrame, payment_status: DataFrame, tape: DataFrame, as_of: Column,
                                    year_floor: int) -> DataFrame:
    """Loans whose month-end payment status and nearest earlier warehouse snapshot disagree.

    Findings are 'payment_only', 'warehouse_only' and 'balance_differs'.  Per month, the
    differences add up to the payment total less the warehouse total.
    """
    chosen = month_end_snapshots_frame(landed, as_of, year_floor).select("month", "file_date", F.col("object_name").alias("file_name"))
    dates = tape.select("as_of_date").distinct()
    months = F.broadcast(asof_join(chosen, "file_date", dates, "as_of_date"))
    paid = drop_reloaded(payment_status.select("file_name", "row_idx", "loan_number", "upb_actual_ending"), ["file_name", "row_idx"])
    paid = paid.join(months, "file_name").select("month", "file_date", "as_of_date", "loan_number", F.col("upb_actual_ending").alias("payment"),
                                                 F.lit(True).alias("paid"), F.lit(None).cast("double").alias("held"), F.lit(None).cast("boolean").alias("owned"))
    held = tape.where(F.col("stage") == POST_CLOSE).select("as_of_date", "loan_number", "record_id", "current_upb").join(months, "as_of_date")
    held = latest_row(held.select("month", "file_date", "as_of_date", "loan_number", "record_id", "current_upb"),
                      ["month", "file_date", "as_of_date", "loan_number"], ["record_id"])
    held = held.select("month", "file_date", "as_of_date", "loan_number", F.lit(None).cast("double").alias("payment"),
                       F.lit(None).cast("boolean").alias("paid"), F.col("current_upb").alias("held"), F.lit(True).alias("owned"))
    loans = paid.unionByName(held).groupBy("month", "file_date", "as_of_date", "loan_number").agg(
        F.max("paid").alias("paid"), F.max("owned").alias("owned"),
        F.sum(F.coalesce("payment", F.lit(0.0))).alias("payment"), F.sum(F.coalesce("held", F.lit(0.0))).alias("held"))
    finding = F.when(F.col("owned").isNull(), F.lit("payment_only")).when(F.col("paid").isNull(), F.lit("warehouse_only")) \
        .when(F.col("difference") != 0, F.lit("balance_differs"))
    return loans.withColumn("difference", F.round(F.col("payment") - F.col("held"), 2)).select(
        "month", "file_date", "as_of_date", "loan_number", finding.alias("finding"), F.when(F.col("paid"), F.col("payment")).alias("payment_upb"),
        F.when(F.col("owned"), F.col("held")).alias("warehouse_upb"), "difference").where(F.col("finding").isNotNull())


def comparison_summary_frame(findings: DataFrame) -> DataFrame:
    """Loans and differences per month and finding, per month ('all') and overall (null month, 'all')."""
    return findings.rollup("month", "finding").agg(F.count("*").alias("loans"), F.round(F.sum("difference"), 2).alias("difference"),
                                                   F.grouping("finding").alias("_all")).select(
        "month", F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("finding")).alias("finding"), "loans", "difference")


def write_comparison_summary(findings: DataFrame, path: str) -> None:
    """Write the summary as one delimited file, the months in order and the grand total last.

    It has up to four rows per month, so it is written by the driver.
    """
    rows = comparison_summary_frame(findings).orderBy(F.asc_nulls_last("month"), F.col("finding") == "all", "finding").toPandas()
    write_text_file(findings.sparkSession, path, rows.to_csv(index=False))


PAYMENT_STATUS_COMPARATOR_SQL = f"""
WITH c AS ({MONTH_END_SNAPSHOTS_SQL}),
m AS (SELECT month, file_date, object_name, (SELECT max(as_of_date) FROM loan_tape WHERE as_of_date <= file_date) AS as_of_date FROM c),
p AS (SELECT month, loan_number, sum(coalesce(upb_actual_ending, 0)) AS payment_upb
      FROM (SELECT DISTINCT file_name, row_idx, loan_number, upb_actual_ending FROM payment_status) JOIN m ON file_name = object_name GROUP BY ALL),
w AS (SELECT month, loan_number, coalesce(current_upb, 0) AS warehouse_upb FROM loan_tape JOIN m USING (as_of_date) WHERE stage = 'post_close'
      QUALIFY row_number() OVER (PARTITION BY month, loan_number ORDER BY record_id DESC) = 1),
j AS (SELECT coalesce(p.month, w.month) AS month, coalesce(p.loan_number, w.loan_number) AS loan_number, payment_upb, warehouse_upb,
             round(coalesce(payment_upb, 0) - coalesce(warehouse_upb, 0), 2) AS difference
      FROM p FULL JOIN w ON p.month = w.month AND p.loan_number = w.loan_number)
SELECT j.month, m.file_date, m.as_of_date, loan_number,
       CASE WHEN warehouse_upb IS NULL THEN 'payment_only' WHEN payment_upb IS NULL THEN 'warehouse_only' ELSE 'balance_differs' END AS finding,
       payment_upb, warehouse_upb, difference
FROM j JOIN m USING (month) WHERE warehouse_upb IS NULL OR payment_upb IS NULL OR difference <> 0
"""


# ---------------------------------------------------------------- portfolio rollforward

def portfolio_rollforward_frame(tape: DataFrame, activity: DataFrame) -> DataFrame:
    """Opening balance, flows and closing balance per month and originator, and what they leave unexplained.

    A month runs from the last snapshot of the month before to its own last one.  Each
    day belongs to one such period, so flows find theirs by an equality join.
    """
    closing = tape.groupBy(F.trunc("as_of_date", "month").alias("month")).agg(F.max("as_of_date").alias("closing_date"))
    dates = Window.orderBy("month")
    periods = closing.select("month", F.lag("closing_date").over(dates).alias("opening_date"), "closing_date",
                             F.lead("month").over(dates).alias("next_month"))
    months = F.broadcast(periods.where(F.col("opening_date").isNotNull()).select("month", "opening_date", "closing_date"))
    loans = tape.where(F.col("stage") == POST_CLOSE).select("as_of_date", "loan_number", "record_id", "originator", "current_upb")
    loans = latest_row(loans.join(F.broadcast(closing.select(F.col("closing_date").alias("as_of_date"))), "as_of_date"),
                       ["as_of_date", "loan_number"], ["record_id"])
    amount = F.coalesce("current_upb", F.lit(0.0))
    balances = loans.groupBy("as_of_date", clean_originator(F.col("originator")).alias("originator")).agg(F.sum(amount).alias("amount"))
    # A balance closes its own month and opens the next one.
    roles = F.array(F.struct(F.col("month").alias("month"), F.lit("closing_balance").alias("kind")),
                    F.struct(F.col("next_month").alias("month"), F.lit("opening_balance").alias("kind")))
    stated = balances.join(F.broadcast(periods), balances["as_of_date"] == periods["closing_date"]).select("originator", "amount", F.inline(roles))
    days = F.broadcast(months.select("month", F.explode(F.sequence(F.date_add("opening_date", 1), F.col("closing_date"))).alias("activity_date")))
    rows = drop_reloaded(activity.select("activity_id", "activity_type", "activity_date", "originator", "amount"), ["activity_id"])
    kinds = {name: column for name, column, _ in FLOWS}
    flow = F.lower(F.trim("activity_type"))
    moved = rows.where(flow.isin(*kinds)).join(days, "activity_date").select(
        clean_originator(F.col("originator")).alias("originator"), F.coalesce("amount", F.lit(0.0)).alias("amount"), "month",
        F.coalesce(*[F.when(flow == name, F.lit(column)) for name, column in kinds.items()]).alias("kind"))
    part = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0.0)).alias(kind)
    sums = stated.select("month", "originator", "kind", "amount").unionByName(moved.select("month", "originator", "kind", "amount")) \
        .groupBy("month", "originator").agg(*[part(k) for k in ("opening_balance", *kinds.values(), "closing_balance")])
    explained = F.col("opening_balance")
    for _, column, sign in FLOWS:
        explained = explained + sign * F.col(column)
    return sums.join(months, "month").select("month", "originator", "opening_date", "closing_date", "opening_balance", *kinds.values(),
                                             "closing_balance", F.round(F.col("closing_balance") - explained, 2).alias("unexplained"))


PORTFOLIO_ROLLFORWARD_SQL = """
WITH c AS (SELECT date_trunc('month', as_of_date)::DATE AS month, max(as_of_date) AS closing_date FROM loan_tape GROUP BY 1),
m AS (SELECT month, lag(closing_date) OVER (ORDER BY month) AS opening_date, closing_date FROM c QUALIFY opening_date IS NOT NULL),
l AS (SELECT as_of_date, upper(trim(originator)) AS originator, coalesce(current_upb, 0) AS upb FROM loan_tape WHERE stage = 'post_close'
      QUALIFY row_number() OVER (PARTITION BY as_of_date, loan_number ORDER BY record_id DESC) = 1),
a AS (SELECT DISTINCT activity_id, lower(trim(activity_type)) AS type, activity_date, upper(trim(originator)) AS originator,
             coalesce(amount, 0) AS amount FROM loan_activity),
x AS (SELECT month, originator, 'o' AS kind, upb AS amount FROM m JOIN l ON l.as_of_date = opening_date
      UNION ALL SELECT month, originator, 'c', upb FROM m JOIN l ON l.as_of_date = closing_date
      UNION ALL SELECT month, originator, type, amount FROM m JOIN a ON activity_date > opening_date AND activity_date <= closing_date
                WHERE type IN ('purchase', 'draw', 'curtailment', 'payoff')),
s AS (SELECT month, originator, coalesce(sum(amount) FILTER (kind = 'o'), 0) AS opening_balance,
             coalesce(sum(amount) FILTER (kind = 'purchase'), 0) AS purchases, coalesce(sum(amount) FILTER (kind = 'draw'), 0) AS draws,
             coalesce(sum(amount) FILTER (kind = 'curtailment'), 0) AS curtailments, coalesce(sum(amount) FILTER (kind = 'payoff'), 0) AS payoffs,
             coalesce(sum(amount) FILTER (kind = 'c'), 0) AS closing_balance FROM x GROUP BY ALL)
SELECT month, originator, opening_date, closing_date, opening_balance, purchases, draws, curtailments, payoffs, closing_balance,
       round(closing_balance - (opening_balance + purchases + draws - curtailments - payoffs), 2) AS unexplained
FROM s JOIN m USING (month)
"""


# ---------------------------------------------------------------- reconciliation over time

def reconciliation_history_frame(audit: DataFrame) -> DataFrame:
    """Every stored run's loan counts by check and group, with the change since the check's previous run.

    A group that a run lacks counts 0 there, so it shows a change when it vanishes and
    when it comes back.  Of a run stored twice, the later rows count.
    """
    counts = ["prod_loan_count", "np_loan_count"]
    rows = latest_row(audit.select("check", "group_value", "updated_at", "audit_id", *counts), ["check", "group_value", "updated_at"], ["audit_id"])
    # One row per check and run.
    in_order = Window.partitionBy("check").orderBy("updated_at")
    runs = audit.select("check", "updated_at").distinct().select(
        "check", "updated_at", F.lag("updated_at").over(in_order).alias("previous"), F.lead("updated_at").over(in_order).alias("next"))
    # Each count stands for itself in its own run and is what the next run is compared with.
    zero = F.lit(0).cast("long")
    own = F.struct(F.col("updated_at").alias("run"), "previous", *[F.col(c).alias(c) for c in counts], *[zero.alias(f"old_{c}") for c in counts])
    later = F.struct(F.col("next").alias("run"), F.col("updated_at").alias("previous"), *[zero.alias(c) for c in counts],
                     *[F.col(c).alias(f"old_{c}") for c in counts])
    both = rows.join(runs, ["check", "updated_at"]).select("check", "group_value", F.inline(F.array(own, later))).where(F.col("run").isNotNull())
    sums = both.groupBy("check", "group_value", "run", "previous").agg(*[F.sum(c).alias(c) for c in (*counts, *[f"old_{c}" for c in counts])])
    prod, other = (F.col(c) for c in counts)
    change = lambda now, before: F.when(F.col("previous").isNotNull(), now - before)
    old_prod, old_other = (F.col(f"old_{c}") for c in counts)
    return sums.select(
        "check", "group_value", F.col("run").alias("updated_at"), F.col("previous").alias("previous_updated_at"), *counts, (prod - other).alias("gap"),
        change(prod, old_prod).alias("prod_change"), change(other, old_other).alias("np_change"),
        change(prod - other, old_prod - old_other).alias("gap_change"))


RECONCILIATION_HISTORY_SQL = """
WITH k AS (SELECT * FROM reconciliation_audit
           QUALIFY row_number() OVER (PARTITION BY "check", group_value, updated_at ORDER BY audit_id DESC) = 1),
r AS (SELECT "check", updated_at, lag(updated_at) OVER (PARTITION BY "check" ORDER BY updated_at) AS previous
      FROM (SELECT DISTINCT "check", updated_at FROM reconciliation_audit)),
g AS (SELECT DISTINCT r."check", r.updated_at, r.previous, k.group_value FROM r JOIN k
      ON k."check" = r."check" AND (k.updated_at = r.updated_at OR k.updated_at = r.previous)),
v AS (SELECT g."check", g.group_value, g.updated_at, g.previous, coalesce(a.prod_loan_count, 0) AS p, coalesce(a.np_loan_count, 0) AS n,
             coalesce(b.prod_loan_count, 0) AS bp, coalesce(b.np_loan_count, 0) AS bn
      FROM g LEFT JOIN k a ON a."check" = g."check" AND a.group_value IS NOT DISTINCT FROM g.group_value AND a.updated_at = g.updated_at
             LEFT JOIN k b ON b."check" = g."check" AND b.group_value IS NOT DISTINCT FROM g.group_value AND b.updated_at = g.previous)
SELECT "check", group_value, updated_at, previous AS previous_updated_at, p AS prod_loan_count, n AS np_loan_count, p - n AS gap,
       CASE WHEN previous IS NOT NULL THEN p - bp END AS prod_change, CASE WHEN previous IS NOT NULL THEN n - bn END AS np_change,
       CASE WHEN previous IS NOT NULL THEN p - n - (bp - bn) END AS gap_change
FROM v
"""


# ---------------------------------------------------------------- loans of one environment only

def one_sided_loans_estimate_frame(env_loans: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Per check, group and day: about how many loans only production, or only non-production, holds by then.

    Every day's loans of a group and environment become a theta sketch, which has a
    fixed size and merges: the sketches of all days so far are united, and the set
    difference of both environments is estimated.  No loan is shuffled or kept.
    Groups of up to ``2 ** log_size`` loans are counted exactly.
    """
    rows = env_loans.where(F.col("environment").isin(PROD, NON_PROD)).withColumn("day", utc_date(F.col("updated_at")))
    groups = F.array(*[F.struct(F.lit(name).alias("check"), (F.col(c) if c else F.lit(None)).cast("string").alias("group_value"))
                       for name, c in RECONCILIATION_CHECKS])
    held = lambda env: F.theta_sketch_agg(F.when(F.col("environment") == env, F.col("loan_id")), log_size)
    daily = rows.select("environment", "loan_id", "day", F.inline(groups)).groupBy("check", "group_value", "day").agg(
        held(PROD).alias("prod"), held(NON_PROD).alias("np"))
    days = rows.select("day").distinct().agg(F.sort_array(F.collect_list("day")).alias("days"))
    # Days without a change of a group belong to the state of the last day with one.
    by_group = Window.partitionBy("check", "group_value").orderBy("day")
    so_far = by_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    united = daily.select("check", "group_value", "day", F.lead("day").over(by_group).alias("until"),
                          *[F.theta_union_agg(c, log_size).over(so_far).alias(c) for c in ("prod", "np")])
    only = lambda a, b: F.theta_sketch_estimate(F.theta_difference(a, b)).cast("long")
    states = united.select("check", "group_value", "day", "until", only("prod", "np").alias("prod_only"), only("np", "prod").alias("np_only"))
    span = F.filter("days", lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    return states.join(F.broadcast(days)).select("check", "group_value", F.explode(span).alias("as_of_date"), "prod_only", "np_only")


ONE_SIDED_LOANS_SQL = """
WITH e AS (SELECT *, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM env_loans WHERE environment IN ('prod', 'np')),
g AS (SELECT 'loan_count' AS "check", NULL::VARCHAR AS group_value, environment, loan_id, day FROM e
      UNION ALL SELECT 'by_state', loan_state, environment, loan_id, day FROM e
      UNION ALL SELECT 'by_status', loan_status, environment, loan_id, day FROM e
      UNION ALL SELECT 'by_servicer', source_servicer, environment, loan_id, day FROM e),
f AS (SELECT "check", group_value, loan_id, min(day) FILTER (environment = 'prod') AS p, min(day) FILTER (environment = 'np') AS n FROM g GROUP BY ALL),
d AS (SELECT DISTINCT day FROM e)
SELECT "check", group_value, day AS as_of_date, count(*) FILTER (p <= day AND (n IS NULL OR n > day)) AS prod_only,
       count(*) FILTER (n <= day AND (p IS NULL OR p > day)) AS np_only
FROM f JOIN d ON day >= least(coalesce(p, n), coalesce(n, p)) GROUP BY ALL
"""


# ---------------------------------------------------------------- runners

def loan_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_status_history_frame(read_table(spark, tables_dir, "loan_tape"))


def payment_status_comparator(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                              year_floor: int = DEFAULT_YEAR_FLOOR) -> DataFrame:
    t = lambda name: read_table(spark, tables_dir, name)
    return payment_status_comparator_frame(t("landed_objects"), t("payment_status"), t("loan_tape"), F.lit(as_of), year_floor)


def portfolio_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_rollforward_frame(read_table(spark, tables_dir, "loan_tape"), read_table(spark, tables_dir, "loan_activity"))


def reconciliation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation_history_frame(read_table(spark, tables_dir, "reconciliation_audit"))


def one_sided_loans_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_sided_loans_estimate_frame(read_table(spark, tables_dir, "env_loans"))
