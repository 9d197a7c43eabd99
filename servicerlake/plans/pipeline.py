"""Pipeline analytics over the weekly warehouse snapshot ``loan_tape``.

``loan_tape`` holds one row per loan and Friday snapshot; some rows were
loaded twice (same ``record_id``, identical row).  Snapshot reports read one
``as_of_date`` - the filter reaches the Parquet scan as a pushed predicate -
and remove copies on the surviving rows only.  Totals come from ``rollup`` /
``cube`` so that real null keys stay distinct from total rows, and shares are
windows over the small aggregate, never over detail rows.

When no ``as_of_date`` is given, the latest snapshot is used, found with a
scalar subquery (a max over one column), not by collecting to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.functions.dates import title_date
from servicerlake.functions.money import format_money, format_percent
from servicerlake.operators.dedupe import drop_reloaded, latest_row
from servicerlake.sinks.delimited import write_delimited_file, write_delimited_files
from servicerlake.sources.tables import read_table

PRE_CLOSE = "pre_close"
POST_CLOSE = "post_close"


def latest_snapshot_date(tape: DataFrame) -> Column:
    """The greatest ``as_of_date`` of the tape, as a scalar subquery."""
    return tape.select(F.max("as_of_date")).scalar()


def snapshot(tape: DataFrame, as_of_date: dt.date | Column | None) -> DataFrame:
    """Rows of one snapshot date (the latest when ``as_of_date`` is None); copies are still in.

    Each report removes reloaded copies itself, on just the columns it reads,
    so the scan stays pruned to those columns.
    """
    if as_of_date is None:
        day = latest_snapshot_date(tape)
    elif isinstance(as_of_date, Column):
        day = as_of_date
    else:
        day = F.lit(as_of_date)
    return tape.where(F.col("as_of_date") == day)


def distinct_records(snap: DataFrame, *columns: str) -> DataFrame:
    """The snapshot's ``columns`` with reloaded copies (same ``record_id``) removed."""
    return drop_reloaded(snap.select("record_id", *columns), ["record_id"])


def clean_originator(c: Column) -> Column:
    """Originator names differ only by case and outer spaces in the tape."""
    return F.upper(F.trim(c))


def _total_share(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy())


# ---------------------------------------------------------------- frames

def distinct_loan_counts_frame(tape: DataFrame) -> DataFrame:
    return tape.groupBy("as_of_date", "stage", "loan_status").agg(
        F.count_distinct("loan_number").alias("loans"))


def approx_distinct_loans_frame(tape: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct loans per month and originator (mergeable, bounded memory)."""
    return tape.groupBy(F.trunc("as_of_date", "month").alias("month"), "originator").agg(
        F.approx_count_distinct("loan_number", relative_sd).cast("double").alias("approx_loans"))


def distinct_loan_sketches_frame(tape: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Mergeable HyperLogLog sketches of distinct loans per month and originator.

    Stored sketches can be rolled up to quarters, years or all originators
    with ``rollup_loan_sketches`` without reading the detail rows again.
    """
    return tape.groupBy(F.trunc("as_of_date", "month").alias("month"), "originator").agg(
        F.hll_sketch_agg("loan_number", lg_config_k).alias("sketch"))


def rollup_loan_sketches(sketches: DataFrame, *keys: Column | str) -> DataFrame:
    """Union sketches over ``keys`` and estimate distinct loans for each group."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch")).withColumn(
        "approx_loans", F.hll_sketch_estimate("sketch").cast("double")).drop("sketch")


def channel_percent_frame(snap: DataFrame) -> DataFrame:
    """Percent of pre-close balance by channel; null channels count in the total only."""
    rows = distinct_records(snap, "stage", "channel", "current_upb")
    rows = rows.where((F.col("stage") == PRE_CLOSE) & F.col("current_upb").isNotNull())
    agg = rows.groupBy("channel").agg(F.sum("current_upb").alias("s"))
    total = _total_share(F.col("s"))
    return agg.select("channel", F.when(total != 0, F.bround(F.col("s") * 100 / total, 2)).alias("pct_upb")) \
        .where(F.col("channel").isNotNull())


def combined_channel_share_frame(snap: DataFrame) -> DataFrame:
    rows = distinct_records(snap, "channel", "current_upb")
    rows = rows.where(F.col("channel").isNotNull() & F.col("current_upb").isNotNull())
    agg = rows.groupBy("channel").agg(F.sum("current_upb").alias("s"))
    total = _total_share(F.col("s"))
    return agg.select("channel", F.when(total != 0, F.bround(F.col("s") * 100 / total, 2)).alias("pct_upb"))


def day_over_day_balance_frame(tape: DataFrame, as_of_date: Column) -> DataFrame:
    """Balance by originator today and on the previous snapshot, per stage and for both stages."""
    prior = tape.where(F.col("as_of_date") < as_of_date).select(F.max("as_of_date")).scalar()
    rows = distinct_records(tape.where((F.col("as_of_date") == as_of_date) | (F.col("as_of_date") == prior)),
                            "as_of_date", "stage", "originator", "current_upb")
    rows = rows.select(
        F.explode(F.array(F.col("stage"), F.lit("all"))).alias("stage"),
        clean_originator(F.col("originator")).alias("originator"),
        F.when(F.col("as_of_date") == as_of_date, F.coalesce("current_upb", F.lit(0.0))).otherwise(0.0).alias("t"),
        F.when(F.col("as_of_date") == prior, F.coalesce("current_upb", F.lit(0.0))).otherwise(0.0).alias("p"),
    )
    agg = rows.rollup("stage", "originator").agg(
        F.sum("t").alias("balance_today"), F.sum("p").alias("balance_prior"),
        F.grouping("stage").alias("gs"), F.grouping("originator").alias("go"))
    out = agg.where(F.col("gs") == 0).select(
        "stage", "originator", (F.col("go") == 1).alias("is_total"), "balance_today", "balance_prior")
    # Every stage has its total row, at zero when the stage has no rows on either date.
    stages = tape.sparkSession.createDataFrame([(s,) for s in (PRE_CLOSE, POST_CLOSE, "all")], "stage string")
    missing = stages.join(out.where(F.col("is_total")).select("stage"), "stage", "left_anti").select(
        "stage", F.lit(None).cast("string").alias("originator"), F.lit(True).alias("is_total"),
        F.lit(0.0).alias("balance_today"), F.lit(0.0).alias("balance_prior"))
    return out.unionByName(missing).withColumn("change", F.col("balance_today") - F.col("balance_prior"))


def originator_product_crosstab_frame(snap: DataFrame) -> DataFrame:
    rows = distinct_records(snap, "originator", "product_type", "loan_number", "current_upb").select(
        clean_originator(F.col("originator")).alias("originator"), "product_type", "loan_number",
        F.coalesce("current_upb", F.lit(0.0)).alias("upb"))
    agg = rows.cube("originator", "product_type").agg(
        F.count_distinct("loan_number").alias("loans"), F.sum("upb").alias("balance"),
        F.grouping("originator").alias("go"), F.grouping("product_type").alias("gp"))
    return agg.select("originator", "product_type", (F.col("go") == 1).alias("all_originators"),
                      (F.col("gp") == 1).alias("all_products"), "loans", "balance")


def status_summary_frame(snap: DataFrame) -> DataFrame:
    rows = distinct_records(snap, "loan_status", "loan_number", "current_upb").select(
        "loan_status", "loan_number", F.coalesce("current_upb", F.lit(0.0)).alias("upb"))
    agg = rows.rollup("loan_status").agg(
        F.count_distinct("loan_number").alias("loans"), F.sum("upb").alias("balance"),
        F.grouping("loan_status").alias("g"))
    total = F.max(F.when(F.col("g") == 1, F.col("balance"))).over(Window.partitionBy())
    return agg.select("loan_status", (F.col("g") == 1).alias("is_total"), "loans", "balance",
                      F.when(total != 0, F.col("balance") * 100 / total).alias("share"))


def delinquency_bucket(days_late: Column) -> Column:
    return (F.when(days_late < 30, F.lit("current")).when(days_late < 60, F.lit("30-59"))
            .when(days_late < 90, F.lit("60-89")).otherwise(F.lit("90+")))


def originator_performance_frame(snap: DataFrame) -> DataFrame:
    rows = distinct_records(snap, "stage", "days_late", "originator", "loan_number", "current_upb")
    rows = rows.where((F.col("stage") == POST_CLOSE) & F.col("days_late").isNotNull())
    return rows.groupBy(clean_originator(F.col("originator")).alias("originator"),
                        delinquency_bucket(F.col("days_late")).alias("bucket")).agg(
        F.count_distinct("loan_number").alias("loans"),
        F.sum(F.coalesce("current_upb", F.lit(0.0))).alias("balance"))


def formatted_loan_tape_frame(snap: DataFrame) -> DataFrame:
    """Delivery extract: one row per loan (greatest record id), money, percent and dates as text."""
    cols = ("loan_number", "originator", "product_type", "state", "loan_status", "current_upb", "original_balance",
            "gross_coupon", "ltv", "purchase_date", "maturity_date")
    loans = latest_row(snap.select("record_id", *cols), ["loan_number"], ["record_id"])
    return loans.select(
        "loan_number",
        F.trim("originator").alias("originator"),
        F.col("product_type").alias("product"),
        F.upper(F.trim("state")).alias("state"),
        F.col("loan_status").alias("status"),
        format_money(F.col("current_upb")).alias("current_upb"),
        format_money(F.col("original_balance")).alias("original_balance"),
        format_percent(F.col("gross_coupon")).alias("note_rate"),
        format_percent(F.col("ltv")).alias("ltv"),
        F.date_format("purchase_date", "MM-dd-yyyy").alias("purchase_date"),
        F.date_format("maturity_date", "MM-dd-yyyy").alias("maturity_date"),
    )


def latest_loan_rows(tape: DataFrame) -> DataFrame:
    """Each loan once, with attributes from its latest snapshot row (then greatest record id)."""
    return latest_row(tape, ["loan_number"], ["as_of_date", "record_id"])


def purchased_loans_weekly_frame(tape: DataFrame, as_of: Column) -> DataFrame:
    """Loans purchased in the seven days before ``as_of``, with a period title."""
    start, end = F.date_sub(as_of, 7), F.date_sub(as_of, 1)
    qualifying = tape.where(F.col("purchase_date").between(start, end)).select("loan_number").distinct()
    columns = ("loan_number", "as_of_date", "record_id", "originator", "product_type", "state", "purchase_date",
               "original_balance")
    loans = latest_loan_rows(tape.select(*columns).join(qualifying, "loan_number", "left_semi"))
    period = F.concat(title_date(start), F.lit(" - "), title_date(end))
    return loans.select(
        "loan_number", F.trim("originator").alias("originator"), F.col("product_type").alias("product"),
        F.upper(F.trim("state")).alias("state"),
        F.date_format("purchase_date", "MM-dd-yyyy").alias("purchase_date"),
        format_money(F.col("original_balance")).alias("original_balance"), period.alias("period"))


def diligence_split_frame(snap: DataFrame, firms: DataFrame) -> DataFrame:
    """Pending pre-close loans per diligence firm; each listed firm without any gets a marker row."""
    pending = snap.select("record_id", "stage", "dd_firm", "loan_number", "originator", "product_type",
                          "submitted_date").where((F.col("stage") == PRE_CLOSE) & F.col("dd_firm").isNotNull())
    per_loan = latest_row(pending.select("dd_firm", "loan_number", "record_id", "originator", "product_type",
                                         "submitted_date"), ["dd_firm", "loan_number"], ["record_id"])
    rows = per_loan.select(
        "dd_firm", "loan_number", F.coalesce("originator", F.lit("")).alias("originator"),
        F.coalesce("product_type", F.lit("")).alias("product_type"), "submitted_date",
        F.lit("pending").alias("status_note"))
    listed = firms.select(F.col(firms.columns[0]).alias("dd_firm")).where(F.col("dd_firm").isNotNull()).distinct()
    idle = listed.join(rows.select("dd_firm").distinct(), "dd_firm", "left_anti").select(
        "dd_firm", F.lit(None).cast("string").alias("loan_number"), F.lit(None).cast("string").alias("originator"),
        F.lit(None).cast("string").alias("product_type"), F.lit(None).cast("date").alias("submitted_date"),
        F.lit("no pending loans").alias("status_note"))
    return rows.unionByName(idle)


def write_firm_extracts(extracts: DataFrame, root: str) -> None:
    """One delimited file with a header per diligence firm, ``root/<firm>.csv``."""
    write_delimited_files(extracts, root, "dd_firm")


def write_delimited_extract(df: DataFrame, path: str) -> None:
    """One delimited file with a header at exactly ``path``."""
    write_delimited_file(df, path)


# ---------------------------------------------------------------- runners

def _tape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_tape")


def distinct_loan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_loan_counts_frame(_tape(spark, tables_dir))


def approx_distinct_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_loans_frame(_tape(spark, tables_dir))


def channel_percent(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    return channel_percent_frame(snapshot(_tape(spark, tables_dir), as_of_date))


def combined_channel_share(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    return combined_channel_share_frame(snapshot(_tape(spark, tables_dir), as_of_date))


def day_over_day_balance(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    tape = _tape(spark, tables_dir)
    day = latest_snapshot_date(tape) if as_of_date is None else F.lit(as_of_date)
    return day_over_day_balance_frame(tape, day)


def originator_product_crosstab(spark: SparkSession, tables_dir: str,
                                as_of_date: dt.date | None = None) -> DataFrame:
    return originator_product_crosstab_frame(snapshot(_tape(spark, tables_dir), as_of_date))


def status_summary(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    return status_summary_frame(snapshot(_tape(spark, tables_dir), as_of_date))


def originator_performance(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    return originator_performance_frame(snapshot(_tape(spark, tables_dir), as_of_date))


def formatted_loan_tape(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    return formatted_loan_tape_frame(snapshot(_tape(spark, tables_dir), as_of_date))


def report_day_after_snapshot(tape: DataFrame) -> Column:
    """Default report date: the day after the latest snapshot."""
    return F.date_add(latest_snapshot_date(tape), 1)


def purchased_loans_weekly(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    tape = _tape(spark, tables_dir)
    day = report_day_after_snapshot(tape) if as_of is None else F.lit(as_of)
    return purchased_loans_weekly_frame(tape, day)


def diligence_split_extracts(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None,
                             firms: DataFrame | None = None) -> DataFrame:
    """Firms default to every diligence firm named anywhere in the tape."""
    tape = _tape(spark, tables_dir)
    if firms is None:
        firms = tape.select("dd_firm").where(F.col("dd_firm").isNotNull()).distinct()
    return diligence_split_frame(snapshot(tape, as_of_date), firms)


# ---------------------------------------------------------------- reference SQL (DuckDB), for tests

SNAPSHOT_SQL = """(SELECT DISTINCT ON (record_id) * FROM loan_tape
                   WHERE as_of_date = (SELECT max(as_of_date) FROM loan_tape))"""

DISTINCT_LOAN_COUNTS_SQL = """
SELECT as_of_date, stage, loan_status, count(DISTINCT loan_number) AS loans FROM loan_tape GROUP BY ALL
"""

APPROX_DISTINCT_LOANS_SQL = """
SELECT date_trunc('month', as_of_date)::DATE AS month, originator, count(DISTINCT loan_number)::DOUBLE AS approx_loans
FROM loan_tape GROUP BY ALL
"""

CHANNEL_PERCENT_SQL = f"""
WITH s AS (SELECT * FROM {SNAPSHOT_SQL} WHERE stage = 'pre_close' AND current_upb IS NOT NULL),
t AS (SELECT sum(current_upb) AS total FROM s)
SELECT channel, CASE WHEN t.total <> 0 THEN round_even(100 * sum(current_upb) / t.total, 2) END AS pct_upb
FROM s, t WHERE channel IS NOT NULL GROUP BY channel, t.total
"""

COMBINED_CHANNEL_SHARE_SQL = f"""
WITH s AS (SELECT * FROM {SNAPSHOT_SQL} WHERE channel IS NOT NULL AND current_upb IS NOT NULL),
t AS (SELECT sum(current_upb) AS total FROM s)
SELECT channel, CASE WHEN t.total <> 0 THEN round_even(100 * sum(current_upb) / t.total, 2) END AS pct_upb
FROM s, t GROUP BY channel, t.total
"""

DAY_OVER_DAY_BALANCE_SQL = """
WITH d AS (SELECT max(as_of_date) AS today FROM loan_tape),
p AS (SELECT max(as_of_date) AS prior FROM loan_tape, d WHERE as_of_date < d.today),
r AS (SELECT DISTINCT ON (record_id) l.* FROM loan_tape l, d, p WHERE l.as_of_date IN (d.today, p.prior)),
st AS (SELECT unnest(['pre_close', 'post_close', 'all']) AS stage),
x AS (
    SELECT st.stage, upper(trim(originator)) AS originator,
           CASE WHEN as_of_date = d.today THEN coalesce(current_upb, 0) ELSE 0 END AS t,
           CASE WHEN as_of_date = p.prior THEN coalesce(current_upb, 0) ELSE 0 END AS pr
    FROM r, d, p, st
    WHERE st.stage = r.stage OR st.stage = 'all'
)
SELECT stage, originator, FALSE AS is_total, sum(t) AS balance_today, sum(pr) AS balance_prior,
       sum(t) - sum(pr) AS change FROM x GROUP BY stage, originator
UNION ALL
SELECT st.stage, NULL, TRUE, coalesce(sum(t), 0), coalesce(sum(pr), 0), coalesce(sum(t), 0) - coalesce(sum(pr), 0)
FROM st LEFT JOIN x USING (stage) GROUP BY st.stage
"""

ORIGINATOR_PRODUCT_CROSSTAB_SQL = f"""
WITH s AS (SELECT upper(trim(originator)) AS originator, product_type, loan_number,
                  coalesce(current_upb, 0) AS upb FROM {SNAPSHOT_SQL})
SELECT originator, product_type, FALSE AS all_originators, FALSE AS all_products,
       count(DISTINCT loan_number) AS loans, sum(upb) AS balance FROM s GROUP BY originator, product_type
UNION ALL
SELECT originator, NULL, FALSE, TRUE, count(DISTINCT loan_number), sum(upb) FROM s GROUP BY originator
UNION ALL
SELECT NULL, product_type, TRUE, FALSE, count(DISTINCT loan_number), sum(upb) FROM s GROUP BY product_type
UNION ALL
SELECT NULL, NULL, TRUE, TRUE, count(DISTINCT loan_number), sum(upb) FROM s
"""

STATUS_SUMMARY_SQL = f"""
WITH s AS (SELECT * FROM {SNAPSHOT_SQL}),
t AS (SELECT sum(coalesce(current_upb, 0)) AS total FROM s)
SELECT loan_status, FALSE AS is_total, count(DISTINCT loan_number) AS loans,
       sum(coalesce(current_upb, 0)) AS balance,
       CASE WHEN t.total <> 0 THEN 100 * sum(coalesce(current_upb, 0)) / t.total END AS share
FROM s, t GROUP BY loan_status, t.total
UNION ALL
SELECT NULL, TRUE, count(DISTINCT loan_number), sum(coalesce(current_upb, 0)),
       CASE WHEN sum(coalesce(current_upb, 0)) <> 0 THEN 100.0 END FROM s
"""

ORIGINATOR_PERFORMANCE_SQL = f"""
SELECT upper(trim(originator)) AS originator,
       CASE WHEN days_late < 30 THEN 'current' WHEN days_late < 60 THEN '30-59'
            WHEN days_late < 90 THEN '60-89' ELSE '90+' END AS bucket,
       count(DISTINCT loan_number) AS loans, sum(coalesce(current_upb, 0)) AS balance
FROM {SNAPSHOT_SQL} WHERE stage = 'post_close' AND days_late IS NOT NULL GROUP BY ALL
"""

FORMATTED_LOAN_TAPE_SQL = f"""
WITH s AS (SELECT * FROM {SNAPSHOT_SQL} QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY record_id DESC) = 1)
SELECT loan_number, trim(originator) AS originator, product_type AS product, upper(trim(state)) AS state,
       loan_status AS status,
       '$' || format('{{:,.2f}}', current_upb) AS current_upb,
       '$' || format('{{:,.2f}}', original_balance) AS original_balance,
       format('{{:,.2f}}', gross_coupon * 100) || '%' AS note_rate,
       format('{{:,.2f}}', ltv * 100) || '%' AS ltv,
       strftime(purchase_date, '%m-%d-%Y') AS purchase_date,
       strftime(maturity_date, '%m-%d-%Y') AS maturity_date
FROM s
"""

_TITLE_SQL = """strftime({d}, '%B') || ' ' || day({d}) ||
    CASE WHEN day({d}) IN (11, 12, 13) THEN 'th' WHEN day({d}) % 10 = 1 THEN 'st'
         WHEN day({d}) % 10 = 2 THEN 'nd' WHEN day({d}) % 10 = 3 THEN 'rd' ELSE 'th' END
    || ', ' || year({d})"""

PURCHASED_LOANS_WEEKLY_SQL = f"""
WITH a AS (SELECT (max(as_of_date) + 1)::DATE AS as_of FROM loan_tape),
q AS (SELECT DISTINCT loan_number FROM loan_tape, a
      WHERE purchase_date BETWEEN (a.as_of - 7)::DATE AND (a.as_of - 1)::DATE),
l AS (SELECT * FROM loan_tape WHERE loan_number IN (SELECT loan_number FROM q)
      QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY as_of_date DESC, record_id DESC) = 1)
SELECT loan_number, trim(originator) AS originator, product_type AS product, upper(trim(state)) AS state,
       strftime(purchase_date, '%m-%d-%Y') AS purchase_date,
       '$' || format('{{:,.2f}}', original_balance) AS original_balance,
       {_TITLE_SQL.format(d="(a.as_of - 7)::DATE")} || ' - ' || {_TITLE_SQL.format(d="(a.as_of - 1)::DATE")} AS period
FROM l, a
"""

DILIGENCE_SPLIT_EXTRACTS_SQL = f"""
WITH s AS (SELECT * FROM {SNAPSHOT_SQL} WHERE stage = 'pre_close' AND dd_firm IS NOT NULL),
p AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY dd_firm, loan_number ORDER BY record_id DESC) = 1),
firms AS (SELECT DISTINCT dd_firm FROM loan_tape WHERE dd_firm IS NOT NULL)
SELECT dd_firm, loan_number, coalesce(originator, '') AS originator, coalesce(product_type, '') AS product_type,
       submitted_date, 'pending' AS status_note FROM p
UNION ALL
SELECT dd_firm, NULL, NULL, NULL, NULL, 'no pending loans' FROM firms
WHERE dd_firm NOT IN (SELECT dd_firm FROM p)
"""


# ---------------------------------------------------------------- per-key workbooks

def _originator_sheets(frame):
    import pandas as pd
    summary = frame.groupby("status", dropna=False).size().reset_index(name="loans")
    return [("Loans", frame), ("Summary", pd.DataFrame(summary))]


def _firm_sheets(frame):
    pending = frame[frame["status_note"] == "pending"]
    return [("Pending", frame), ("Counts", pending.groupby("originator", dropna=False).size()
                                 .reset_index(name="loans"))]


def per_key_workbook_export_frame(snap: DataFrame, firms: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """One unstyled workbook per originator (its loans and a status count) and per diligence firm.

    Returns ``(key_kind, key, part, sheets, rows, content)``.
    """
    from servicerlake.sinks.workbook import workbooks_per_key
    tape = formatted_loan_tape_frame(snap).withColumn("key", clean_originator(F.col("originator")))
    by_originator = workbooks_per_key(tape, "key", _originator_sheets, ["loan_number"], max_rows)
    firm_rows = diligence_split_frame(snap, firms).withColumn("key", F.col("dd_firm")) \
        .withColumn("submitted_date", F.col("submitted_date").cast("string"))
    by_firm = workbooks_per_key(firm_rows, "key", _firm_sheets, ["loan_number"], max_rows)
    return by_originator.select(F.lit("originator").alias("key_kind"), "*").unionByName(
        by_firm.select(F.lit("firm").alias("key_kind"), "*"))


def per_key_workbook_export(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    tape = _tape(spark, tables_dir)
    firms = tape.select("dd_firm").where(F.col("dd_firm").isNotNull()).distinct()
    return per_key_workbook_export_frame(snapshot(tape, as_of_date), firms)


# ---------------------------------------------------------------- pipeline status transitions

FIRST_SEEN = "(new)"


def pipeline_status_transitions_frame(tape: DataFrame) -> DataFrame:
    """Loans moving between pipeline statuses from one weekly snapshot to the next.

    Each loan's status on a snapshot (its row with the greatest record id) is
    compared with its status on the previous snapshot date of the tape; a loan
    absent from that previous snapshot comes from '(new)'.  Only moves and
    arrivals are counted (a loan keeping its status is not a transition).  A
    loan's statuses are compared along its own history, which has one row per
    snapshot, so no task ever holds the statuses of all loans.
    """
    dates = tape.select("as_of_date").distinct()
    prev_date = dates.select("as_of_date", F.lag("as_of_date").over(Window.orderBy("as_of_date"))
                             .alias("prior_date"))
    status = latest_row(tape.select("as_of_date", "loan_number", "record_id", "loan_status"),
                        ["as_of_date", "loan_number"], ["record_id"]).drop("record_id")
    history = Window.partitionBy("loan_number").orderBy("as_of_date")
    before = F.lag(F.struct("as_of_date", "loan_status")).over(history)
    steps = status.withColumn("before", before).join(F.broadcast(prev_date), "as_of_date").where(F.col("prior_date").isNotNull())
    known = F.col("loan_number").isNotNull() & (F.col("before.as_of_date") == F.col("prior_date"))
    moves = steps.select("as_of_date", F.coalesce(F.when(known, F.col("before.loan_status")), F.lit(FIRST_SEEN)).alias("from_status"),
                         F.col("loan_status").alias("to_status"))
    return moves.where(F.col("from_status") != F.col("to_status")).groupBy(
        "as_of_date", "from_status", "to_status").agg(F.count("*").alias("loans"))


def pipeline_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline_status_transitions_frame(_tape(spark, tables_dir))


PIPELINE_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS prior_date
           FROM (SELECT DISTINCT as_of_date FROM loan_tape)),
s AS (SELECT as_of_date, loan_number, arg_max(loan_status, record_id) AS loan_status FROM loan_tape GROUP BY ALL),
m AS (SELECT s.as_of_date, coalesce(p.loan_status, '(new)') AS from_status, s.loan_status AS to_status
      FROM s JOIN d USING (as_of_date)
      LEFT JOIN s p ON p.as_of_date = d.prior_date AND p.loan_number = s.loan_number
      WHERE d.prior_date IS NOT NULL)
SELECT as_of_date, from_status, to_status, count(*) AS loans FROM m WHERE from_status <> to_status GROUP BY ALL
"""
