"""Month-end delinquency of the serviced book.

The servicer drops one payment-status workbook per business day under
``pst/<y>/<m>/<d>/`` (unpadded folders); each row gives a loan's delinquency
bucket (MBA convention) and unpaid balance.  Month-end reporting uses the last
snapshot of every closed month.

Plan shape: the manifest of snapshot files (one row per file) is ranked per
month with a partial ``max`` aggregate; the chosen files (one per month, so
bounded by the calendar) are broadcast into a semi-join against the detail
rows; copies are removed only on the surviving rows; every group and bucket
is computed in a single partial+final hash aggregate after an ``explode`` of
group memberships, and the shares are windows over that small aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.functions.dates import ymd_date
from servicerlake.operators.dedupe import drop_reloaded
from servicerlake.operators.listing import FINALIZE
from servicerlake.operators.materialize import materialize
from servicerlake.sources.tables import read_table

# Delinquency buckets that make up the derived "60+" bucket.
SIXTY_PLUS = ("60-89", "90-119", "120+")
REO = "REO"
LEGACY_HEADER = "MBA-Classification"
# Report groups: the whole book, then products reported on their own (group label, product value).
PRODUCT_GROUPS = (("DSCR", "DSCR"), ("BRIDGE", "Bridge"))

DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_YEAR_FLOOR = 2023


def snapshot_files(landed: DataFrame) -> DataFrame:
    """Payment-status files: ``(object_name, file_date, finalized_at)`` from storage events."""
    parts = F.split(F.col("object_name"), "/")
    return (
        landed.where((F.col("event_type") == FINALIZE) & F.col("object_name").startswith("pst/"))
        .groupBy("object_name")
        .agg(F.max("updated_at").alias("finalized_at"))
        .withColumn("file_date", ymd_date(F.get(parts, 1), F.get(parts, 2), F.get(parts, 3)))
        .where(F.col("file_date").isNotNull())
    )


def month_end_snapshots_frame(landed: DataFrame, as_of: Column, year_floor: int) -> DataFrame:
    """The last snapshot file of each closed month from January of ``year_floor``.

    Greatest folder date wins, then the latest finalize time, then the greater
    name; unpadded folders compare as dates (2024/1/30 beats 2024/1/9).
    """
    files = snapshot_files(landed).withColumn("month", F.trunc("file_date", "month"))
    files = files.where(
        (F.col("month") >= F.make_date(F.lit(year_floor), F.lit(1), F.lit(1)))
        & (F.col("month") < F.trunc(as_of, "month"))
    )
    best = files.groupBy("month").agg(F.max(F.struct("file_date", "finalized_at", "object_name")).alias("b"))
    return best.select(
        "month", F.last_day("month").alias("month_end"),
        F.col("b.file_date").alias("file_date"), F.col("b.object_name").alias("object_name"),
    )


def unprocessed_snapshots_frame(chosen: DataFrame, ledger: DataFrame) -> DataFrame:
    """Chosen month-end files whose name the processing ledger does not hold."""
    done = ledger.select(F.col("file_name").alias("object_name")).where(F.col("object_name").isNotNull())
    return chosen.join(done, "object_name", "left_anti").select("month", "file_date", "object_name")


def _memberships(legacy: Column) -> Column:
    """``(group, mba, upb)`` entries of one detail row.

    Every row counts in Total; rows of modern files also in their product's
    group.  Rows of modern files add zero placeholders (null bucket) for every
    group, so each group of each modern file exists in the aggregate even when
    no loan of that product is present; they carry the derived buckets.
    """
    upb = F.coalesce(F.col("upb_actual_ending"), F.lit(0.0))
    entry = lambda group, mba, amount: F.struct(F.lit(group).alias("group"), mba.cast("string").alias("mba"),
                                                amount.cast("double").alias("upb"))
    groups = [F.lit("Total")] + [lbl for lbl, _ in PRODUCT_GROUPS]
    members = [entry("Total", F.col("mba"), upb)]
    members += [F.when(~legacy & (F.col("product") == value), entry(label, F.col("mba"), upb))
                for label, value in PRODUCT_GROUPS]
    members += [F.when(~legacy, entry(g, F.lit(None), F.lit(0.0))) for g in ["Total", *groups[1:]]]
    return F.filter(F.array(*members), lambda m: m.isNotNull())


def monthly_delinquency_frame(chosen: DataFrame, payment_status: DataFrame) -> DataFrame:
    """Balance and share by bucket for Total, DSCR and BRIDGE from the chosen month-end files.

    One pass: the detail rows are joined to the (broadcast) chosen files,
    de-duplicated, exploded into group memberships and aggregated once; group
    totals and the derived 60+ sums are windows over that small aggregate, and
    one ``explode`` emits the base and derived rows.
    """
    files = F.broadcast(chosen.select(F.col("object_name").alias("file_name"), "month_end", "file_date"))
    rows = payment_status.select("file_name", "row_idx", "mba_header", "product", "mba", "upb_actual_ending")
    rows = drop_reloaded(rows.join(files, "file_name"), ["file_name", "row_idx"])
    legacy = F.col("mba_header") == LEGACY_HEADER
    agg = (
        rows.select("file_name", "month_end", "file_date", legacy.alias("legacy"), F.explode(_memberships(legacy))
                    .alias("m"))
        .groupBy("file_name", "month_end", "file_date", F.col("m.group").alias("group"), F.col("m.mba").alias("mba"))
        .agg(F.sum("m.upb").alias("upb"), F.bool_or("legacy").alias("legacy"))
    )
    by_file = Window.partitionBy("file_name")
    by_group = Window.partitionBy("file_name", "group")
    mba = F.col("mba")
    agg = (agg.withColumn("file_legacy", F.bool_or("legacy").over(by_file))
           .withColumn("group_total", F.sum(F.when(mba.isNotNull(), F.col("upb"))).over(by_group))
           .withColumn("s60", F.sum(F.when(mba.isin(*SIXTY_PLUS), F.col("upb")).otherwise(0.0)).over(by_group))
           .withColumn("s60reo", F.sum(F.when(mba.isin(*SIXTY_PLUS, REO), F.col("upb")).otherwise(0.0))
                       .over(by_group)))
    total = F.col("group_total")
    share = lambda amount: F.when(total != 0, amount * 100 / total)
    derived_share = lambda amount: F.when(F.coalesce(total, F.lit(0.0)) == 0, F.lit(0.0)) \
        .otherwise(amount * 100 / total)
    out = lambda name, amount, pct: F.struct(name.alias("mba"), amount.alias("upb"), pct.alias("pct"))
    emitted = (
        F.when(mba.isNotNull(), F.array(out(mba, F.col("upb"), share(F.col("upb")))))
        .when(~F.col("file_legacy"), F.array(
            out(F.lit("60+"), F.col("s60"), derived_share(F.col("s60"))),
            out(F.lit("60+ & REO"), F.col("s60reo"), derived_share(F.col("s60reo"))),
        ))
    )
    result = agg.select("group", "month_end", "file_date", F.explode(emitted).alias("o"))
    return result.select(
        F.col("o.mba").alias("mba"), F.col("o.upb").alias("upb_actual_ending"), F.col("o.pct").alias("pct_of_upb"),
        F.col("group").alias("product"), F.col("month_end").alias("date_"), "file_date",
    )


def balance_share_legacy_frame(payment_status: DataFrame) -> DataFrame:
    """Per file and bucket: balance and percent of the file's total (book-wide, any product)."""
    rows = drop_reloaded(payment_status.select("file_name", "row_idx", "mba", "upb_actual_ending"),
                         ["file_name", "row_idx"])
    agg = (
        rows.where(F.col("mba").isNotNull())
        .groupBy("file_name", "mba")
        .agg(F.sum(F.coalesce("upb_actual_ending", F.lit(0.0))).alias("upb"))
    )
    total = F.sum("upb").over(Window.partitionBy("file_name"))
    return agg.select("file_name", "mba", "upb",
                      F.when(total != 0, F.col("upb") * 100 / total).alias("pct_of_upb"))


# ---------------------------------------------------------------- runners

def month_end_snapshot_selection(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                                 year_floor: int = DEFAULT_YEAR_FLOOR) -> DataFrame:
    landed = read_table(spark, tables_dir, "landed_objects")
    return month_end_snapshots_frame(landed, F.lit(as_of), year_floor)


def monthly_delinquency(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        year_floor: int = DEFAULT_YEAR_FLOOR) -> DataFrame:
    landed = read_table(spark, tables_dir, "landed_objects")
    pst = read_table(spark, tables_dir, "payment_status")
    chosen = month_end_snapshots_frame(landed, F.lit(as_of), year_floor)
    return monthly_delinquency_frame(chosen, pst)


def balance_share_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_share_legacy_frame(read_table(spark, tables_dir, "payment_status"))


# ---------------------------------------------------------------- reference SQL (DuckDB), for tests

PAYMENT_STATUS_FILES_SQL = """
    SELECT object_name, max(updated_at) AS finalized_at,
           CAST(try_strptime(split_part(object_name, '/', 2) || '-' || split_part(object_name, '/', 3) || '-'
                || split_part(object_name, '/', 4), '%Y-%m-%d') AS DATE) AS file_date
    FROM landed_objects
    WHERE event_type = 'OBJECT_FINALIZE' AND starts_with(object_name, 'pst/')
    GROUP BY object_name
"""

MONTH_END_SNAPSHOTS_SQL = f"""
WITH files AS ({PAYMENT_STATUS_FILES_SQL}),
ranked AS (
    SELECT *, date_trunc('month', file_date)::DATE AS month,
           row_number() OVER (PARTITION BY date_trunc('month', file_date)
                              ORDER BY file_date DESC, finalized_at DESC, object_name DESC) AS rn
    FROM files
    WHERE file_date IS NOT NULL
      AND file_date >= DATE '{DEFAULT_YEAR_FLOOR}-01-01'
      AND date_trunc('month', file_date) < date_trunc('month', DATE '{DEFAULT_AS_OF.isoformat()}')
)
SELECT month, last_day(month) AS month_end, file_date, object_name FROM ranked WHERE rn = 1
"""

MONTHLY_DELINQUENCY_SQL = f"""
WITH chosen AS ({MONTH_END_SNAPSHOTS_SQL}),
rows AS (
    SELECT DISTINCT ON (p.file_name, p.row_idx) p.*, c.month_end, c.file_date
    FROM payment_status p JOIN chosen c ON p.file_name = c.object_name
),
grouped AS (
    SELECT file_name, month_end, file_date, 'Total' AS grp, mba, coalesce(upb_actual_ending, 0) AS upb,
           mba_header = 'MBA-Classification' AS legacy FROM rows
    UNION ALL
    SELECT file_name, month_end, file_date, 'DSCR', mba, coalesce(upb_actual_ending, 0), FALSE FROM rows
    WHERE product = 'DSCR' AND mba_header <> 'MBA-Classification'
    UNION ALL
    SELECT file_name, month_end, file_date, 'BRIDGE', mba, coalesce(upb_actual_ending, 0), FALSE FROM rows
    WHERE product = 'Bridge' AND mba_header <> 'MBA-Classification'
),
base AS (
    SELECT file_name, month_end, file_date, grp, mba, sum(upb) AS upb FROM grouped
    WHERE mba IS NOT NULL GROUP BY ALL
),
totals AS (SELECT file_name, grp, sum(upb) AS total FROM base GROUP BY ALL),
modern AS (
    SELECT DISTINCT file_name, month_end, file_date FROM rows
    WHERE file_name NOT IN (SELECT file_name FROM rows WHERE mba_header = 'MBA-Classification')
),
derived AS (
    SELECT m.file_name, m.month_end, m.file_date, g.grp, d.mba,
           coalesce((SELECT sum(b.upb) FROM base b WHERE b.file_name = m.file_name AND b.grp = g.grp
                     AND (b.mba IN ('60-89', '90-119', '120+') OR (d.mba = '60+ & REO' AND b.mba = 'REO'))), 0) AS upb
    FROM modern m, (VALUES ('Total'), ('DSCR'), ('BRIDGE')) g(grp), (VALUES ('60+'), ('60+ & REO')) d(mba)
)
SELECT b.mba, b.upb AS upb_actual_ending, CASE WHEN t.total <> 0 THEN 100 * b.upb / t.total END AS pct_of_upb,
       b.grp AS product, b.month_end AS date_, b.file_date
FROM base b JOIN totals t USING (file_name, grp)
UNION ALL
SELECT d.mba, d.upb, CASE WHEN coalesce(t.total, 0) = 0 THEN 0 ELSE 100 * d.upb / t.total END,
       d.grp, d.month_end, d.file_date
FROM derived d LEFT JOIN totals t USING (file_name, grp)
"""

BALANCE_SHARE_LEGACY_SQL = """
WITH rows AS (SELECT DISTINCT ON (file_name, row_idx) * FROM payment_status),
agg AS (
    SELECT file_name, mba, sum(coalesce(upb_actual_ending, 0)) AS upb FROM rows
    WHERE mba IS NOT NULL GROUP BY ALL
)
SELECT file_name, mba, upb,
       CASE WHEN sum(upb) OVER (PARTITION BY file_name) <> 0
            THEN 100 * upb / sum(upb) OVER (PARTITION BY file_name) END AS pct_of_upb
FROM agg
"""


# ---------------------------------------------------------------- incremental run with a processing ledger

LEDGER_SCHEMA = "file_name string, is_processed boolean, uploaded_at timestamp"


def run_month_end_delinquency(spark: SparkSession, landed: DataFrame, payment_status: DataFrame, out_path: str,
                              ledger_path: str, as_of: dt.date = DEFAULT_AS_OF,
                              year_floor: int = DEFAULT_YEAR_FLOOR) -> int:
    """Process the closed months' last snapshots that the ledger has not recorded yet.

    The whole manifest is ranked first, so a late mid-month file can never
    pass for a month's last one.  The ledger records each file with its upload
    time: a file that was uploaded again is processed again and replaces its
    earlier figures.  Output is written partitioned by ``file_date`` (dynamic
    overwrite, so a replay replaces); only after that write, and only if it
    produced rows, are the files appended to the ledger.  A month whose last file
    changes later gets a new ``file_date`` partition; readers take the greatest
    ``file_date`` per ``date_``.  Returns the number of files processed.
    """
    from servicerlake.sinks.parquet import dataset_exists
    uploads = snapshot_files(landed).select("object_name", F.col("finalized_at").alias("uploaded_at"))
    chosen = month_end_snapshots_frame(landed, F.lit(as_of), year_floor).join(uploads, "object_name")
    if dataset_exists(spark, ledger_path):
        # An entry without a time stands for every upload of its file.
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("file_name").isNotNull())
        known = (chosen["object_name"] == ledger["file_name"]) & (ledger["uploaded_at"].isNull() | (ledger["uploaded_at"] >= chosen["uploaded_at"]))
        chosen = chosen.join(ledger, known, "left_anti")
    # One row per month, and a few per month and product below; each is used several times.
    todo = materialize(chosen)
    out = materialize(monthly_delinquency_frame(todo, payment_status))
    if out.isEmpty():
        return 0
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_date") \
        .parquet(out_path)
    files = todo.join(out.select(F.col("date_").alias("month_end"), "file_date").distinct(), ["month_end", "file_date"], "left_semi")
    files.select(F.col("object_name").alias("file_name"), F.lit(True).alias("is_processed"), "uploaded_at").write.mode("append").parquet(ledger_path)
    return files.count()


# ---------------------------------------------------------------- roll rates between month ends

NEW_LOAN, EXITED, UNKNOWN = "new", "exited", "unknown"


def loan_states(chosen: DataFrame, payment_status: DataFrame) -> DataFrame:
    """``(month, loan_number, bucket, upb)`` per chosen month-end file: each loan's row with the greatest row_idx."""
    files = F.broadcast(chosen.select(F.col("object_name").alias("file_name"), "month"))
    rows = payment_status.select("file_name", "row_idx", "loan_number", "mba", "upb_actual_ending").join(files,
                                                                                                     "file_name")
    last = rows.groupBy("month", "loan_number").agg(
        F.max_by(F.struct("mba", "upb_actual_ending"), "row_idx").alias("s"))
    return last.select("month", "loan_number", F.coalesce("s.mba", F.lit(UNKNOWN)).alias("bucket"),
                       F.coalesce("s.upb_actual_ending", F.lit(0.0)).alias("upb"))


def delinquency_roll_rates_frame(chosen: DataFrame, payment_status: DataFrame) -> DataFrame:
    """Loans moving between delinquency buckets from one month-end snapshot to the next.

    Consecutive months are consecutive chosen files (a month without a file is
    skipped over).  A loan only in the later file comes from 'new'; a loan only
    in the earlier one goes to 'exited'; a null bucket is 'unknown'.
    ``roll_rate`` is the share of the from-bucket's loans of the earlier month
    that made this move (null for 'new').
    """
    months = chosen.select("month", F.lag("month").over(Window.orderBy("month")).alias("prior_month"))
    states = loan_states(chosen, payment_status)
    cur = states.join(F.broadcast(months), "month").select(
        "prior_month", F.col("month").alias("to_month"), "loan_number", F.col("bucket").alias("to_bucket"),
        F.col("upb").alias("to_upb")).where(F.col("prior_month").isNotNull())
    prev = states.join(F.broadcast(months.where(F.col("prior_month").isNotNull()).select(
        F.col("prior_month").alias("month"), F.col("month").alias("to_month"))), "month").select(
        F.col("month").alias("prior_month"), "to_month", "loan_number", F.col("bucket").alias("from_bucket"),
        F.col("upb").alias("from_upb"))
    moves = cur.join(prev, ["prior_month", "to_month", "loan_number"], "full_outer").select(
        "to_month", F.coalesce("from_bucket", F.lit(NEW_LOAN)).alias("from_bucket"),
        F.coalesce("to_bucket", F.lit(EXITED)).alias("to_bucket"),
        F.coalesce("from_upb", F.lit(0.0)).alias("from_upb"), F.coalesce("to_upb", F.lit(0.0)).alias("to_upb"))
    agg = moves.groupBy("to_month", "from_bucket", "to_bucket").agg(
        F.count("*").alias("loans"), F.sum("from_upb").alias("prior_upb"), F.sum("to_upb").alias("upb"))
    base = F.sum(F.when(F.col("from_bucket") != NEW_LOAN, F.col("loans"))).over(
        Window.partitionBy("to_month", "from_bucket"))
    return agg.select(F.last_day("to_month").alias("date_"), "from_bucket", "to_bucket", "loans", "prior_upb", "upb",
                      F.when(F.col("from_bucket") != NEW_LOAN, F.col("loans") / base).alias("roll_rate"))


def delinquency_roll_rates(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                           year_floor: int = DEFAULT_YEAR_FLOOR) -> DataFrame:
    landed = read_table(spark, tables_dir, "landed_objects")
    chosen = month_end_snapshots_frame(landed, F.lit(as_of), year_floor)
    return delinquency_roll_rates_frame(chosen, read_table(spark, tables_dir, "payment_status"))


DELINQUENCY_ROLL_RATES_SQL = f"""
WITH chosen AS ({MONTH_END_SNAPSHOTS_SQL}),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS prior_month FROM chosen),
st AS (SELECT c.month, p.loan_number,
              coalesce(arg_max(p.mba, p.row_idx), 'unknown') AS bucket,
              coalesce(arg_max(p.upb_actual_ending, p.row_idx), 0) AS upb
       FROM payment_status p JOIN chosen c ON p.file_name = c.object_name GROUP BY ALL),
cur AS (SELECT m.prior_month, m.month AS to_month, st.loan_number, st.bucket AS to_bucket, st.upb AS to_upb
        FROM st JOIN m USING (month) WHERE m.prior_month IS NOT NULL),
prev AS (SELECT m.prior_month, m.month AS to_month, st.loan_number, st.bucket AS from_bucket, st.upb AS from_upb
         FROM st JOIN m ON st.month = m.prior_month),
mv AS (SELECT coalesce(cur.to_month, prev.to_month) AS to_month, coalesce(from_bucket, 'new') AS from_bucket,
              coalesce(to_bucket, 'exited') AS to_bucket, coalesce(from_upb, 0) AS from_upb, coalesce(to_upb, 0) AS to_upb
       FROM cur FULL OUTER JOIN prev ON cur.prior_month = prev.prior_month AND cur.to_month = prev.to_month
                                    AND cur.loan_number = prev.loan_number),
g AS (SELECT to_month, from_bucket, to_bucket, count(*) AS loans, sum(from_upb) AS prior_upb, sum(to_upb) AS upb
      FROM mv GROUP BY ALL)
SELECT last_day(to_month) AS date_, from_bucket, to_bucket, loans, prior_upb, upb,
       CASE WHEN from_bucket <> 'new'
            THEN loans / sum(CASE WHEN from_bucket <> 'new' THEN loans END) OVER (PARTITION BY to_month, from_bucket)
       END AS roll_rate
FROM g
"""
