"""Data controls: environment reconciliation, source freshness, publish gates, file selection.

Listings are rebuilt from storage events (see ``operators.listing``) so the
checks are reproducible for any ``as_of``.  Rule tables (freshness rules) are
configuration, bounded by the number of monitored feeds, and are the only
inputs broadcast here.  Calendar grids (pipelines x days, folders x days) are
built with ``sequence`` + ``explode`` on the data's own bounds, never with a
cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.functions.dates import first_working_day, title_date, utc_date, utc_text, week_start
from servicerlake.functions.paths import file_name, folder
from servicerlake.operators.listing import DELETE, FINALIZE, listing_at
from servicerlake.sinks.parquet import write_text_file
from servicerlake.sources.tables import read_table

PROD, NON_PROD = "prod", "np"
# Reconciliation checks: (check name, grouping column or None for one overall group).
RECONCILIATION_CHECKS = (
    ("loan_count", None),
    ("by_state", "loan_state"),
    ("by_status", "loan_status"),
    ("by_servicer", "source_servicer"),
)
AUDITED_FIELDS = ("loan_state", "loan_status", "source_servicer")
NO_FILE, NO_TIME = "No files found", "N/A"
MARKER_ROOT = "control-markers"
DEFAULT_CUTOFF = dt.time(12, 30)
QUORUM_FILES = 4
CUSTODY_SUFFIX = "_Exceptions_Inventory.xlsx"
DEFAULT_CUSTODY_DAYS = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))


def _max_updated(df: DataFrame) -> Column:
    return df.select(F.max("updated_at")).scalar()


# ---------------------------------------------------------------- environments

def environment_reconciliation_frame(env_loans: DataFrame, as_of: Column) -> DataFrame:
    """Distinct loan counts per environment, overall and per group value, joined by key (not position).

    A loan becomes one row per check and value, with a flag for each environment that has
    it there.  The flags are added up, so no loan is shuffled once per environment, and a
    value that most loans share is spread over all tasks.
    """
    held = F.bit_or(F.when(F.col("environment") == PROD, 1).otherwise(2)).alias("held")
    columns = [c for _, c in RECONCILIATION_CHECKS if c]
    states = env_loans.where(F.col("environment").isin(PROD, NON_PROD) & F.col("loan_id").isNotNull()).select(
        "environment", "loan_id", *columns).distinct()
    groups = F.array(*[
        F.struct(F.lit(name).alias("check"),
                 (F.col(c) if c else F.lit(None)).cast("string").alias("group_value"))
        for name, c in RECONCILIATION_CHECKS])
    loans = states.select("environment", "loan_id", F.inline(groups)).groupBy("check", "group_value", "loan_id").agg(held)
    counts = loans.groupBy("check", "group_value").agg(
        F.count_if(F.col("held").bitwiseAND(F.lit(1)) != 0).alias("prod_loan_count"),
        F.count_if(F.col("held").bitwiseAND(F.lit(2)) != 0).alias("np_loan_count"),
    )
    return counts.withColumn("updated_at", as_of)


def field_audit_frame(env_loans: DataFrame) -> DataFrame:
    """Fields whose production value differs (null-safely) from the non-production value."""
    latest = env_loans.groupBy("environment", "loan_id").agg(
        F.max_by(F.struct(*AUDITED_FIELDS), F.struct("updated_at", *AUDITED_FIELDS)).alias("v"))
    prod = latest.where(F.col("environment") == PROD).select("loan_id", F.col("v").alias("p"))
    np_ = latest.where(F.col("environment") == NON_PROD).select("loan_id", F.col("v").alias("n"))
    pairs = prod.join(np_, "loan_id")
    long = pairs.select("loan_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("loan_field"), F.col(f"p.{f}").alias("loan_info"), F.col(f"n.{f}").alias("tpr"))
        for f in AUDITED_FIELDS])).alias("x")).select("loan_id", "x.*")
    return long.where(~F.col("loan_info").eqNullSafe(F.col("tpr")))


# ---------------------------------------------------------------- freshness

def newest_per_rule(rules: DataFrame, listing: DataFrame) -> DataFrame:
    """Per rule, the listed object of its bucket and prefix with the greatest mtime (ties: smaller name).

    The rule table is configuration (one row per monitored feed), so it is
    broadcast; the join is a hash join on bucket with a prefix condition.
    """
    r = F.broadcast(rules.select("alias", F.col("bucket").alias("_rb"), "prefix", "buffer_days"))
    matched = listing.join(r, (listing["bucket"] == r["_rb"]) & listing["object_name"].startswith(r["prefix"]))
    newest = matched.groupBy("alias").agg(
        F.min_by(F.struct("object_name", "mtime"),
                 F.struct((-F.unix_micros("mtime")).alias("k"), F.col("object_name"))).alias("n"))
    return rules.join(newest, "alias", "left").select(
        "alias", "buffer_days", F.col("n.object_name").alias("latest_object"), F.col("n.mtime").alias("latest_mtime"))


def latest_file_per_prefix_frame(rules: DataFrame, events: DataFrame, as_of: Column) -> DataFrame:
    newest = newest_per_rule(rules, listing_at(events, as_of))
    return newest.select("alias", "latest_object", "latest_mtime")


def source_freshness_frame(rules: DataFrame, events: DataFrame, as_of: Column) -> DataFrame:
    """Rules whose newest file is older than their buffer, or that have no file at all."""
    newest = newest_per_rule(rules, listing_at(events, as_of))
    limit = F.date_sub(utc_date(as_of), F.col("buffer_days"))
    stale = F.col("latest_mtime").isNull() | (utc_date(F.col("latest_mtime")) < limit)
    return newest.where(stale).select(
        F.col("alias").alias("servicers"), "buffer_days",
        F.coalesce(file_name(F.col("latest_object")), F.lit(NO_FILE)).alias("latest_file"),
        F.coalesce(F.date_format(utc_date(F.col("latest_mtime")), "yyyy-MM-dd"), F.lit(NO_TIME))
        .alias("last_modified_time"))


def stale_marker_name(day: Column, pipeline: Column) -> Column:
    """Object name of the marker that holds back a pipeline's reports for a day."""
    return F.concat(F.lit(MARKER_ROOT + "/"), F.date_format(day, "yyyy-MM-dd"), F.lit("/"), pipeline,
                    F.lit("_stale_sources.log"))


def write_stale_marker(stale: DataFrame, root: str, pipeline: str, as_of: dt.date, push_log: bool = True) -> bool:
    """Write the stale-sources marker under ``root`` when ``stale`` has any row; returns whether there are any.

    The marker is one file that lists the stale rules, one per line (a few, one
    per monitored feed at most).  Without ``push_log`` nothing is written.
    """
    path = f"{root.rstrip('/')}/{MARKER_ROOT}/{as_of.isoformat()}/{pipeline}_stale_sources.log"
    lines = stale.select(F.concat_ws("\t", "servicers", F.col("buffer_days").cast("string"), "latest_file",
                                     "last_modified_time").alias("value"))
    found = [row["value"] for row in lines.collect()]
    if found and push_log:
        write_text_file(stale.sparkSession, path, "\n".join(found) + "\n")
    return bool(found)


# ---------------------------------------------------------------- publish gate and quorum

def report_publish_gate_frame(run_log: DataFrame, events: DataFrame, cutoff: dt.time = DEFAULT_CUTOFF) -> DataFrame:
    """Per pipeline and day: a run finished at or after the cutoff, and no stale-source marker."""
    runs = run_log.select("pipeline", F.to_date("run_finished_time").alias("day"),
                          (F.hour("run_finished_time") * 3600 + F.minute("run_finished_time") * 60
                           + F.second("run_finished_time")).alias("secs"))
    lo = runs.select(F.min("day")).scalar()
    hi = runs.select(F.max("day")).scalar()
    grid = runs.select("pipeline").distinct().select("pipeline", F.explode(F.sequence(lo, hi)).alias("day"))
    cut = cutoff.hour * 3600 + cutoff.minute * 60 + cutoff.second
    ran = runs.where(F.col("secs") >= cut).select("pipeline", "day").distinct().withColumn("has_run", F.lit(True))
    markers = events.where((F.col("event_type") == FINALIZE) & F.col("object_name").startswith(MARKER_ROOT + "/")) \
        .select(F.col("object_name").alias("marker")).distinct().withColumn("has_marker", F.lit(True))
    out = grid.join(ran, ["pipeline", "day"], "left") \
        .withColumn("marker", stale_marker_name(F.col("day"), F.col("pipeline"))) \
        .join(markers, "marker", "left")
    has_run = F.coalesce("has_run", F.lit(False))
    has_marker = F.coalesce("has_marker", F.lit(False))
    return out.select("pipeline", "day", has_run.alias("has_run"), has_marker.alias("has_marker"),
                      (has_run & ~has_marker).alias("gate_open"))


def feed_batch_quorum_frame(events: DataFrame, quorum: int = QUORUM_FILES) -> DataFrame:
    """Per top folder and Sunday week: distinct files finalized in [Sunday - 3 days, Sunday + 7 days).

    Each event date falls in the windows of at most two Sundays: its own week's
    and, from Thursday on, the next one's; the event is expanded to those.
    """
    fin = events.where((F.col("event_type") == FINALIZE) & F.col("object_name").contains("/"))
    d = utc_date(F.col("updated_at"))
    own = week_start(d)
    weeks = F.array_compact(F.array(own, F.when(F.datediff(d, own) >= 4, F.date_add(own, 7))))
    rows = fin.select(F.substring_index("object_name", "/", 1).alias("folder"), "object_name",
                      F.explode(weeks).alias("week_start"))
    agg = rows.groupBy("folder", "week_start").agg(F.count_distinct("object_name").alias("files"))
    return agg.select("folder", "week_start", "files", (F.col("files") >= quorum).alias("ready"))


# ---------------------------------------------------------------- file selection

def custody_file_selection_frame(events: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Each day's custody inventories: the ones that landed that day, else the two latest of the period.

    The period is the day's month (its year on the 1st of a month).  Each
    candidate is expanded only to the days whose period it belongs to (at
    most a month of days, or twelve month-starts), so the top-2 window is
    partitioned by (folder, day) over a month's files at most.
    """
    cands = (events.where((F.col("event_type") == FINALIZE) & F.col("object_name").startswith("custody/")
                          & F.col("object_name").endswith(CUSTODY_SUFFIX))
             .groupBy("object_name").agg(F.min("updated_at").alias("first_finalize"))
             .select("object_name", folder(F.col("object_name")).alias("folder"),
                     file_name(F.col("object_name")).alias("name"),
                     utc_date(F.col("first_finalize")).alias("landed")))
    new = cands.where(F.col("landed").between(first_day, last_day)).select(
        F.col("landed").alias("day"), "folder", "object_name", F.lit("new").alias("reason"))
    new_days = new.select("day", "folder").distinct()

    month = F.try_to_date(F.substring("name", 1, 6), "yyyyMM")
    year = F.try_to_date(F.substring("name", 1, 4), "yyyy")
    month_days = F.when(month.isNotNull(), F.filter(
        F.sequence(month, F.last_day(month)), lambda x: F.dayofmonth(x) != 1))
    year_days = F.when(year.isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(11)),
                                                     lambda i: F.add_months(year, i)))
    days = F.filter(F.concat(F.coalesce(month_days, F.array().cast("array<date>")),
                             F.coalesce(year_days, F.array().cast("array<date>"))),
                    lambda x: (x >= F.col("landed")) & (x >= first_day) & (x <= last_day))
    eligible = cands.select("folder", "object_name", F.explode(days).alias("day"))
    eligible = eligible.join(new_days, ["day", "folder"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("folder", "day").orderBy(F.col("object_name").desc()))
    fallback = eligible.withColumn("rk", rank).where(F.col("rk") <= 2).select(
        "day", "folder", "object_name", F.lit("fallback").alias("reason"))
    return new.unionByName(fallback)


def source_mtimes(events: DataFrame, prefix: str, as_of: Column) -> DataFrame:
    """Objects under ``prefix`` (not folders) present at ``as_of``, with their last finalize time."""
    upto = events.where(F.col("object_name").startswith(prefix) & ~F.col("object_name").endswith("/")
                        & (F.col("updated_at") <= as_of))
    last = upto.groupBy("object_name").agg(
        F.max_by("event_type", F.struct("updated_at", "event_id")).alias("last_type"),
        F.max(F.when(F.col("event_type") == FINALIZE, F.col("updated_at"))).alias("mtime"))
    return last.where((F.col("last_type") != DELETE) & F.col("mtime").isNotNull()).select("object_name", "mtime")


def recent_file_transfer_frame(sources: DataFrame, destination: DataFrame, as_of: Column) -> DataFrame:
    """Source files modified in the last seven days whose name the destination does not hold."""
    recent = sources.where((F.col("mtime") >= as_of - F.expr("INTERVAL 7 DAYS")) & (F.col("mtime") <= as_of))
    recent = recent.withColumn("file_name", file_name(F.col("object_name")))
    held = destination.select(F.col("file_name")).where(F.col("file_name").isNotNull()).distinct()
    return recent.join(held, "file_name", "left_anti").select("object_name", "file_name", "mtime")


def report_calendar_frame(run_log: DataFrame) -> DataFrame:
    days = run_log.select(F.to_date("run_finished_time").alias("run_date")).distinct()
    fwd = first_working_day(F.col("run_date"))
    return days.select(
        "run_date", F.date_sub("run_date", 7).alias("period_start"), F.date_sub("run_date", 1).alias("period_end"),
        F.date_sub("run_date", 3).alias("short_period_end"), fwd.alias("first_working_day"),
        (F.col("run_date") == fwd).alias("is_first_working_day"), title_date(F.col("run_date")).alias("title"))


# ---------------------------------------------------------------- runners

def environment_reconciliation(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    env = read_table(spark, tables_dir, "env_loans")
    stamp = _max_updated(env) if as_of is None else F.lit(as_of).cast("timestamp")
    return environment_reconciliation_frame(env, stamp)


def append_audit(rows: DataFrame, path: str) -> None:
    """Add reconciliation rows to the audit table, creating it on first use.

    The table is partitioned by the check time (``run_stamp``, UTC
    ``yyyyMMddHHmmss``), so each run adds its own partition and re-running
    the same check time replaces it instead of duplicating it.
    """
    from servicerlake.sinks.parquet import overwrite_partitions
    stamp = F.regexp_replace(utc_text(F.col("updated_at")), "[^0-9]", "")
    overwrite_partitions(rows.withColumn("run_stamp", stamp), path, ("run_stamp",))


def field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_audit_frame(read_table(spark, tables_dir, "env_loans"))


def _events_rules(spark, tables_dir):
    return read_table(spark, tables_dir, "landed_objects"), read_table(spark, tables_dir, "freshness_rules")


def latest_file_per_prefix(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    events, rules = _events_rules(spark, tables_dir)
    stamp = _max_updated(events) if as_of is None else F.lit(as_of).cast("timestamp")
    return latest_file_per_prefix_frame(rules, events, stamp)


def source_freshness_check(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    events, rules = _events_rules(spark, tables_dir)
    stamp = _max_updated(events) if as_of is None else F.lit(as_of).cast("timestamp")
    return source_freshness_frame(rules, events, stamp)


def report_publish_gate(spark: SparkSession, tables_dir: str, cutoff: dt.time = DEFAULT_CUTOFF) -> DataFrame:
    return report_publish_gate_frame(read_table(spark, tables_dir, "run_log"),
                                     read_table(spark, tables_dir, "landed_objects"), cutoff)


def feed_batch_quorum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_batch_quorum_frame(read_table(spark, tables_dir, "landed_objects"))


def custody_file_selection(spark: SparkSession, tables_dir: str,
                           first_day: dt.date = DEFAULT_CUSTODY_DAYS[0],
                           last_day: dt.date = DEFAULT_CUSTODY_DAYS[1]) -> DataFrame:
    return custody_file_selection_frame(read_table(spark, tables_dir, "landed_objects"),
                                        F.lit(first_day), F.lit(last_day))


def report_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_calendar_frame(read_table(spark, tables_dir, "run_log"))


# ---------------------------------------------------------------- reference SQL (DuckDB), for tests

ENVIRONMENT_RECONCILIATION_SQL = """
WITH e AS (SELECT * FROM env_loans WHERE environment IN ('prod', 'np')),
g AS (
    SELECT 'loan_count' AS "check", NULL::VARCHAR AS group_value, environment, loan_id FROM e
    UNION ALL SELECT 'by_state', loan_state, environment, loan_id FROM e
    UNION ALL SELECT 'by_status', loan_status, environment, loan_id FROM e
    UNION ALL SELECT 'by_servicer', source_servicer, environment, loan_id FROM e
)
SELECT "check", group_value,
       count(DISTINCT CASE WHEN environment = 'prod' THEN loan_id END) AS prod_loan_count,
       count(DISTINCT CASE WHEN environment = 'np' THEN loan_id END) AS np_loan_count,
       (SELECT max(updated_at) FROM env_loans) AS updated_at
FROM g GROUP BY ALL
"""

FIELD_AUDIT_SQL = """
WITH l AS (SELECT * FROM env_loans QUALIFY row_number() OVER (
             PARTITION BY environment, loan_id
             ORDER BY updated_at DESC, loan_state DESC NULLS LAST, loan_status DESC NULLS LAST,
                      source_servicer DESC NULLS LAST) = 1),
p AS (SELECT * FROM l WHERE environment = 'prod'), n AS (SELECT * FROM l WHERE environment = 'np'),
x AS (
    SELECT p.loan_id, 'loan_state' AS loan_field, p.loan_state AS loan_info, n.loan_state AS tpr FROM p JOIN n USING (loan_id)
    UNION ALL SELECT p.loan_id, 'loan_status', p.loan_status, n.loan_status FROM p JOIN n USING (loan_id)
    UNION ALL SELECT p.loan_id, 'source_servicer', p.source_servicer, n.source_servicer FROM p JOIN n USING (loan_id)
)
SELECT * FROM x WHERE loan_info IS DISTINCT FROM tpr
"""

LISTING_SQL = """(
    SELECT bucket, object_name, updated_at AS mtime FROM landed_objects
    WHERE updated_at <= (SELECT max(updated_at) FROM landed_objects)
    QUALIFY row_number() OVER (PARTITION BY bucket, object_name ORDER BY updated_at DESC, event_id DESC) = 1
        AND event_type <> 'OBJECT_DELETE')"""

NEWEST_PER_RULE_SQL = f"""(
    SELECT r.alias, r.buffer_days, n.object_name AS latest_object, n.mtime AS latest_mtime
    FROM freshness_rules r LEFT JOIN (
        SELECT r.alias, l.object_name, l.mtime FROM freshness_rules r JOIN {LISTING_SQL} l
          ON l.bucket = r.bucket AND starts_with(l.object_name, r.prefix)
        QUALIFY row_number() OVER (PARTITION BY r.alias ORDER BY l.mtime DESC, l.object_name ASC) = 1
    ) n USING (alias))"""

LATEST_FILE_PER_PREFIX_SQL = f"SELECT alias, latest_object, latest_mtime FROM {NEWEST_PER_RULE_SQL}"

SOURCE_FRESHNESS_CHECK_SQL = f"""
SELECT alias AS servicers, buffer_days,
       coalesce(regexp_extract(latest_object, '[^/]*$'), 'No files found') AS latest_file,
       coalesce(strftime(CAST(latest_mtime AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d'), 'N/A') AS last_modified_time
FROM {NEWEST_PER_RULE_SQL}
WHERE latest_mtime IS NULL OR CAST(latest_mtime AT TIME ZONE 'UTC' AS DATE)
      < CAST((SELECT max(updated_at) FROM landed_objects) AT TIME ZONE 'UTC' AS DATE) - buffer_days
"""

REPORT_PUBLISH_GATE_SQL = """
WITH b AS (SELECT min(run_finished_time)::DATE AS lo, max(run_finished_time)::DATE AS hi FROM run_log),
grid AS (SELECT p.pipeline, unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY))::DATE AS day
         FROM (SELECT DISTINCT pipeline FROM run_log) p, b),
r AS (SELECT DISTINCT pipeline, run_finished_time::DATE AS day FROM run_log
      WHERE run_finished_time::TIME >= TIME '12:30:00'),
m AS (SELECT DISTINCT object_name FROM landed_objects WHERE event_type = 'OBJECT_FINALIZE'),
x AS (
    SELECT g.pipeline, g.day, r.day IS NOT NULL AS has_run, m.object_name IS NOT NULL AS has_marker
    FROM grid g LEFT JOIN r ON r.pipeline = g.pipeline AND r.day = g.day
    LEFT JOIN m ON m.object_name = 'control-markers/' || strftime(g.day, '%Y-%m-%d') || '/'
                                   || g.pipeline || '_stale_sources.log'
)
SELECT pipeline, day, has_run, has_marker, has_run AND NOT has_marker AS gate_open FROM x
"""

FEED_BATCH_QUORUM_SQL = """
WITH f AS (SELECT split_part(object_name, '/', 1) AS folder, object_name,
                  CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS d FROM landed_objects
           WHERE event_type = 'OBJECT_FINALIZE' AND contains(object_name, '/')),
s AS (SELECT DISTINCT (d - CAST(dayofweek(d) AS INTEGER))::DATE AS s FROM f
      UNION SELECT DISTINCT (d - CAST(dayofweek(d) AS INTEGER) + 7)::DATE FROM f),
c AS (SELECT f.folder, s.s AS week_start, count(DISTINCT f.object_name) AS files
      FROM s JOIN f ON f.d >= s.s - 3 AND f.d < s.s + 7 GROUP BY ALL)
SELECT folder, week_start, files, files >= 4 AS ready FROM c WHERE files >= 1
"""

CUSTODY_FILE_SELECTION_SQL = """
WITH c AS (
    SELECT object_name, regexp_extract(object_name, '^(.*)/[^/]*$', 1) AS folder,
           regexp_extract(object_name, '[^/]*$') AS name,
           CAST(min(updated_at) AT TIME ZONE 'UTC' AS DATE) AS landed
    FROM landed_objects WHERE event_type = 'OBJECT_FINALIZE' AND starts_with(object_name, 'custody/')
      AND ends_with(object_name, '_Exceptions_Inventory.xlsx') GROUP BY object_name
),
days AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day),
fd AS (SELECT DISTINCT folder, day FROM (SELECT DISTINCT folder FROM c), days),
new AS (SELECT landed AS day, folder, object_name, 'new' AS reason FROM c
        WHERE landed BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'),
fb AS (
    SELECT fd.day, fd.folder, c.object_name, 'fallback' AS reason FROM fd JOIN c ON c.folder = fd.folder
    WHERE c.landed <= fd.day
      AND starts_with(c.name, CASE WHEN day(fd.day) = 1 THEN strftime(fd.day, '%Y') ELSE strftime(fd.day, '%Y%m') END)
      AND NOT EXISTS (SELECT 1 FROM new WHERE new.day = fd.day AND new.folder = fd.folder)
    QUALIFY row_number() OVER (PARTITION BY fd.folder, fd.day ORDER BY c.object_name DESC) <= 2
)
SELECT * FROM new UNION ALL SELECT * FROM fb
"""

REPORT_CALENDAR_SQL = """
WITH d AS (SELECT DISTINCT run_finished_time::DATE AS run_date FROM run_log),
f AS (SELECT *, date_trunc('month', run_date)::DATE AS m FROM d),
w AS (SELECT *, CASE WHEN dayofweek(m) = 6 THEN m + 2 WHEN dayofweek(m) = 0 THEN m + 1 ELSE m END::DATE AS fwd FROM f)
SELECT run_date, (run_date - 7)::DATE AS period_start, (run_date - 1)::DATE AS period_end,
       (run_date - 3)::DATE AS short_period_end, fwd AS first_working_day, run_date = fwd AS is_first_working_day,
       strftime(run_date, '%B') || ' ' || day(run_date) ||
       CASE WHEN day(run_date) IN (11, 12, 13) THEN 'th' WHEN day(run_date) % 10 = 1 THEN 'st'
            WHEN day(run_date) % 10 = 2 THEN 'nd' WHEN day(run_date) % 10 = 3 THEN 'rd' ELSE 'th' END
       || ', ' || year(run_date) AS title
FROM w
"""


def write_field_audit(differences: DataFrame, root: str, max_rows: int = 500_000) -> DataFrame:
    """The differences as an unstyled workbook sheet 'Field Audit' (split into parts beyond ``max_rows``)."""
    from servicerlake.sinks.workbook import workbooks_per_key, write_workbooks
    keyed = differences.withColumn("key", F.lit("field_audit"))
    books = workbooks_per_key(keyed, "key", lambda f: [("Field Audit", f.drop(columns=["key"]))],
                              ["loan_id", "loan_field"], max_rows)
    return write_workbooks(books, root)


# ---------------------------------------------------------------- environment counts over time

def environment_count_history_frame(env_loans: DataFrame) -> DataFrame:
    """Per UTC day with any update: distinct loans each environment has held so far, their gap and daily change.

    A loan counts from the UTC date of its first row in an environment.  The
    first-appearance dates are one partial aggregate; the running counts are a
    window over days (one row per day), so the cost grows with rows, not with
    days times loans.
    """
    rows = env_loans.where(F.col("environment").isin(PROD, NON_PROD))
    first = rows.groupBy("environment", "loan_id").agg(utc_date(F.min("updated_at")).alias("day"))
    new = first.groupBy("day").agg(
        F.count(F.when(F.col("environment") == PROD, F.lit(1))).alias("new_prod"),
        F.count(F.when(F.col("environment") == NON_PROD, F.lit(1))).alias("new_np"))
    days = rows.select(utc_date(F.col("updated_at")).alias("day")).distinct()
    by_day = days.join(new, "day", "left").na.fill(0, ["new_prod", "new_np"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = by_day.select(
        "day", F.sum("new_prod").over(running).alias("prod_loan_count"),
        F.sum("new_np").over(running).alias("np_loan_count"), F.col("new_prod").alias("prod_change"),
        F.col("new_np").alias("np_change"))
    return out.withColumn("gap", F.col("prod_loan_count") - F.col("np_loan_count"))


def environment_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return environment_count_history_frame(read_table(spark, tables_dir, "env_loans"))


ENVIRONMENT_COUNT_HISTORY_SQL = """
WITH r AS (SELECT * FROM env_loans WHERE environment IN ('prod', 'np')),
f AS (SELECT environment, loan_id, CAST(min(updated_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM r GROUP BY ALL),
n AS (SELECT day, count(*) FILTER (WHERE environment = 'prod') AS new_prod,
             count(*) FILTER (WHERE environment = 'np') AS new_np FROM f GROUP BY day),
d AS (SELECT DISTINCT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM r),
b AS (SELECT d.day, coalesce(n.new_prod, 0) AS new_prod, coalesce(n.new_np, 0) AS new_np FROM d LEFT JOIN n USING (day))
SELECT day, sum(new_prod) OVER w AS prod_loan_count, sum(new_np) OVER w AS np_loan_count,
       new_prod AS prod_change, new_np AS np_change,
       sum(new_prod) OVER w - sum(new_np) OVER w AS gap
FROM b WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def reconciliation_changes_frame(audit: DataFrame) -> DataFrame:
    """Each stored reconciliation row with the counts of the previous run of the same check and group.

    ``audit`` is the table written by ``append_audit``.  Runs are ordered by
    their stamp (one row per run, so the ordering window is small); a group
    absent from the previous run has null previous counts and changes.
    """
    order = audit.select("run_stamp").distinct().select(
        "run_stamp", F.lag("run_stamp").over(Window.orderBy("run_stamp")).alias("prev_stamp"))
    cur = audit.join(F.broadcast(order), "run_stamp")
    prior = audit.select(F.col("run_stamp").alias("p_stamp"), F.col("check").alias("p_check"),
                         F.col("group_value").alias("p_group"), F.col("prod_loan_count").alias("prev_prod"),
                         F.col("np_loan_count").alias("prev_np"))
    cond = ((cur["prev_stamp"] == prior["p_stamp"]) & (cur["check"] == prior["p_check"])
            & cur["group_value"].eqNullSafe(prior["p_group"]))
    joined = cur.join(prior, cond, "left")
    return joined.select(
        "run_stamp", "check", "group_value", "prod_loan_count", "np_loan_count", "prev_prod", "prev_np",
        (F.col("prod_loan_count") - F.col("prev_prod")).alias("prod_change"),
        (F.col("np_loan_count") - F.col("prev_np")).alias("np_change"))
