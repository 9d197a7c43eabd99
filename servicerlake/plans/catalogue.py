"""Ingest driven by a feed table: one row says how the files of a feed are read.

A feed row names the path prefix, how dates are written in the path, the table, the sheet,
the rows above the header, the header rule and the least number of columns.  The plan is
the same for any number of feeds, so adding a feed is adding a row; the table may come from
``FEEDS`` below or from storage.

Plan shape: the landed files meet the feed table by prefix (a broadcast of one row per
feed against one row per file).  The cell grid is then read twice, with all prefixes pushed
into the scans: once for each file's header, once for its data rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.functions.dates import last_date_in, mdy_text
from servicerlake.functions.headers import camel_snake, compact, is_kept, sanitized, snake
from servicerlake.functions.nulls import null_if_token
from servicerlake.functions.paths import strip_copy_suffix, under_prefix
from servicerlake.operators.grid import FILE_KEYS, file_join
from servicerlake.operators.listing import FINALIZE
from servicerlake.plans.ingest import emit_cells, spreadsheet_names
from servicerlake.sinks.uploads import latest_uploads, load_uploads
from servicerlake.sources.tables import read_table

HEADER_RULES = {"sanitized": sanitized, "compact": compact, "camel_snake": camel_snake, "snake": snake, "raw": lambda name: name}
# The file name without its folder, date and extension.
AFTER_DATE = r"[0-9][0-9_]*_([^/]+)\.[^./]*$"
BEFORE_DATE = r"([^/]+)_[0-9]+\.[^./]*$"
PARENT_FOLDER = r"([^/]+)/[^/]*$"
WHOLE_NAME = r"([^/]+)\.[^./]*$"


class Feed(NamedTuple):
    """How to read the files of one feed.

    ``date_form`` is a date pattern such as 'MM.dd.yyyy'; the last place in a path that looks
    like it dates the file.  ``table`` is a name, or a pattern whose first group is the
    name if it has one.  ``contains`` narrows the feed to files whose path has that text in any case.
    Without ``sheet`` the first sheet of a workbook is read.
    """

    feed: str
    prefix: str
    date_form: str
    table: str
    contains: str = ""
    sheet: str | None = None
    skip_rows: int = 0
    drop_columns: int = 0
    header_rule: str = "sanitized"
    min_columns: int = 1
    with_data_date: bool = False


FEED_SCHEMA = ("feed string, prefix string, date_form string, table string, contains string, sheet string, skip_rows int, "
               "drop_columns int, header_rule string, min_columns int, with_data_date boolean")

FEEDS = (
    Feed("servicer_monthly", "svc-monthly/", "M_d_yyyy", AFTER_DATE, header_rule="camel_snake"),
    Feed("merchant_status", "merchant-status/", "yyyyMMdd", "merchant_status"),
    Feed("running_balances", "running-balances/", "MM.dd.yyyy", "running_balances", with_data_date=True),
    Feed("originator_daily", "originator-daily/", "MM dd yyyy", PARENT_FOLDER, with_data_date=True),
    Feed("monthly_expense", "trial-balance/", "MM_dd_yy", "monthly_expense", contains="monthly_expense"),
    Feed("trial_balance", "trial-balance/", "yyyy_MM_dd", "trial_balance"),
    Feed("special_servicing", "special-servicing/", "yyyy-MM-dd", WHOLE_NAME, skip_rows=4, drop_columns=2, with_data_date=True),
    Feed("remittance", "remittance/", "MM.dd.yyyy", "monthly_remittance", sheet="LOAN_LEVEL", with_data_date=True),
    Feed("rate_tracker", "rate-tracker/", "MMM yyyy", "interest_rates"),
    Feed("modifications", "modifications/", "MM.dd.yy", "modifications", sheet="Modifications"),
    Feed("servicer_reports", "servicer-reports/", "MMddyy", BEFORE_DATE, min_columns=4),
    Feed("report_exports", "bi-exports/", "yyyyMMdd", PARENT_FOLDER, header_rule="snake"),
)


def feed_table(spark: SparkSession, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    return spark.createDataFrame([tuple(f) for f in feeds], FEED_SCHEMA)


def _prefixes(feeds: DataFrame) -> Column:
    """Whether ``object_name`` belongs to any feed; the prefixes (one per feed) are written into the plan to reach the scans."""
    found = sorted({r["prefix"] for r in feeds.select("prefix").collect()})
    return under_prefix(F.col("object_name"), *found) if found else F.lit(False)


def feed_files(events: DataFrame, feeds: DataFrame) -> DataFrame:
    """(object_name, rule) of every landed file of a feed; the most specific feed takes a file that several match."""
    path = F.col("object_name")
    files = events.where((F.col("event_type") == FINALIZE) & ~path.endswith("/") & _prefixes(feeds)).select("object_name").distinct()
    rules = F.broadcast(feeds.select(F.struct(*feeds.columns).alias("rule")))
    matched = files.join(rules, path.startswith(F.col("rule.prefix")) & F.lower(path).contains(F.lower("rule.contains")))
    return matched.groupBy("object_name").agg(F.max_by("rule", F.struct(F.length("rule.contains"), F.length("rule.prefix"), "rule.feed")).alias("rule"))


def _column_names(header: Column, rule: Column) -> Column:
    """The repaired name of each column; null for a blank or invalid one and for those left out."""
    repaired = lambda name: F.coalesce(*[F.when(rule["header_rule"] == key, apply(name)) for key, apply in HEADER_RULES.items()])
    return F.transform(spreadsheet_names(header), lambda name, i: F.when(
        (i >= rule["drop_columns"]) & (F.coalesce(F.get(header, i), F.lit("")) != "") & is_kept(name), repaired(name)))


def catalogue_files_frame(rows: DataFrame, events: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every file of a feed with what its header says, and why it is left out, if it is.

    One row per file, or per CSV of an archive: (object_name, member, sheet, feed, table_name, file_date,
    data_date, header_row, names, reject_reason).  The header is the first row that is not skipped.
    Reasons are 'no_rows' (nothing was decoded, or not the feed's sheet), 'bad_date', 'no_data_rows'
    and 'too_few_columns'.
    """
    files = feed_files(events, feeds)
    grid = file_join(rows.where(_prefixes(feeds)), files, ("object_name",))
    below = F.col("row_idx") >= F.col("rule.skip_rows")
    wanted = F.col("rule.sheet").isNull() | F.col("sheet").eqNullSafe(F.col("rule.sheet"))
    # Where the decoder has told the order of sheets, the first one is known; else it is the first by name.
    order = F.min("sheet_pos") if "sheet_pos" in rows.columns else F.lit(0)
    heads = grid.where(wanted).groupBy(*FILE_KEYS).agg(
        F.min_by(F.struct("row_idx", "cells"), F.when(below, F.col("row_idx"))).alias("head"), F.count_if(below).alias("n"), order.alias("order"))
    first = Window.partitionBy("object_name", "member").orderBy("order", "sheet")
    heads = heads.withColumn("place", F.row_number().over(first)).where(F.col("place") == 1)
    found = files.join(heads, "object_name", "left")
    rule, path = F.col("rule"), F.col("object_name")
    named = F.when(rule["table"].contains("("), F.call_function("regexp_extract", path, rule["table"], F.lit(1))).otherwise(rule["table"])
    date = last_date_in(path, rule["date_form"])
    # Without a row below the skipped ones, there is no header.
    found = found.select(path, "member", "sheet", rule["feed"].alias("feed"), strip_copy_suffix(named).alias("table_name"), date.alias("file_date"),
                         F.when(rule["with_data_date"], mdy_text(date)).alias("data_date"), F.when(F.col("n") > 0, F.col("head.row_idx")).alias("header_row"),
                         F.when(F.col("n") > 0, _column_names(F.col("head.cells"), rule)).alias("names"), "n", rule["min_columns"].alias("least"))
    width = F.size(F.filter("names", lambda name: name.isNotNull()))
    reason = (F.when(F.col("n").isNull(), F.lit("no_rows")).when(F.col("file_date").isNull(), F.lit("bad_date"))
              .when(F.col("n") < 2, F.lit("no_data_rows")).when(width < F.col("least"), F.lit("too_few_columns")))
    return found.withColumn("reject_reason", reason).drop("n", "least")


def feed_catalogue_ingest_frame(rows: DataFrame, events: DataFrame, feeds: DataFrame) -> DataFrame:
    """The cells of every accepted file of the feed table: one row per data row and named column."""
    accepted = catalogue_files_frame(rows, events, feeds).where(F.col("reject_reason").isNull()).drop("reject_reason")
    data = file_join(rows.where(_prefixes(feeds)), accepted).where(F.col("row_idx") > F.col("header_row"))
    return emit_cells(data, F.col("names"), ["feed", "table_name", F.col("file_date").alias("ingestion_date"), "data_date", *FILE_KEYS, "row_idx"],
                      null_if_token)


def catalogue_rejects_frame(rows: DataFrame, events: DataFrame, feeds: DataFrame) -> DataFrame:
    return catalogue_files_frame(rows, events, feeds).where(F.col("reject_reason").isNotNull()).select(
        "feed", "object_name", "member", "sheet", "table_name", "file_date", "reject_reason")


def write_catalogue(rows: DataFrame, events: DataFrame, feeds: DataFrame, root: str) -> None:
    """Load the newest upload of every file of the feed table that ``root`` does not hold yet."""
    load_uploads(feed_catalogue_ingest_frame(rows, events, feeds), latest_uploads(events).where(_prefixes(feeds)), root)


def feed_catalogue_ingest(spark: SparkSession, tables_dir: str, feeds: DataFrame | None = None) -> DataFrame:
    return feed_catalogue_ingest_frame(read_table(spark, tables_dir, "sheet_rows"), read_table(spark, tables_dir, "landed_objects"),
                                       feeds or feed_table(spark))
