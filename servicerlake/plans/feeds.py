"""Whole-landing-zone ingest: every routed file of every feed into one dated long table.

Each feed's plan (``plans.ingest``, ``plans.workbooks``, ``plans.fx``,
``plans.api``) already emits its rows; here they are brought to one shape
``(feed, table_name, ingestion_date, object_name, member, sheet, row_idx,
column_pos, column_name, value)`` and unioned, and every feed's rejects go to
one reject table ``(feed, object_name, detail, reason)``.  The union is a
single plan: Spark scans ``sheet_rows`` once per feed filter, all pushed down
as prefix predicates.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.functions.dates import ymd_date
from servicerlake.functions.headers import compact, snake
from servicerlake.functions.paths import file_name
from servicerlake.operators.grid import FILE_KEYS
from servicerlake.operators.listing import FINALIZE
from servicerlake.operators.materialize import materialize
from servicerlake.plans import api, fx, ingest, landing, workbooks
from servicerlake.plans.ingest import data_rows, emit_cells, files_under, first_row_headers
from servicerlake.sources.tables import read_table

LONG_SCHEMA = (("feed", "string"), ("table_name", "string"), ("ingestion_date", "date"), ("object_name", "string"),
               ("member", "string"), ("sheet", "string"), ("row_idx", "long"), ("column_pos", "int"),
               ("column_name", "string"), ("value", "string"))
REJECT_SCHEMA = (("feed", "string"), ("object_name", "string"), ("detail", "string"), ("reason", "string"))
DEFAULT_RUN_DATE = dt.date(2025, 1, 1)


def conform(df: DataFrame, schema=LONG_SCHEMA, **values: Column) -> DataFrame:
    """Project ``df`` onto ``schema``, taking columns from ``values`` first, then from ``df``, else null."""
    have = set(df.columns)
    cols = []
    for name, t in schema:
        if name in values:
            c = values[name]
        elif name in have:
            c = F.col(name)
        else:
            c = F.lit(None)
        cols.append(c.cast(t).alias(name))
    return df.select(*cols)


def structured_to_long(df: DataFrame, value_cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Typed rows to ``(column_pos, column_name, value)`` entries, values as text."""
    entries = F.array(*[F.struct(F.lit(i + 1).alias("column_pos"), F.lit(c).alias("column_name"),
                                 F.col(c).cast("string").alias("value")) for i, c in enumerate(value_cols)])
    return df.select(*keep, F.inline(entries))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- lender workbooks

# Sheets of a tape workbook that hold the consolidated tape, and of a transaction workbook, in order of preference.
CONSOLIDATED_SHEETS = ("Consolidated", "Consolidated_Tape")
TRANSACTION_SHEETS = ("Transactions",)


def lender_tables_frame(rows: DataFrame, events: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Which table each lender workbook feeds, from which sheet, or why it feeds none.

    Returns ``(object_name, lender, kind, table, sheet, file_date, reason)``.  A
    workbook has one kind; a tape workbook may hold a consolidated tape besides.
    Where no sheet is named for a kind, the first by name is read.  The first
    workbook landed for a table, lender and date wins (ties: the smaller name); a
    workbook without a date in its name is dated by the run, except a buyer's
    payoffs, which need one.
    """
    landed = events.where(F.col("event_type") == FINALIZE).groupBy("object_name").agg(F.min("updated_at").alias("landed"))
    sheets = files_under(rows, "repo/").groupBy("object_name").agg(F.sort_array(F.collect_set("sheet")).alias("sheets"))
    words = F.regexp_extract_all(F.lower(file_name(F.col("object_name"))), F.lit(r"[\p{L}\p{N}]+"), 0)
    aggregate = F.col("kind").isNull() & F.arrays_overlap(words, F.array(F.lit("agg"), F.lit("aggregate"))) \
        & (F.col("reject_reason") != "not_workbook")
    files = landing.lender_file_classification_frame(events).join(landed, "object_name").join(sheets, "object_name", "left") \
        .withColumn("reject_reason", F.when(~F.coalesce(aggregate, F.lit(False)), F.col("reject_reason"))) \
        .withColumn("kind", F.when(F.col("reject_reason").isNull(), F.coalesce("kind", F.lit("aggregate"))))

    def source(table: Column, *preferred: Column) -> Column:
        return F.struct(table.alias("table"), F.coalesce(*preferred).alias("sheet"))

    def present(names: Sequence[str]) -> list[Column]:
        return [F.when(F.array_contains("sheets", n), F.lit(n)) for n in names]

    first = F.get("sheets", F.lit(0))
    tapes = F.array(source(F.lit("tape"), *present(workbooks.TAPE_SHEETS)),
                    source(F.lit("consolidated"), *present(CONSOLIDATED_SHEETS)))
    sources = (F.when(F.col("kind") == "tape", F.filter(tapes, lambda t: (t["table"] == "tape") | t["sheet"].isNotNull()))
               .when(F.col("kind") == "transaction", F.array(source(F.col("kind"), *present(TRANSACTION_SHEETS), first)))
               .otherwise(F.array(source(F.col("kind"), first))))
    undated_payoff = _is_buyer_payoff() & F.col("file_date").isNull()
    tables = files.select("*", F.inline(sources)).withColumn(
        "reason", F.coalesce("reject_reason", F.when(F.coalesce(undated_payoff, F.lit(False)), F.lit("no_date")),
                             F.when(F.col("sheet").isNull(), F.lit("no_sheet")))) \
        .withColumn("file_date", F.coalesce("file_date", F.lit(run_date)))
    # Windows over workbooks, not over their rows.
    order = Window.partitionBy("table", "lender", "file_date").orderBy(F.col("reason").isNotNull(), "landed", "object_name")
    later = F.when(F.row_number().over(order) > 1, F.lit("date_already_landed"))
    return tables.select("object_name", "lender", "kind", "table", "sheet", "file_date",
                         F.coalesce("reason", later).alias("reason"))


def _is_buyer_payoff() -> Column:
    return (F.col("kind") == "payoff") & F.col("lender").isin(*workbooks.PAYOFF_BUYERS)


def lender_tape_ingest_frame(rows: DataFrame, events: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Tape, consolidated, transaction, payoff and aggregate tables of the lender workbooks.

    Payoffs of a buyer are read below their 'Loan Number' header, every other
    sheet below its first row.  Column names are compacted (spaces and dots
    removed, '_' before a leading digit).
    """
    # A few rows per workbook, used by both branches below.
    chosen = materialize(lender_tables_frame(rows, events, run_date).where(F.col("reason").isNull()))
    files = files_under(rows, "repo/")
    heads = first_row_headers(files).join(chosen.where(~F.coalesce(_is_buyer_payoff(), F.lit(False))), ["object_name", "sheet"]) \
        .withColumn("names", F.transform("header", lambda h: compact(h)))
    cells = emit_cells(data_rows(files, heads), F.col("names"), [*FILE_KEYS, "row_idx", "table", "lender", "file_date"])
    payoffs = workbooks.lender_payoff_extract_frame(rows, events, chosen.select("object_name", "lender", "kind", "file_date"))
    payoff_cols = [dst for _, dst in workbooks.PAYOFF_COLUMNS]
    payoff_long = structured_to_long(payoffs, payoff_cols, ["object_name", "row_idx", "lender", "file_date"]) \
        .withColumn("table", F.lit("payoff"))
    return union_all([conform(df, feed=F.lit("lender_workbook"), table_name=F.concat_ws("_", "table", "lender"),
                              ingestion_date=F.col("file_date")) for df in (cells, payoff_long)])


def lender_rejects_frame(rows: DataFrame, events: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Every lender workbook, or table of one, that the ingest leaves out, with the reason."""
    return conform(lender_tables_frame(rows, events, run_date).where(F.col("reason").isNotNull()), REJECT_SCHEMA,
                   feed=F.lit("lender_workbook"), detail=F.col("table"))


# ---------------------------------------------------------------- asset management

def securitization_ingest_frame(rows: DataFrame) -> DataFrame:
    """Exclusion lists, funding balances, and every other sheet as a table named after it."""
    excl = workbooks.securitization_exclusions_frame(rows)
    excl_long = structured_to_long(excl, ["originator_loan_number", "detail"],
                                   ["object_name", "file_date", "block", "row_idx"])
    fund = workbooks.securitization_funding_balance_frame(rows)
    fund_long = structured_to_long(fund, ["securitization_balance", "amount"], ["object_name", "file_date", "row_idx"])
    sheets = files_under(rows, "asset-mgmt/").where(~F.col("sheet").isin("Exclusions", "Funding"))
    heads = first_row_headers(sheets)
    other = emit_cells(data_rows(sheets, heads), F.col("header"), [*FILE_KEYS, "row_idx"])
    date = workbooks.asset_file_date(F.col("object_name"))
    return union_all([
        conform(excl_long, feed=F.lit("asset_management"), sheet=F.lit("Exclusions"),
                table_name=F.concat(F.lit("exclusions_"), F.col("block").cast("string")),
                ingestion_date=F.col("file_date")),
        conform(fund_long, feed=F.lit("asset_management"), sheet=F.lit("Funding"), table_name=F.lit("funding"),
                ingestion_date=F.col("file_date")),
        conform(other, feed=F.lit("asset_management"), table_name=snake(F.col("sheet")), ingestion_date=date),
    ])


# ---------------------------------------------------------------- every feed

def servicer_ingest_all_feeds_frame(events: DataFrame, rows: DataFrame, replies: DataFrame,
                                    payment_status: DataFrame, pages: DataFrame,
                                    run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Every routed landed file of every feed, as one long dated table."""
    routed = events.where(F.col("event_type") == FINALIZE).select(
        "object_name", landing.routed_feed(events).alias("route")).where(F.col("route").isNotNull()) \
        .select("object_name").distinct()
    run = F.lit(run_date)
    parts = F.split(F.col("object_name"), "/")
    pst = payment_status.select(F.col("file_name").alias("object_name"), "row_idx", "mba_header", "loan_number",
                                "product", "mba", "upb_actual_ending")
    pst_long = structured_to_long(pst, ["mba_header", "loan_number", "product", "mba", "upb_actual_ending"],
                                  ["object_name", "row_idx"])
    amounts = [f"{a}_GBP" for a in fx.AMOUNTS]
    sales = structured_to_long(fx.weekly_fx_sales_frame(rows, pages),
                               ["category", *amounts, "rate", "rate_origin", *[f"{a}_USD" for a in fx.AMOUNTS]],
                               ["object_name", "file_date"])
    coupons = structured_to_long(fx.weekly_coupon_rates_frame(rows), ["category", *amounts],
                                 ["object_name", "file_date"])
    landed = union_all([
        conform(ingest.servicer_csv_ingest_frame(rows), feed=landing.feed_of(F.col("object_name"))),
        conform(ingest.database_export_ingest_frame(rows, events), feed=F.lit("database_export")),
        conform(ingest.archive_member_ingest_frame(rows), feed=F.lit("archive"), ingestion_date=F.col("file_date")),
        conform(ingest.property_data_ingest_frame(rows, F.lit(dt.datetime.combine(run_date, dt.time(),
                                                                                  tzinfo=dt.timezone.utc))),
                feed=F.lit("property_data"), ingestion_date=run),
        conform(ingest.custody_inventory_ingest_frame(rows), feed=F.lit("custody"),
                table_name=F.lower(F.col("doc_type"))),
        conform(structured_to_long(ingest.trade_finance_ingest_frame(rows),
                                   ["loan_number", "warehouse_line", "trade_finance_date"], ["object_name", "row_idx"]),
                feed=F.lit("trade_finance"), table_name=F.lit("trade_finance"), ingestion_date=run),
        conform(ingest.insurance_sheet_extract_frame(rows), feed=F.lit("insurance"),
                table_name=F.lit("force_placed_insurance"), sheet=F.lit("Force Placed"), ingestion_date=run),
        lender_tape_ingest_frame(rows, events, run_date),
        securitization_ingest_frame(rows),
        conform(pst_long, feed=F.lit("payment_status"), table_name=F.lit("pst"),
                ingestion_date=ymd_date(F.get(parts, 1), F.get(parts, 2), F.get(parts, 3))),
        conform(sales, feed=F.lit("weekly_sales"), table_name=F.lit("sales_weekly"), sheet=F.lit("Summary"),
                ingestion_date=F.col("file_date")),
        conform(coupons, feed=F.lit("weekly_sales"), table_name=F.lit("wac_weekly"), sheet=F.lit("Summary"),
                ingestion_date=F.col("file_date")),
    ]).join(routed, "object_name", "left_semi")
    records = structured_to_long(api.api_reply_ingest_frame(replies).join(
        replies.select("reply_id", "object_name"), "reply_id"), ["record"],
        ["object_name", "record_pos", "table_name", "file_date"])
    api_long = conform(records, feed=F.lit("api_reply"), row_idx=F.col("record_pos"),
                       ingestion_date=F.col("file_date"))
    return landed.select(*[n for n, _ in LONG_SCHEMA]).unionByName(api_long)


def all_feed_rejects_frame(events: DataFrame, rows: DataFrame, replies: DataFrame) -> DataFrame:
    """One reject table for every feed: files or rows left out, with the reason."""
    # Lender workbooks without a date are dated by the run, so a missing date is no fault there.
    dates = landing.landed_file_dates_frame(events).where(
        F.col("reject_reason").isNotNull() & (F.col("feed") != "lender_workbook"))
    servicer = ingest.servicer_rejects_frame(rows).join(dates.select("object_name"), "object_name", "left_anti")
    arch = ingest.archive_rejects_frame(rows)
    return union_all([
        conform(dates, REJECT_SCHEMA, reason=F.col("reject_reason")),
        conform(servicer, REJECT_SCHEMA, feed=landing.feed_of(F.col("object_name")),
                reason=F.col("reject_reason")),
        conform(arch, REJECT_SCHEMA, feed=F.lit("archive"),
                detail=F.concat_ws("#", F.col("member"), F.col("row_idx").cast("string"))),
        conform(ingest.trade_finance_rejects_frame(rows), REJECT_SCHEMA, feed=F.lit("trade_finance"),
                reason=F.col("reject_reason")),
        conform(workbooks.securitization_funding_failures_frame(rows), REJECT_SCHEMA, feed=F.lit("asset_management"),
                detail=F.col("first_bad_row").cast("string")),
        conform(api.api_reply_failures_frame(replies), REJECT_SCHEMA, feed=F.lit("api_reply"),
                detail=F.col("reply_id").cast("string")),
        lender_rejects_frame(rows, events),
    ])


def write_all_feeds(landed: DataFrame, rejects: DataFrame, root: str, batch: str | None = None) -> None:
    """Add a run's new files to the tables by (feed, table_name, ingestion_date), and its rejects to the reject table.

    Files and rejects of earlier runs stay.  A lender's table of a date belongs to the run that wrote it
    first.  A run that broke off is repeated under its own ``batch`` name.
    """
    from servicerlake.sinks.parquet import dataset_exists, write_batch
    spark, path, batch = landed.sparkSession, f"{root}/tables", batch or uuid.uuid4().hex
    keys = ["feed", "table_name", "ingestion_date"]
    if dataset_exists(spark, path):
        earlier = (F.col("feed") == "lender_workbook") & (F.col("batch").cast("string") != batch)
        # A row per lender, kind and date.
        held = materialize(spark.read.parquet(path).where(earlier).select(*keys).distinct())
        landed = landed.join(held, keys, "left_anti").select(*landed.columns)
    write_batch(landed, path, keys, batch=batch)
    write_batch(rejects, f"{root}/rejects", batch=batch)


# ---------------------------------------------------------------- runners

def lender_tape_ingest(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return lender_tape_ingest_frame(read_table(spark, tables_dir, "sheet_rows"),
                                    read_table(spark, tables_dir, "landed_objects"), run_date)


def securitization_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return securitization_ingest_frame(read_table(spark, tables_dir, "sheet_rows"))


def servicer_ingest_all_feeds(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return servicer_ingest_all_feeds_frame(t("landed_objects"), t("sheet_rows"), t("api_replies"),
                                           t("payment_status"), t("fx_pages"), run_date)
