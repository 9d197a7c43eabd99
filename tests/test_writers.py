"""Replays of the writing jobs: a second run replaces or skips, never duplicates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from servicerlake.plans import controls, fx, ingest, pipeline, portfolio
from servicerlake.sinks.delimited import write_delimited_file, write_delimited_files
from servicerlake.sinks.uploads import current_rows
from servicerlake.sources.tables import read_table


def test_month_end_run_is_replay_safe(spark, tables_dir, tmp_path):
    landed = read_table(spark, tables_dir, "landed_objects")
    pst = read_table(spark, tables_dir, "payment_status")
    out, ledger = str(tmp_path / "out"), str(tmp_path / "ledger")
    first = portfolio.run_month_end_delinquency(spark, landed, pst, out, ledger)
    assert first > 0
    rows = spark.read.parquet(out).count()
    assert portfolio.run_month_end_delinquency(spark, landed, pst, out, ledger) == 0
    assert spark.read.parquet(out).count() == rows
    assert spark.read.parquet(ledger).count() == first
    expected = portfolio.monthly_delinquency(spark, tables_dir).count()
    assert rows == expected


def test_month_end_run_resumes_from_a_partial_ledger(spark, tables_dir, tmp_path):
    landed = read_table(spark, tables_dir, "landed_objects")
    pst = read_table(spark, tables_dir, "payment_status")
    out, ledger = str(tmp_path / "out"), str(tmp_path / "ledger")
    chosen = portfolio.month_end_snapshots_frame(landed, F.lit(portfolio.DEFAULT_AS_OF), portfolio.DEFAULT_YEAR_FLOOR)
    early = chosen.where(F.col("month") < F.lit(dt.date(2024, 1, 1)))
    early.select(F.col("object_name").alias("file_name"), F.lit(True).alias("is_processed")).write.parquet(ledger)
    n = portfolio.run_month_end_delinquency(spark, landed, pst, out, ledger)
    assert n == chosen.count() - early.count()
    assert spark.read.parquet(out).where(F.col("date_") < F.lit(dt.date(2024, 1, 1))).count() == 0


def test_a_month_end_file_uploaded_again_is_processed_again(spark, tmp_path):
    # Made up for the test: one payment-status file, uploaded twice with different balances.
    name, out, ledger = "pst/2024/1/31/PST Report 20240131.xlsx", str(tmp_path / "out"), str(tmp_path / "ledger")
    for hour, balance, processed in ((8, 10.0, 1), (8, 99.0, 0), (9, 25.0, 1)):
        landed = spark.createDataFrame([(name, "OBJECT_FINALIZE", dt.datetime(2024, 2, 1, hour, tzinfo=dt.timezone.utc))],
                                       "object_name string, event_type string, updated_at timestamp")
        rows = spark.createDataFrame([(name, 1, "MBA", "1", "DSCR", "Current", balance)],
                                     "file_name string, row_idx long, mba_header string, loan_number string, product string, mba string, upb_actual_ending double")
        assert portfolio.run_month_end_delinquency(spark, landed, rows, out, ledger) == processed
    current = spark.read.parquet(out).where("product = 'Total' and mba = 'Current'").collect()
    assert [r.upb_actual_ending for r in current] == [25.0]


def test_a_database_export_uploaded_again_replaces_its_rows(spark, tmp_path):
    # Made up for the test.
    name = "dbexport/dbo/loans/loans_1.csv"
    for hour, value in ((1, "old"), (30, "new")):
        events = spark.createDataFrame([(hour, name, "OBJECT_FINALIZE", dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour))],
                                       "event_id long, object_name string, event_type string, updated_at timestamp")
        rows = spark.createDataFrame([(name, None, None, 0, ["a"]), (name, None, None, 1, [value])],
                                     "object_name string, member string, sheet string, row_idx long, cells array<string>")
        ingest.write_database_exports(rows, events, str(tmp_path))
    assert [(r.value, str(r.ingestion_date)) for r in current_rows(spark, str(tmp_path)).collect()] == [("new", "2024-02-02")]


def test_servicer_tables_rerun_adds_nothing(spark, tables_dir, tmp_path):
    rows = read_table(spark, tables_dir, "sheet_rows")
    ingest.write_servicer_tables(rows, str(tmp_path))
    once = spark.read.parquet(str(tmp_path / "tables")).count()
    ingest.write_servicer_tables(rows, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "tables")).count() == once == ingest.servicer_csv_ingest_frame(rows).count()
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert set(r[0] for r in rejects.select("reject_reason").distinct().collect()) <= {
        "bad_date", "no_data_rows", "too_few_columns"}


def test_custody_replay_replaces(spark, tables_dir, tmp_path):
    rows = read_table(spark, tables_dir, "sheet_rows")
    root = str(tmp_path / "custody")
    ingest.write_custody_inventory(rows, root)
    n = spark.read.parquet(root).count()
    ingest.write_custody_inventory(rows, root)
    assert spark.read.parquet(root).count() == n == ingest.custody_inventory_ingest_frame(rows).count()


def test_weekly_fx_tables_replay_replaces(spark, tables_dir, tmp_path):
    rows, pages = read_table(spark, tables_dir, "sheet_rows"), read_table(spark, tables_dir, "fx_pages")
    fx.write_weekly_tables(rows, pages, str(tmp_path))
    fx.write_weekly_tables(rows, pages, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "sales_weekly")).count() == fx.weekly_fx_sales_frame(rows, pages).count()


def test_audit_table_created_then_appended(spark, tables_dir, tmp_path):
    first = controls.environment_reconciliation(spark, tables_dir, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    later = controls.environment_reconciliation(spark, tables_dir, dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc))
    path = str(tmp_path / "audit")
    controls.append_audit(first, path)
    controls.append_audit(first, path)
    assert spark.read.parquet(path).count() == first.count()
    controls.append_audit(later, path)
    audit = spark.read.parquet(path)
    assert audit.count() == 2 * first.count()
    assert sorted(r[0] for r in audit.select("run_stamp").distinct().collect()) == [20250101000000, 20250102000000]


def test_stale_marker_written_only_with_rows(spark, tables_dir, tmp_path):
    stale = controls.source_freshness_check(spark, tables_dir)
    assert controls.write_stale_marker(stale, str(tmp_path), "daily_core", dt.date(2025, 1, 1))
    marker = tmp_path / "control-markers" / "2025-01-01" / "daily_core_stale_sources.log"
    assert marker.exists()
    assert not controls.write_stale_marker(stale.limit(0), str(tmp_path / "none"), "daily_core", dt.date(2025, 1, 1))


def test_record_tables_and_csv_copy(spark, tables_dir, tmp_path):
    from servicerlake.plans import api
    recs = api.api_reply_ingest(spark, tables_dir)
    api.write_record_tables(recs, str(tmp_path))
    parquet = spark.read.parquet(str(tmp_path / "parquet"))
    copy = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(str(tmp_path / "csv"))
    assert parquet.count() == copy.count() == recs.count()
    assert {r[0] for r in parquet.select("table_name").distinct().collect()} == \
        {r[0] for r in recs.select("table_name").distinct().collect()}


def test_one_extract_file_per_firm(spark, tables_dir, tmp_path):
    ext = pipeline.diligence_split_extracts(spark, tables_dir)
    for _ in range(2):
        pipeline.write_firm_extracts(ext, str(tmp_path / "firms"))
    files = [p for p in os.listdir(tmp_path / "firms") if not p.startswith(".")]
    assert len(files) == ext.select("dd_firm").distinct().count()
    for name in files:
        back = spark.read.option("header", True).csv(str(tmp_path / "firms" / name))
        firm = {r[0] for r in back.select("dd_firm").collect()}
        assert len(firm) == 1 and back.count() == ext.where(F.col("dd_firm").isin(*firm)).count()


def test_similar_keys_get_files_of_their_own(spark, tmp_path):
    rows = [("A B", 1), ("A_B", 2), ("A&B", 3), (None, 4), ("none", 5), ("A B", 6)]
    write_delimited_files(spark.createDataFrame(rows, "k string, v int"), str(tmp_path), "k")
    found = {name: open(tmp_path / name).read() for name in os.listdir(tmp_path) if name.endswith(".csv")}
    assert len(found) == 5 and found["_none.csv"] == '"k","v"\n,"4"\n'
    assert sorted(found["A_20B.csv"].splitlines()) == ['"A B","1"', '"A B","6"', '"k","v"']


def test_extract_without_rows_has_its_header(spark, tmp_path):
    write_delimited_file(spark.createDataFrame([], "k string, v int"), str(tmp_path / "empty.csv"))
    assert open(tmp_path / "empty.csv").read() == '"k","v"\n'


def test_wide_tables_hold_every_cell(spark, tables_dir, tmp_path):
    rows = read_table(spark, tables_dir, "sheet_rows")
    long = ingest.servicer_csv_ingest_frame(rows)
    tables = ingest.write_wide_tables(long, str(tmp_path))
    assert set(tables) == {r[0] for r in long.select("table_name").distinct().collect()}
    total = 0
    for t in tables:
        wide = spark.read.parquet(str(tmp_path / t))
        value_cols = [c for c in wide.columns if c not in ("object_name", "row_idx", "ingestion_date")]
        total += sum(wide.where(F.col(c).isNotNull()).count() for c in value_cols)
    assert total == long.where(F.col("value").isNotNull()).count()


def test_api_failures_reported(spark):
    from servicerlake.plans import api
    # Made-up replies for the test: an empty list, a version key first, no data, and one good reply.
    bodies = [(1, "api-landing/getLoanCharges/2024/01/02/a.json", '{"data": {"getLoanCharges": []}}'),
              (2, "api-landing/getLoanCharges/2024/01/02/b.json",
               '{"data": {"getApiVersion": "3.3", "getLoanCharges": [{"loanAccount": "1"}]}}'),
              (3, "api-landing/getLoanCharges/2024/01/02/c.json", '{"data": null}'),
              (4, "api-landing/getLoanCharges/2024/01/02/d.json",
               '{"data": {"getLoanCharges": [null, {"loanAccount": "007", "description": "a\\tb"}]}}')]
    replies = spark.createDataFrame([(i, o, dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), b) for i, o, b in bodies],
                                    "reply_id long, object_name string, received_at timestamp, body string")
    fails = {r["reply_id"]: r["reason"] for r in api.api_reply_failures_frame(replies).collect()}
    assert fails == {1: "empty_list"}
    recs = api.api_reply_ingest_frame(replies).collect()
    assert [(r["reply_id"], r["record_pos"], r["file_date"]) for r in recs] == [(4, 1, dt.date(2024, 1, 2))]
    assert '"description":"a b"' in recs[0]["record"]


def test_formatted_tape_single_file_and_audit_workbook(spark, tables_dir, tmp_path):
    from servicerlake.plans import documents
    tape = pipeline.formatted_loan_tape(spark, tables_dir)
    pipeline.write_delimited_extract(tape, str(tmp_path / "tape.csv"))
    assert os.path.isfile(tmp_path / "tape.csv")
    back = spark.read.option("header", True).csv(str(tmp_path / "tape.csv"))
    assert back.count() == tape.count() and back.columns == tape.columns
    written = controls.write_field_audit(controls.field_audit(spark, tables_dir), str(tmp_path / "audit")).collect()
    assert len(written) == 1 and written[0]["path"].endswith(".xlsx")
    docs = read_table(spark, tables_dir, "counsel_docs")
    for _ in range(2):
        documents.write_daily_partition(docs, str(tmp_path / "docs"))
    wide = spark.read.parquet(str(tmp_path / "docs" / "counsel_documents"))
    assert wide.count() == docs.count() and len(set(wide.columns)) == len(wide.columns)
    assert documents.latest_partition(spark, str(tmp_path / "docs")) == dt.date(2024, 12, 31)


def test_reconciliation_changes_between_runs(spark, tables_dir, tmp_path):
    env = read_table(spark, tables_dir, "env_loans")
    cut = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
    early = controls.environment_reconciliation_frame(env.where(F.col("updated_at") <= F.lit(cut)),
                                                      F.lit(cut).cast("timestamp"))
    late = controls.environment_reconciliation(spark, tables_dir, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    path = str(tmp_path / "audit")
    controls.append_audit(early, path)
    controls.append_audit(late, path)
    changes = controls.reconciliation_changes_frame(spark.read.parquet(path))
    overall = changes.where((F.col("check") == "loan_count") & (F.col("run_stamp") == 20250101000000)).first()
    first = early.where(F.col("check") == "loan_count").first()
    assert overall["prev_prod"] == first["prod_loan_count"]
    assert overall["prod_change"] == overall["prod_loan_count"] - first["prod_loan_count"]
    assert changes.where(F.col("run_stamp") == 20240630000000).where(F.col("prev_prod").isNotNull()).count() == 0
