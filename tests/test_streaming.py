import os

from pyspark.sql import functions as F

from servicerlake.plans import weekly
from servicerlake.sources.tables import read_table
from servicerlake.streaming import activity
from servicerlake.streaming.common import run_until_idle


def _split_by_month(spark, df, ts_col, folder):
    """Write a table as one file per posting month, so a stream sees them arrive in order."""
    months = sorted(r[0] for r in df.select(F.date_format(ts_col, "yyyy-MM")).distinct().collect())
    paths = []
    for m in months:
        p = os.path.join(folder, f"part-{m}")
        df.where(F.date_format(ts_col, "yyyy-MM") == m).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_activity_stream_equals_batch(spark, tables_dir, matches_sql):
    got = activity.activity_stream_weekly(spark, tables_dir)
    matches_sql(got, weekly.WEEKLY_VOLUME_SQL, tables_dir)


def test_activity_stream_restarts_without_double_counting(spark, odd_dir, tmp_path):
    src = read_table(spark, odd_dir, "loan_activity")
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    staged = _split_by_month(spark, src, "posted_at", str(tmp_path / "staged"))
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    half = len(staged) // 2
    for i, p in enumerate(staged[:half]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), arriving / f"{i:03d}.parquet")
    run_until_idle(activity.start_weekly_stream(spark, str(arriving), result, ckpt, max_files=1))
    # Stop, more files land, restart from the same checkpoint.
    for i, p in enumerate(staged[half:], start=half):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), arriving / f"{i:03d}.parquet")
    run_until_idle(activity.start_weekly_stream(spark, str(arriving), result, ckpt, max_files=2))
    got = sorted(activity.weekly_result(spark, result).collect())
    want = sorted(weekly.weekly_volume_frame(src).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g["week_start"] == w["week_start"]
        for c in ("purchase_count", "draw_count", "payoff_count"):
            assert g[c] == w[c]
        for c in ("purchase_amount", "draw_amount", "payoff_amount"):
            assert abs(g[c] - w[c]) < 1e-6


def test_activity_stream_counts_files_that_arrive_out_of_posting_order(spark, odd_dir, tmp_path):
    src = read_table(spark, odd_dir, "loan_activity")
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    staged = _split_by_month(spark, src, "posted_at", str(tmp_path / "staged"))
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    half = len(staged) // 2
    # The later months come first, then the earlier ones, and at last a later month once more.
    for run, paths in enumerate((staged[half:], staged[:half], staged[half:half + 1])):
        for i, p in enumerate(paths):
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), arriving / f"{run}-{i:03d}.parquet")
        run_until_idle(activity.start_weekly_stream(spark, str(arriving), result, ckpt))
    counts = ("week_start", "purchase_count", "draw_count", "payoff_count")
    assert (sorted(activity.weekly_result(spark, result).select(*counts).collect())
            == sorted(weekly.weekly_volume_frame(src).select(*counts).collect()))


def test_ingest_stream_equals_batch(spark, tables_dir, matches_sql):
    from servicerlake.plans import ingest
    from servicerlake.streaming import ingest as stream_ingest
    matches_sql(stream_ingest.ingest_on_arrival_stream(spark, tables_dir), ingest.SERVICER_CSV_INGEST_SQL, tables_dir)


def test_ingest_stream_restart_and_refinalize(spark, odd_dir, tmp_path):
    from servicerlake.plans import ingest
    from servicerlake.streaming import ingest as stream_ingest
    events = read_table(spark, odd_dir, "landed_objects")
    rows = read_table(spark, odd_dir, "sheet_rows")
    rows_path = os.path.join(odd_dir, "sheet_rows.parquet")
    arriving = tmp_path / "arriving"
    staged = _split_by_month(spark, events, "updated_at", str(tmp_path / "staged"))
    arriving.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def land(paths, start):
        for i, p in enumerate(paths, start=start):
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), arriving / f"{i:03d}.parquet")

    half = len(staged) // 2
    land(staged[:half], 0)
    run_until_idle(stream_ingest.start_ingest_stream(spark, str(arriving), rows_path, out, ckpt, max_files=3))
    land(staged[half:], half)
    # The whole event history lands again: every object is finalized a second time.
    land(staged, len(staged))
    run_until_idle(stream_ingest.start_ingest_stream(spark, str(arriving), rows_path, out, ckpt, max_files=5))
    got = stream_ingest.ingested(spark, out)
    want = ingest.servicer_csv_ingest_frame(rows)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    announced = events.where("event_type = 'OBJECT_FINALIZE'").select("object_name").distinct()
    reasons = lambda df: sorted((r.object_name, r.reject_reason) for r in df.select("object_name", "reject_reason").collect())
    assert reasons(stream_ingest.rejected(spark, out)) == reasons(ingest.servicer_rejects_frame(rows).join(announced, "object_name", "left_semi"))


def test_ingest_stream_writes_one_file_per_small_dated_table(spark, tmp_path):
    from servicerlake.streaming import ingest as stream_ingest
    # Files and events are made up for the test.
    names = [f"svc-keystone/to-process/K{i:03d}/20240105_LoanMaster.csv" for i in range(20)]
    events, rows, out = (str(tmp_path / x) for x in ("events", "rows", "out"))
    spark.createDataFrame([("OBJECT_FINALIZE", n) for n in names], "event_type string, object_name string").write.parquet(events)
    spark.createDataFrame([(n, i, ["a", "b", "c", "d"]) for n in names for i in range(20)],
                          "object_name string, row_idx long, cells array<string>").write.parquet(rows)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        run_until_idle(stream_ingest.start_ingest_stream(spark, events, rows, out, str(tmp_path / "ckpt")))
    finally:
        spark.conf.set(coalesce, "true")
    assert stream_ingest.ingested(spark, out).count() == 20 * 19 * 4
    assert len(list((tmp_path / "out" / "tables").glob("**/*.parquet"))) == 1


def test_delinquency_stream_equals_batch(spark, tables_dir, matches_sql):
    from servicerlake.plans import portfolio
    from servicerlake.streaming import delinquency
    matches_sql(delinquency.monthly_delinquency_stream(spark, tables_dir), portfolio.MONTHLY_DELINQUENCY_SQL,
                tables_dir)


def test_delinquency_stream_late_files_replace(spark, odd_dir, tmp_path):
    from servicerlake.plans import portfolio
    from servicerlake.streaming import delinquency
    events = read_table(spark, odd_dir, "landed_objects")
    pst = read_table(spark, odd_dir, "payment_status")
    ev_dir, row_dir = tmp_path / "ev", tmp_path / "rows"
    ev_dir.mkdir()
    row_dir.mkdir()
    ev_parts = _split_by_month(spark, events, "updated_at", str(tmp_path / "ev_staged"))
    row_parts = _split_by_month(spark, pst.withColumn("_m", F.regexp_extract("file_name", r"(\d{8})", 1)
                                                       .cast("string")).withColumn(
        "_ts", F.to_timestamp(F.col("_m"), "yyyyMMdd")).drop("_m"), "_ts", str(tmp_path / "row_staged"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def land(parts, folder, lo, hi):
        for i, p in enumerate(parts[lo:hi], start=lo):
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), folder / f"{i:03d}.parquet")

    # Rows arrive before their events for the first half, after them for the second.
    land(row_parts, row_dir, 0, len(row_parts) // 2)
    land(ev_parts, ev_dir, 0, len(ev_parts) // 3)
    run_until_idle(delinquency.start_delinquency_stream(spark, str(ev_dir), str(row_dir), out, ckpt, max_files=2))
    land(ev_parts, ev_dir, len(ev_parts) // 3, len(ev_parts))
    land(row_parts, row_dir, len(row_parts) // 2, len(row_parts))
    run_until_idle(delinquency.start_delinquency_stream(spark, str(ev_dir), str(row_dir), out, ckpt, max_files=3))
    got = delinquency.delinquency_result(spark, out)
    rows_only = pst.drop("_ts") if "_ts" in pst.columns else pst
    want = portfolio.monthly_delinquency_frame(
        portfolio.month_end_snapshots_frame(events, F.lit(portfolio.DEFAULT_AS_OF), portfolio.DEFAULT_YEAR_FLOOR),
        rows_only)
    key = lambda r: (r["product"], r["mba"], r["date_"])
    g = {key(r): r for r in got.collect()}
    w = {key(r): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert abs(g[k]["upb_actual_ending"] - w[k]["upb_actual_ending"]) < 1e-6
        assert g[k]["file_date"] == w[k]["file_date"]


def test_landing_stream_decodes_each_file_once(spark, tmp_path):
    from servicerlake.streaming.common import run_until_idle
    from servicerlake.streaming.files import start_landing_stream
    land, out, ckpt = tmp_path / "land", str(tmp_path / "out"), str(tmp_path / "ckpt")
    (land / "feed").mkdir(parents=True)
    # Made-up servicer files for the test.
    (land / "feed" / "20240101_LoanMaster.csv").write_text("Loan Number,Balance\n0070000001,10\n0070000002,\n")
    run_until_idle(start_landing_stream(spark, str(land), out, ckpt))
    (land / "feed" / "20240102_LoanMaster.csv").write_text('Loan Number,Note\n0070000003,"two\nlines"\n')
    (land / "feed" / "broken.xlsx").write_bytes(b"not a workbook")
    run_until_idle(start_landing_stream(spark, str(land), out, ckpt))
    grid = spark.read.parquet(os.path.join(out, "grid"))
    got = sorted((r["object_name"], r["row_idx"], tuple(r["cells"])) for r in grid.collect())
    assert got == [("feed/20240101_LoanMaster.csv", 0, ("Loan Number", "Balance")),
                   ("feed/20240101_LoanMaster.csv", 1, ("0070000001", "10")),
                   ("feed/20240101_LoanMaster.csv", 2, ("0070000002", None)),
                   ("feed/20240102_LoanMaster.csv", 0, ("Loan Number", "Note")),
                   ("feed/20240102_LoanMaster.csv", 1, ("0070000003", "two\nlines"))]
    failures = spark.read.parquet(os.path.join(out, "failures")).collect()
    assert [r["object_name"] for r in failures] == ["feed/broken.xlsx"]
