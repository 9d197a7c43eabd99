"""Properties: shares add up, files are either accepted or rejected, results ignore partitioning,
header rules agree with a plain-Python version, and Python runs only where it is needed."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from servicerlake.functions import headers
from servicerlake.jobs import registry
from servicerlake.plans import ingest, pipeline, portfolio
from servicerlake.sources.tables import read_table


def test_base_bucket_shares_sum_to_100(spark, tables_dir):
    out = portfolio.monthly_delinquency(spark, tables_dir)
    base = out.where(~F.col("mba").isin("60+", "60+ & REO") & F.col("pct_of_upb").isNotNull())
    sums = base.groupBy("product", "date_").agg(F.sum("pct_of_upb").alias("s")).collect()
    assert sums and all(abs(r["s"] - 100) < 1e-6 for r in sums)
    legacy = portfolio.balance_share_legacy(spark, tables_dir).where(F.col("pct_of_upb").isNotNull())
    assert all(abs(r["s"] - 100) < 1e-6 for r in legacy.groupBy("file_name").agg(F.sum("pct_of_upb").alias("s"))
               .collect())
    combined = pipeline.combined_channel_share(spark, tables_dir).agg(F.sum("pct_upb")).first()[0]
    assert abs(combined - 100) < 0.05


def test_every_servicer_file_is_accepted_or_rejected(spark, tables_dir):
    rows = read_table(spark, tables_dir, "sheet_rows")
    files = ingest.files_under(rows, "svc-keystone/to-process/", "subsvc-meridian/").select("object_name").distinct()
    accepted = ingest.servicer_csv_ingest_frame(rows).select("object_name").distinct()
    rejected = ingest.servicer_rejects_frame(rows).select("object_name").distinct()
    assert accepted.join(rejected, "object_name").count() == 0
    assert accepted.count() + rejected.count() == files.count()


def test_results_ignore_partitioning(spark, tables_dir):
    jobs = [portfolio.monthly_delinquency, pipeline.originator_product_crosstab, ingest.header_rule_catalog]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append([sorted(map(tuple, job(spark, tables_dir).collect()), key=repr) for job in jobs])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert all((abs(u - v) < 1e-6) if isinstance(u, float) and isinstance(v, float) else u == v
                       for u, v in zip(x, y))


def _camel_snake(s):
    cleaned = re.sub(r"[^a-zA-Z0-9]", "", s)
    return re.sub(r"(?<!^)(?=[A-Z])", "_", cleaned).lower()


def _snake(s):
    return s.replace("#", "").strip().replace("\n", "_").replace(" ", "_").lower()


def _sanitized(s):
    s = "_" + s if s[:1].isdigit() and s[:1].isascii() else s
    return s.replace(".", "_")


def _kept(s):
    return bool(re.match(r"^[#$!@%&\w]", s))


header_text = st.text(alphabet=st.sampled_from(list("aZ9 ._#$%()-\nÉé1Qx")), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(header_text, min_size=1, max_size=40))
def test_header_rules_agree_with_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "h string")
    got = df.select("h", headers.camel_snake(F.col("h")).alias("c"), headers.snake(F.col("h")).alias("s"),
                    headers.sanitized(F.col("h")).alias("z"), headers.is_kept(F.col("h")).alias("k")).collect()
    for r in got:
        h = r["h"]
        assert r["c"] == _camel_snake(h), h
        assert r["s"] == _snake(h), h
        assert r["z"] == _sanitized(h), h
        assert r["k"] == _kept(h), h


# Jobs where Python runs on the executors, and why: JSON scrubbing of records, workbook bytes, file writes.
PYTHON_ALLOWED = {"api_reply_ingest", "servicer_ingest_all_feeds", "per_key_workbook_export"}


def test_python_runs_only_where_needed(spark, tables_dir):
    python_nodes = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")
    streaming = {"activity_stream_weekly", "ingest_on_arrival_stream", "monthly_delinquency_stream"}
    for name, job in registry().items():
        if name in streaming:
            continue
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        assert bool(python_nodes.search(plan)) == (name in PYTHON_ALLOWED), name


def _py_money(text):
    kept = re.sub(r"[^0-9.\-]", "", text)
    try:
        return float(kept) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", kept) else None
    except ValueError:
        return None


money_text = st.text(alphabet=st.sampled_from(list("0123456789$,.- %")), min_size=0, max_size=10)


@settings(max_examples=10, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=60))
def test_money_parsing_agrees_with_python(spark, texts):
    from servicerlake.functions import money
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", money.parse_money(F.col("t")).alias("m")).collect():
        want = _py_money(r["t"])
        assert (r["m"] is None and want is None) or (r["m"] is not None and want is not None
                                                     and abs(r["m"] - want) < 1e-9), r["t"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)), min_size=1, max_size=60))
def test_calendar_agrees_with_python(spark, days):
    from servicerlake.functions import dates
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", dates.week_start(F.col("d")).alias("w"), dates.first_working_day(F.col("d")).alias("f"),
                    dates.title_date(F.col("d")).alias("t")).collect()
    for r in got:
        d = r["d"]
        assert r["w"] == d - dt.timedelta(days=(d.weekday() + 1) % 7)
        first = d.replace(day=1)
        while first.weekday() >= 5:
            first += dt.timedelta(days=1)
        assert r["f"] == first
        n = d.day
        suffix = "th" if 11 <= n <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(n % 10, "th")
        assert r["t"] == f"{d.strftime('%B')} {n}{suffix}, {d.year}"
