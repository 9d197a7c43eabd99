"""Small hand-built cases for Column helpers and operators, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from servicerlake.functions import dates, headers, money
from servicerlake.operators.align import align_summaries, row_total
from servicerlake.operators.grid import file_join


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("o")).first()["o"]


def test_money_and_percent_text(spark):
    df = spark.createDataFrame([(1234.5,), (-1234.5,), (2.675,), (None,), (0.29,), (0.125,), (-0.29,)], "v double")
    got = df.select(money.format_money(F.col("v")).alias("m"), money.percent_text(F.col("v"), "truncated").alias("t"),
                    money.percent_text(F.col("v"), "rounded").alias("r"), money.percent_text(F.col("v")).alias("p"),
                    money.percent_text(F.col("v"), "as_is").alias("a")).collect()
    # 2.675 is stored just below the tie and 0.125 exactly on it: half-even rounding on the exact double.
    assert [r["m"] for r in got] == ["$1,234.50", "$-1,234.50", "$2.67", None, "$0.29", "$0.12", "$-0.29"]
    assert [r["t"] for r in got][4:] == ["29%", "12%", "-29%"]
    assert got[5]["r"] == "12%" and got[4]["p"] == "29.00%" and got[2]["a"] == "2.67%"


def test_parse_money_and_percent(spark):
    df = spark.createDataFrame([("$1,234.50",), ("-$20",), ("abc",), (None,), ("10.360%",), (" 0.1036 ",)], "v string")
    got = df.select(money.parse_money(F.col("v")).alias("m"), money.parse_percent(F.col("v")).alias("p")).collect()
    assert [r["m"] for r in got][:4] == [1234.5, -20.0, None, None]
    assert abs(got[4]["p"] - 0.1036) < 1e-12 and abs(got[5]["p"] - 0.1036) < 1e-12


def test_header_rules(spark):
    df = spark.createDataFrame([("1st UPB.Amt",), ("Loan #",), ("Policy\nNumber",), ("Int.Rate",), ("Unnamed: 6",),
                                ("été",), ("(x)",)], "h string")
    got = df.select(headers.camel_snake(F.col("h")).alias("c"), headers.snake(F.col("h")).alias("s"),
                    headers.sanitized(F.col("h")).alias("z"), headers.compact(F.col("h")).alias("k"),
                    headers.is_kept(F.col("h")).alias("kept")).collect()
    assert got[0]["c"] == "1st_u_p_b_amt" and got[1]["s"] == "loan" and got[2]["s"] == "policy_number"
    assert got[0]["z"] == "_1st UPB_Amt" and got[3]["k"] == "IntRate"
    assert [r["kept"] for r in got] == [True, True, True, True, True, True, False]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 1),), (dt.date(2024, 3, 11),), (dt.date(2024, 9, 22),)], "d date")
    got = df.select(dates.week_start(F.col("d")).alias("w"), dates.first_working_day(F.col("d")).alias("f"),
                    dates.title_date(F.col("d")).alias("t")).collect()
    assert got[0]["w"] == dt.date(2024, 5, 26) and got[0]["f"] == dt.date(2024, 6, 3)
    assert [r["t"] for r in got] == ["June 1st, 2024", "March 11th, 2024", "September 22nd, 2024"]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert ts.select(dates.utc_date(F.col("t"))).first()[0] == dt.date(2024, 1, 1)


def test_align_summaries_and_row_total(spark):
    # Made-up summaries and a state matrix with a text cell, for the test.
    a = spark.createDataFrame([("x", 1), (None, 2), ("y", 3)], "k string, a int")
    b = spark.createDataFrame([("x", 10), (None, 20), ("z", 30)], "k string, b int")
    got = {r["k"]: (r["a"], r["b"]) for r in align_summaries([a, b], "k").collect()}
    assert got == {"x": (1, 10), None: (2, 20), "y": (3, None), "z": (None, 30)}
    m = spark.createDataFrame([("1", None, "2.5"), ("1", "x", "1")], "c1 string, c2 string, c3 string")
    assert [r[0] for r in m.select(row_total(["c1", "c2", "c3"])).collect()] == [3.5, None]


def test_spot_rate_mode(spark, tables_dir):
    from servicerlake.plans import fx
    from servicerlake.sources.tables import read_table
    files = spark.createDataFrame([(dt.date(2023, 1, 3),), (dt.date(2023, 1, 7),)], "file_date date")
    got = {r["file_date"]: (r["rate_origin"], r["rate"]) for r in
           fx.with_rates(files, read_table(spark, tables_dir, "fx_pages"), spot_rate=1.25).collect()}
    assert got[dt.date(2023, 1, 7)] == ("spot", 1.25)
    assert got[dt.date(2023, 1, 3)][0] == "exact"


def test_typed_csv_read(spark, tmp_path):
    from servicerlake.sources.files import read_typed_csv
    (tmp_path / "a.csv").write_text('id,note,amt\n1,"two\nlines",2.5\n2,,\n')
    rows = read_typed_csv(spark, str(tmp_path / "a.csv"), "id int, note string, amt double").collect()
    assert [tuple(r) for r in rows] == [(1, "two\nlines", 2.5), (2, None, None)]


def test_rows_of_one_large_file_are_spread_when_joined(spark):
    rows = spark.range(3200).select(F.lit("big.csv").alias("object_name"), F.lit(None).cast("string").alias("member"),
                                    F.lit(None).cast("string").alias("sheet"), F.col("id").alias("row_idx"))
    facts = rows.limit(1).select("object_name", "member", "sheet", F.lit("x").alias("table_name"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = file_join(rows, facts)
        sizes = [r[0] for r in joined.groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(sizes) == 3200 and len(sizes) > 2 and joined.columns == [*rows.columns, "table_name"]
