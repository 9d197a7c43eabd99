import pytest

from servicerlake.plans import fx

CASES = [
    (fx.fx_page_rates, fx.FX_PAGE_RATES_SQL),
    (fx.fx_asof_rate, fx.FX_ASOF_RATE_SQL),
    (fx.weekly_coupon_rates, fx.WEEKLY_COUPON_RATES_SQL),
    (fx.weekly_fx_sales, fx.WEEKLY_FX_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, matches_sql, job, sql):
    matches_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, matches_sql, job, sql):
    matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_asof_join_takes_last_earlier_rate(spark):
    import datetime as dt
    from servicerlake.operators.asof import asof_join
    ref = spark.createDataFrame([(dt.date(2024, 1, 2), 1.1), (dt.date(2024, 1, 5), 1.2)], "d date, rate double")
    probe = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 2)), ("c", dt.date(2024, 1, 4)),
                                   ("d", dt.date(2024, 1, 9)), ("e", None)], "k string, day date")
    got = {r["k"]: r["rate"] for r in asof_join(probe, "day", ref, "d").collect()}
    assert got == {"a": None, "b": 1.1, "c": 1.1, "d": 1.2, "e": None}
