"""Weekly GBP sales grids converted to USD with published daily rates.

Rates come from fetched HTML pages: only the first ``<table>`` of a page
counts, and a later fetch of the same date wins.  The pages are parsed with
JVM regular expressions (``regexp_extract_all``), not a Python HTML parser.

Each sales grid is matched to the rate of its date or the last earlier
published one with ``operators.asof.asof_join`` - an equi-join on the day
against the rate series expanded to days (bounded by the calendar).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.functions.dates import week_start
from servicerlake.functions.money import parse_number
from servicerlake.functions.paths import file_name
from servicerlake.operators.asof import asof_join
from servicerlake.operators.grid import file_join
from servicerlake.operators.materialize import materialize
from servicerlake.plans.ingest import files_under
from servicerlake.plans.workbooks import non_empty_positions
from servicerlake.sources.tables import read_table

# English month names; a grid's file name may carry any leading part of one ('Sept', 'Dec').
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
               "october", "november", "december")
NO_DATA = "ND"
# Sales rows reported from the weekly grid, by their exact category label.
SALES_CATEGORIES = ("Total", "Rehab", "Bridge", "Ground up", "Draws", "Payoffs", "Total Loans Purchased",
                    "Total Acquisitions", "Total Pay Offs", "No. Current Loans", "Total AUM")
# Coupon-rate rows of the grid footer, by their exact category label.
COUPON_CATEGORIES = ("Bridging", "Rehab", "Ground up")
GROUND_UP = "Ground up"
FOOTER_ROWS = 4
NOT_AVAILABLE = "N/a"
AMOUNTS = ("week", "mtd", "eom")


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def first_table_rows(html: Column) -> Column:
    """Cell texts of the rows of the first ``<table>`` of a page, as ``array<array<string>>``."""
    table = F.regexp_extract(html, r"(?is)<table[^>]*>(.*?)</table>", 1)
    rows = F.regexp_extract_all(table, F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1)
    return F.transform(rows, lambda r: F.transform(
        F.regexp_extract_all(r, F.lit(r"(?is)<t[dh][^>]*>(.*?)</t[dh]>"), 1), _strip))


def page_rates(pages: DataFrame) -> DataFrame:
    """Every (page, date, rate) pair of the first table, 'ND' rows dropped."""
    t = first_table_rows(F.col("html"))
    parsed = pages.select("page_id", "fetched_at", t.alias("t"))
    hdr = F.get(F.col("t"), 0)
    dp, rp = F.array_position(hdr, "Date"), F.array_position(hdr, "Rate")
    body = F.slice(F.col("t"), 2, F.greatest(F.size("t") - 1, F.lit(0)))
    pairs = F.transform(body, lambda c: F.struct(F.get(c, (dp - 1).cast("int")).alias("d"),
                                                 F.get(c, (rp - 1).cast("int")).alias("r")))
    rows = parsed.select("page_id", "fetched_at", F.explode(pairs).alias("p"))
    rows = rows.where(~F.col("p.r").eqNullSafe(NO_DATA))
    return rows.select("page_id", "fetched_at", F.try_to_date(F.col("p.d"), "dd-MMM-yy").alias("rate_date"),
                       parse_number(F.col("p.r")).alias("rate")).where(F.col("rate_date").isNotNull())


def fx_page_rates_frame(pages: DataFrame) -> DataFrame:
    """One rate per date: the latest fetch wins, then the higher page id."""
    best = page_rates(pages).groupBy("rate_date").agg(
        F.max_by(F.struct("rate", "page_id"), F.struct("fetched_at", "page_id")).alias("b"))
    return best.select("rate_date", F.col("b.rate").alias("rate"), F.col("b.page_id").alias("page_id"))


def grid_file_date(path: Column) -> Column:
    """Date in a weekly grid name '<dd> <month or its start> <yyyy>', case ignored."""
    name = file_name(path)
    pattern = r"([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})"
    day, mon, year = (F.regexp_extract(name, pattern, i) for i in (1, 2, 3))
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    idx = F.array_position(F.transform(months, lambda m: m.startswith(F.lower(mon))), True)
    return F.when((mon != "") & (idx > 0),
                  F.try_to_date(F.concat_ws("-", year, idx.cast("string"), day), "y-M-d"))


def with_rates(files: DataFrame, pages: DataFrame, spot_rate: float | None = None) -> DataFrame:
    """Attach a rate to each file date and record where it came from.

    By default (as-of mode) a file takes the rate of its date or the last
    earlier published one (``rate_origin`` 'exact' or 'as_of').  With
    ``spot_rate``, a file without a rate for its own date takes the given spot
    rate instead (``rate_origin`` 'spot'), as the original weekly process did
    for the current month.
    """
    rates = fx_page_rates_frame(pages).select("rate_date", "rate")
    if spot_rate is not None:
        exact = files.join(rates, files["file_date"] == rates["rate_date"], "left")
        has = F.col("rate").isNotNull()
        return exact.select(*files.columns, F.when(has, F.col("rate_date")).alias("rate_date"),
                            F.coalesce("rate", F.lit(float(spot_rate))).alias("rate"),
                            F.when(has, F.lit("exact")).otherwise(F.lit("spot")).alias("rate_origin"))
    joined = asof_join(files, "file_date", rates, "rate_date")
    origin = (F.when(F.col("rate_date").isNull(), F.lit(None).cast("string"))
              .when(F.col("rate_date") == F.col("file_date"), F.lit("exact")).otherwise(F.lit("as_of")))
    return joined.withColumn("rate_origin", origin)


def fx_asof_rate_frame(rows: DataFrame, pages: DataFrame) -> DataFrame:
    files = files_under(rows, "capital-uk/").select("object_name").distinct() \
        .withColumn("file_date", grid_file_date(F.col("object_name")))
    return with_rates(files, pages).select("object_name", "file_date", "rate_date", "rate", "rate_origin")


def _amount(c: Column) -> Column:
    return F.when(c.isNull() | (c == NOT_AVAILABLE), F.lit(0.0)).otherwise(parse_number(_strip(c)))


def summary_rows(rows: DataFrame) -> DataFrame:
    """Body rows of each 'Summary' grid: empty columns then empty rows dropped, first 4 columns kept.

    Row 0 is outside the grid.  The first remaining row is the grid's own
    header (a per-file ``min``) and is dropped; ``footer`` marks the last four
    body rows.  The footer is a ``row_number() <= 4`` filter, which Spark
    plans as a partial top-k before the shuffle, so no file's rows have to
    meet in one task.
    """
    grid = files_under(rows, "capital-uk/").where((F.col("sheet") == "Summary") & (F.col("row_idx") > 0))
    keys = ("object_name",)
    kept = non_empty_positions(grid, keys)
    cells = file_join(grid, kept, keys).select(
        "object_name", "row_idx", F.transform("kept", lambda p: F.get(F.col("cells"), p)).alias("cells"))
    cells = cells.where(F.exists("cells", lambda c: c.isNotNull()))
    header = cells.groupBy("object_name").agg(F.min("row_idx").alias("header_row"))
    body = cells.join(header, "object_name").where(F.col("row_idx") > F.col("header_row")).drop("header_row")
    last = Window.partitionBy("object_name").orderBy(F.col("row_idx").desc())
    footer = body.withColumn("rk", F.row_number().over(last)).where(F.col("rk") <= FOOTER_ROWS) \
        .select("object_name", "row_idx", F.lit(True).alias("footer"))
    body = body.join(footer, ["object_name", "row_idx"], "left") \
        .withColumn("footer", F.coalesce("footer", F.lit(False)))
    return body.select("object_name", "row_idx", "footer", F.get("cells", 0).alias("category"),
                       *[_amount(F.get("cells", i + 1)).alias(f"{a}_GBP") for i, a in enumerate(AMOUNTS)])


def _with_ground_up(picked: DataFrame, files: DataFrame) -> DataFrame:
    """Add a zero 'Ground up' row to every file that has none."""
    has = picked.where(F.col("category") == GROUND_UP).select("object_name").distinct()
    zero = files.join(has, "object_name", "left_anti").select(
        "object_name", F.lit(GROUND_UP).alias("category"), *[F.lit(0.0).alias(f"{a}_GBP") for a in AMOUNTS])
    return picked.select("object_name", "category", *[f"{a}_GBP" for a in AMOUNTS]).unionByName(zero)


def _week_index(df: DataFrame) -> DataFrame:
    anchor = week_start(F.col("file_date"))
    return df.withColumn("date_index_date", anchor) \
        .withColumn("year", F.year("date_index_date")) \
        .withColumn("D_O_Y", F.dayofyear("date_index_date")) \
        .withColumn("date_index", F.concat(F.col("year").cast("string"), F.col("D_O_Y").cast("string")))


def _grid_files(rows: DataFrame) -> DataFrame:
    return files_under(rows, "capital-uk/").where(F.col("sheet") == "Summary").select("object_name").distinct()


INDEX_COLUMNS = ("file_date", "date_index_date", "year", "D_O_Y", "date_index")


def weekly_coupon_rates_frame(rows: DataFrame) -> DataFrame:
    body = materialize(summary_rows(rows))
    footer = body.where(F.col("footer") & F.col("category").isin(*COUPON_CATEGORIES))
    out = _with_ground_up(footer, _grid_files(rows)).withColumn("file_date", grid_file_date(F.col("object_name")))
    return _week_index(out).select("object_name", "category", *[f"{a}_GBP" for a in AMOUNTS], *INDEX_COLUMNS) \
        .distinct()


def weekly_fx_sales_frame(rows: DataFrame, pages: DataFrame) -> DataFrame:
    body = materialize(summary_rows(rows))
    sales = body.where(~F.col("footer") & F.col("category").isin(*SALES_CATEGORIES))
    out = _with_ground_up(sales, _grid_files(rows)).withColumn("file_date", grid_file_date(F.col("object_name")))
    out = with_rates(_week_index(out), pages)
    usd = [(F.col(f"{a}_GBP") * F.col("rate")).alias(f"{a}_USD") for a in AMOUNTS]
    return out.select("object_name", "category", *[f"{a}_GBP" for a in AMOUNTS], *INDEX_COLUMNS,
                      "rate", "rate_origin", *usd).distinct()


# ---------------------------------------------------------------- runners

def fx_page_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx_page_rates_frame(read_table(spark, tables_dir, "fx_pages"))


def fx_asof_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx_asof_rate_frame(read_table(spark, tables_dir, "sheet_rows"), read_table(spark, tables_dir, "fx_pages"))


def weekly_fx_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_fx_sales_frame(read_table(spark, tables_dir, "sheet_rows"),
                                 read_table(spark, tables_dir, "fx_pages"))


def weekly_coupon_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_coupon_rates_frame(read_table(spark, tables_dir, "sheet_rows"))


# ---------------------------------------------------------------- reference SQL (DuckDB), for tests

FX_PAGE_RATES_SQL = """
WITH t AS (SELECT page_id, fetched_at, regexp_extract(html, '(?is)<table[^>]*>(.*?)</table>', 1) AS tbl FROM fx_pages),
r AS (SELECT page_id, fetched_at,
             list_transform(regexp_extract_all(tbl, '(?is)<tr[^>]*>(.*?)</tr>', 1),
                            lambda x: list_transform(regexp_extract_all(x, '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1),
                                                     lambda y: regexp_replace(y, '^\\s+|\\s+$', '', 'g'))) AS t
      FROM t),
b AS (SELECT page_id, fetched_at, list_position(t[1], 'Date') AS dp, list_position(t[1], 'Rate') AS rp,
             unnest(t[2:]) AS c FROM r),
p AS (SELECT page_id, fetched_at, c[dp] AS d, c[rp] AS rt FROM b WHERE c[rp] IS DISTINCT FROM 'ND'),
q AS (SELECT page_id, fetched_at,
             CASE WHEN regexp_full_match(d, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
                  THEN CAST(try_strptime(left(d, 7) || '20' || right(d, 2), '%d-%b-%Y') AS DATE) END AS rate_date,
             TRY_CAST(rt AS DOUBLE) AS rate FROM p)
SELECT rate_date, rate, page_id FROM q WHERE rate_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY fetched_at DESC, page_id DESC) = 1
"""

_GRID_DATE_SQL = """(CASE WHEN regexp_matches(regexp_extract({p}, '[^/]*$'), '([0-9]{{1,2}}) ([A-Za-z]+) ([0-9]{{4}})')
    THEN CAST(try_strptime(
        regexp_extract(regexp_extract({p}, '[^/]*$'), '([0-9]{{1,2}}) ([A-Za-z]+) ([0-9]{{4}})', 3) || '-' ||
        list_position(list_transform(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                                      'september', 'october', 'november', 'december'],
            lambda m: starts_with(m, lower(regexp_extract(regexp_extract({p}, '[^/]*$'),
                                                          '([0-9]{{1,2}}) ([A-Za-z]+) ([0-9]{{4}})', 2)))), TRUE)
        || '-' || regexp_extract(regexp_extract({p}, '[^/]*$'), '([0-9]{{1,2}}) ([A-Za-z]+) ([0-9]{{4}})', 1),
        '%Y-%m-%d') AS DATE) END)"""

FX_ASOF_RATE_SQL = f"""
WITH rates AS ({FX_PAGE_RATES_SQL}),
f AS (SELECT DISTINCT object_name, {_GRID_DATE_SQL.format(p='object_name')} AS file_date FROM sheet_rows
      WHERE starts_with(object_name, 'capital-uk/'))
SELECT f.object_name, f.file_date, r.rate_date, r.rate,
       CASE WHEN r.rate_date IS NULL THEN NULL WHEN r.rate_date = f.file_date THEN 'exact' ELSE 'as_of' END AS rate_origin
FROM f ASOF LEFT JOIN rates r ON f.file_date >= r.rate_date
"""

_SUMMARY_SQL = """
g AS (SELECT * FROM sheet_rows WHERE starts_with(object_name, 'capital-uk/') AND sheet = 'Summary' AND row_idx > 0),
gp AS (SELECT object_name, cells, unnest(generate_series(1, len(cells))) AS pos FROM g),
k AS (SELECT object_name, list(DISTINCT pos ORDER BY pos) AS kept FROM gp WHERE cells[pos] IS NOT NULL GROUP BY 1),
c AS (SELECT g.object_name, g.row_idx, list_transform(k.kept, lambda p: g.cells[p]) AS cells
      FROM g JOIN k USING (object_name)),
ne AS (SELECT * FROM c WHERE list_bool_or(list_transform(cells, lambda x: x IS NOT NULL))),
top AS (SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY row_idx) AS from_top FROM ne),
rk AS (SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY row_idx DESC) AS from_end
       FROM top WHERE from_top > 1),
body AS (SELECT object_name, from_end, cells[1] AS category,
                CASE WHEN cells[2] IS NULL OR cells[2] = 'N/a' THEN 0
                     ELSE TRY_CAST(regexp_replace(cells[2], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS week_GBP,
                CASE WHEN cells[3] IS NULL OR cells[3] = 'N/a' THEN 0
                     ELSE TRY_CAST(regexp_replace(cells[3], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS mtd_GBP,
                CASE WHEN cells[4] IS NULL OR cells[4] = 'N/a' THEN 0
                     ELSE TRY_CAST(regexp_replace(cells[4], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS eom_GBP
         FROM rk),
files AS (SELECT DISTINCT object_name FROM sheet_rows WHERE starts_with(object_name, 'capital-uk/') AND sheet = 'Summary')
"""

_INDEX_SQL = """, {d} AS file_date,
       ({d} - CAST(dayofweek({d}) AS INTEGER))::DATE AS date_index_date,
       year(({d} - CAST(dayofweek({d}) AS INTEGER))::DATE)::INTEGER AS year,
       dayofyear(({d} - CAST(dayofweek({d}) AS INTEGER))::DATE)::INTEGER AS D_O_Y,
       year(({d} - CAST(dayofweek({d}) AS INTEGER))::DATE) || '' ||
       dayofyear(({d} - CAST(dayofweek({d}) AS INTEGER))::DATE) AS date_index"""

WEEKLY_COUPON_RATES_SQL = f"""
WITH {_SUMMARY_SQL},
picked AS (SELECT object_name, category, week_GBP, mtd_GBP, eom_GBP FROM body
           WHERE from_end <= 4 AND category IN ('Bridging', 'Rehab', 'Ground up')),
allrows AS (SELECT * FROM picked UNION ALL
            SELECT object_name, 'Ground up', 0, 0, 0 FROM files
            WHERE object_name NOT IN (SELECT object_name FROM picked WHERE category = 'Ground up'))
SELECT DISTINCT object_name, category, week_GBP::DOUBLE AS week_GBP, mtd_GBP::DOUBLE AS mtd_GBP,
       eom_GBP::DOUBLE AS eom_GBP {_INDEX_SQL.format(d=_GRID_DATE_SQL.format(p='object_name'))}
FROM allrows
"""

WEEKLY_FX_SALES_SQL = f"""
WITH {_SUMMARY_SQL},
rates AS ({FX_PAGE_RATES_SQL}),
picked AS (SELECT object_name, category, week_GBP, mtd_GBP, eom_GBP FROM body
           WHERE from_end > 4 AND category IN ('Total', 'Rehab', 'Bridge', 'Ground up', 'Draws', 'Payoffs',
               'Total Loans Purchased', 'Total Acquisitions', 'Total Pay Offs', 'No. Current Loans', 'Total AUM')),
allrows AS (SELECT * FROM picked UNION ALL
            SELECT object_name, 'Ground up', 0, 0, 0 FROM files
            WHERE object_name NOT IN (SELECT object_name FROM picked WHERE category = 'Ground up')),
idx AS (SELECT object_name, category, week_GBP::DOUBLE AS week_GBP, mtd_GBP::DOUBLE AS mtd_GBP,
               eom_GBP::DOUBLE AS eom_GBP {_INDEX_SQL.format(d=_GRID_DATE_SQL.format(p='object_name'))}
        FROM allrows)
SELECT DISTINCT i.*, r.rate,
       CASE WHEN r.rate_date IS NULL THEN NULL WHEN r.rate_date = i.file_date THEN 'exact' ELSE 'as_of' END AS rate_origin,
       i.week_GBP * r.rate AS week_USD, i.mtd_GBP * r.rate AS mtd_USD, i.eom_GBP * r.rate AS eom_USD
FROM idx i ASOF LEFT JOIN rates r ON i.file_date >= r.rate_date
"""


def write_weekly_tables(rows: DataFrame, pages: DataFrame, root: str) -> None:
    """Replace the ``sales_weekly`` and ``wac_weekly`` partitions of each file date."""
    from servicerlake.sinks.parquet import overwrite_partitions
    overwrite_partitions(weekly_fx_sales_frame(rows, pages), f"{root}/sales_weekly", ("file_date",))
    overwrite_partitions(weekly_coupon_rates_frame(rows), f"{root}/wac_weekly", ("file_date",))
