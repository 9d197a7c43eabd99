"""Ingest of decoded servicer files into dated, all-text tables.

Input is the decoded cell grid (``sheet_rows``): one row per CSV line or
worksheet row.  Output tables are long - one row per (file, data row, column)
with the repaired column name - so thousands of files with differing headers
land in one dataset without collecting any schema to the driver.

Plan shape for every feed:

1. prefix filter on ``object_name`` (pushed into the Parquet scan);
2. per file, the header row and everything derived from it (repaired names,
   kept flags, width checks) is computed with higher-order functions on the
   header array - one row per file, no shuffle;
3. data rows join their file's header row on the file keys (AQE turns this
   into a broadcast when the header table is small, and splits a skewed
   partition when one file holds a large share of rows);
4. ``inline`` over ``transform(header, ...)`` emits the cells, padding short
   rows with null and ignoring cells beyond the header.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.functions.dates import compact_ymd, mdy_text, utc_date
from servicerlake.functions.headers import camel_snake, compact, is_kept, sanitized, snake, unnamed_or_raw
from servicerlake.functions.nulls import null_if_token
from servicerlake.functions.paths import file_name, first_digit_run, under_prefix
from servicerlake.operators.grid import FILE_KEYS, any_cell_contains, file_join, repeat_numbers, rows_at
from servicerlake.operators.listing import FINALIZE
from servicerlake.plans.landing import path_file_date, path_table_name
from servicerlake.sources.tables import read_table

SERVICER_ROUTES = (("svc-keystone/to-process/", "servicer_daily"), ("subsvc-meridian/", "subservicer_daily"))
MIN_SERVICER_COLUMNS = 4
MIN_TRADE_FINANCE_COLUMNS = 3
# Property-data kinds, in order of precedence, recognised in the file name (case-sensitive).
PROPERTY_KINDS = ("avm", "rent", "hpi")
# Warehouse lines named in trade finance file names, in order of precedence.
TRADE_FINANCE_LINES = ("NBK Line A", "HCB Facility", "WSF Repo")
DEFAULT_VALID_FROM = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- shared steps

def files_under(rows: DataFrame, *prefixes: str) -> DataFrame:
    return rows.where(under_prefix(F.col("object_name"), *prefixes))


def first_row_headers(rows: DataFrame, keys=FILE_KEYS) -> DataFrame:
    """Each file's row 0 as its header array."""
    return rows.where(F.col("row_idx") == 0).select(*keys, F.col("cells").alias("header"))


def data_rows(rows: DataFrame, headers: DataFrame, keys=FILE_KEYS) -> DataFrame:
    """Rows below row 0, each carrying its file's header columns."""
    return file_join(rows.where(F.col("row_idx") > 0), headers, keys)


def emit_cells(df: DataFrame, names: Column, keep: list, value=None, named_only: bool = True) -> DataFrame:
    """One row per header position: ``column_pos`` (1-based), ``column_name`` and the cell ``value``.

    ``names`` is an array aligned with the header.  With ``named_only``,
    positions whose name is null are not emitted.  ``value(cell)``
    post-processes each cell (e.g. null tokens to null).
    """
    fix = value or (lambda v: v)
    # Only names are exploded and each cell is looked up afterwards, which Spark compiles; functions over arrays it interprets.
    rows = df.select(*keep, names.alias("_names"), F.col("cells").alias("_cells"))
    kept = rows.columns[:-2]
    # The outer form, as the plain one makes Spark test the names, and so compute them, before any other filter.
    places = rows.select(*kept, "_cells", F.posexplode_outer("_names").alias("_at", "column_name")).where(F.col("_at").isNotNull())
    if named_only:
        places = places.where(F.col("column_name").isNotNull())
    return places.select(*kept, (F.col("_at") + 1).alias("column_pos"), "column_name", fix(F.get("_cells", "_at")).alias("value"))


def spreadsheet_names(header: Column) -> Column:
    """Reader-style names: 'Unnamed: k' for blanks and '.n' on the n-th repeat."""
    reps = repeat_numbers(header)
    return F.transform(header, lambda h, i: unnamed_or_raw(h, i + 1, F.get(reps, i)))


# ---------------------------------------------------------------- grid inspection

def header_rule_catalog_frame(rows: DataFrame) -> DataFrame:
    """Every header cell with the name each repair rule gives it and whether its column is kept."""
    first = rows.groupBy(*FILE_KEYS).agg(F.min("row_idx").alias("header_row"))
    hdr = rows_at(rows, first)
    named = hdr.select(*FILE_KEYS, F.col("cells").alias("raw_cells"),
                       spreadsheet_names(F.col("cells")).alias("names"))
    cells = named.select(*FILE_KEYS, F.inline(F.transform("names", lambda n, i: F.struct(
        (i + 1).alias("column_pos"), F.get(F.col("raw_cells"), i).alias("raw"), n.alias("name")))))
    n = F.col("name")
    return cells.select(*FILE_KEYS, "column_pos", "raw", "name", sanitized(n).alias("sanitized"),
                        compact(n).alias("compact"), camel_snake(n).alias("camel_snake"), snake(n).alias("snake"),
                        is_kept(n).alias("kept"))


def locate_header_rows_frame(rows: DataFrame, marker: str = "Loan Number") -> DataFrame:
    """Per worksheet, the header row by the two marker rules (any cell contains it; first cell equals it)."""
    sheets = rows.where(F.col("sheet").isNotNull())
    keys = ["object_name", "sheet"]
    first = sheets.groupBy(*keys).agg(F.min("row_idx").alias("first_row"))
    below = file_join(sheets, first, keys).where(F.col("row_idx") > F.col("first_row"))
    found = below.groupBy(*keys).agg(
        F.min(F.when(any_cell_contains(F.col("cells"), marker), F.col("row_idx"))).alias("header_any"),
        F.min(F.when(F.get(F.col("cells"), 0) == marker, F.col("row_idx"))).alias("hit_first"))
    out = first.join(found, keys, "left")
    return out.select("object_name", "sheet", "header_any",
                      F.coalesce("hit_first", "first_row").alias("header_first_cell"))


def grid_trim_frame(rows: DataFrame) -> DataFrame:
    """Drop columns empty in every row, then rows empty in every kept column, per file.

    Column emptiness is a partial aggregate over exploded cells per
    (file, position); the kept positions of a file (bounded by its width) are
    joined back as one sorted array.
    """
    cells = rows.select(*FILE_KEYS, F.posexplode("cells").alias("pos", "cell"))
    kept = (cells.where(F.col("cell").isNotNull()).groupBy(*FILE_KEYS, "pos").agg(F.lit(1).alias("_"))
            .groupBy(*FILE_KEYS).agg(F.sort_array(F.collect_list("pos")).alias("kept")))
    trimmed = file_join(rows, kept).select(
        *FILE_KEYS, "row_idx", F.transform("kept", lambda p: F.get(F.col("cells"), p)).alias("cells"))
    return trimmed.where(F.exists("cells", lambda c: c.isNotNull()))


# ---------------------------------------------------------------- servicer CSV feeds

def servicer_files(rows: DataFrame, check_data_rows: bool = True) -> DataFrame:
    """Header, repaired names, dates and verdict of each servicer / sub-servicer file.

    The data-row check matters only for the reject table (a file without data
    rows emits nothing anyway), so the ingest itself skips that extra scan.
    """
    files = files_under(rows, *[p for p, _ in SERVICER_ROUTES])
    heads = first_row_headers(files)
    if check_data_rows:
        has_data = files.where(F.col("row_idx") > 0).groupBy(*FILE_KEYS).agg(F.lit(True).alias("has_data"))
        heads = file_join(heads, has_data, how="left")
    else:
        heads = heads.withColumn("has_data", F.lit(True))
    facts = {**servicer_header_facts(F.col("object_name"), F.col("header")), "has_data": F.coalesce("has_data", F.lit(False))}
    heads = heads.select(*FILE_KEYS, "header", *[value.alias(name) for name, value in facts.items()])
    return heads.withColumn("reject_reason", servicer_reject_reason(F.col("has_data")))


def servicer_header_facts(path: Column, header: Column) -> dict[str, Column]:
    """What a servicer file's path and header say: its column names (null for blank ones), date and table."""
    feed = F.when(path.startswith(SERVICER_ROUTES[0][0]), F.lit(SERVICER_ROUTES[0][1])).otherwise(F.lit(SERVICER_ROUTES[1][1]))
    reps = repeat_numbers(header)
    names = F.transform(header, lambda h, i: F.when(h.isNotNull() & (h != ""), sanitized(
        F.when(F.get(reps, i) > 0, F.concat(h, F.lit("."), F.get(reps, i).cast("string"))).otherwise(h))))
    return {"names": names, "file_date": path_file_date(feed, path), "table_name": path_table_name(feed, path)}


def servicer_reject_reason(has_data: Column) -> Column:
    """Why a file with the facts ``names`` and ``file_date`` is left out; null if it is not."""
    width = F.size(F.filter("names", lambda n: n.isNotNull()))
    return (F.when(F.col("file_date").isNull(), F.lit("bad_date")).when(~has_data, F.lit("no_data_rows"))
            .when(width < MIN_SERVICER_COLUMNS, F.lit("too_few_columns")))


def servicer_csv_ingest_frame(rows: DataFrame) -> DataFrame:
    files = servicer_files(files_under(rows, *[p for p, _ in SERVICER_ROUTES]), check_data_rows=False)
    accepted = files.where(F.col("reject_reason").isNull()).drop("reject_reason", "has_data")
    return servicer_cells(data_rows(files_under(rows, *[p for p, _ in SERVICER_ROUTES]), accepted))


def servicer_cells(data: DataFrame) -> DataFrame:
    """The cells of data rows that carry their file's facts."""
    return emit_cells(
        data, F.col("names"),
        ["object_name", "row_idx", "table_name", F.col("file_date").alias("ingestion_date"),
         mdy_text(F.col("file_date")).alias("data_date")],
        null_if_token,
    ).select("object_name", "row_idx", "column_pos", "table_name", "ingestion_date", "data_date",
             "column_name", "value")


def servicer_rejects_frame(rows: DataFrame) -> DataFrame:
    """One row per rejected servicer file with the reason."""
    return servicer_files(rows).where(F.col("reject_reason").isNotNull()).select(
        "object_name", "table_name", "file_date", "reject_reason")


# ---------------------------------------------------------------- other CSV-like feeds

def database_export_ingest_frame(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Database export files dated by their latest arrival; headers kept as given (null or repeated)."""
    arrived = (events.where((F.col("event_type") == FINALIZE) & F.col("object_name").startswith("dbexport/dbo/"))
               .groupBy("object_name").agg(F.max("updated_at").alias("arrived_at")))
    files = files_under(rows, "dbexport/dbo/")
    heads = first_row_headers(files).join(arrived, "object_name")
    data = data_rows(files, heads)
    return emit_cells(
        data, F.col("header"),
        ["object_name", "row_idx", F.get(F.split("object_name", "/"), 2).alias("table_name"),
         utc_date(F.col("arrived_at")).alias("ingestion_date")],
        null_if_token, named_only=False,
    ).select("object_name", "row_idx", "column_pos", "table_name", "ingestion_date", "column_name", "value")


def property_data_ingest_frame(rows: DataFrame, valid_from: Column) -> DataFrame:
    """Property-data CSVs named by the first kind keyword in the file name; stamped valid and active."""
    files = files_under(rows, "propdata/")
    name = file_name(F.col("object_name"))
    kind = F.coalesce(*[F.when(name.contains(k), F.lit(k)) for k in PROPERTY_KINDS])
    heads = first_row_headers(files).withColumn("table_name", kind).where(F.col("table_name").isNotNull())
    data = data_rows(files, heads)
    return emit_cells(data, F.col("header"), ["object_name", "row_idx", "table_name"], null_if_token,
                      named_only=False).select(
        "object_name", "row_idx", "column_pos", "table_name", "column_name", "value",
        valid_from.alias("valid_from"), F.lit(True).alias("isactive"))


def custody_inventory_ingest_frame(rows: DataFrame) -> DataFrame:
    """Custody inventories keyed by inventory type and file timestamp from the name."""
    files = files_under(rows, "custody/")
    tokens = F.split(file_name(F.col("object_name")), "_")
    stamp = F.get(tokens, 0)
    piece = lambda start, length: F.substring(stamp, start, length).cast("int")
    # Local wall time built from its digits, independent of the session time zone.
    file_ts = F.when(stamp.rlike("^[0-9]{14}$"), F.try_make_timestamp_ntz(
        piece(1, 4), piece(5, 2), piece(7, 2), piece(9, 2), piece(11, 2), piece(13, 2)))
    heads = first_row_headers(files).select(
        *FILE_KEYS, "header", F.get(tokens, 1).alias("doc_type"), file_ts.alias("file_ts"))
    names = F.transform("header", lambda h: F.when(is_kept(h), sanitized(h)))
    data = data_rows(files, heads)
    return emit_cells(data, names, ["object_name", "row_idx", "doc_type", "file_ts",
                                    F.to_date("file_ts").alias("ingestion_date")]).select(
        "object_name", "row_idx", "column_pos", "doc_type", "file_ts", "ingestion_date", "column_name", "value")


def scrub_line_breaks(text: Column) -> Column:
    """Each LF and each CR becomes one space."""
    return F.translate(text, "\n\r", "  ")


ARCHIVE_KEYS = ("object_name", "member")


def archive_files(rows: DataFrame) -> DataFrame:
    members = rows.where(F.col("member").isNotNull())
    date = compact_ymd(first_digit_run(file_name(F.col("object_name"))))
    table = F.regexp_replace(F.regexp_extract(F.regexp_replace(file_name(F.col("member")), r"\.csv$", ""),
                                              r"^[^_]*_(.*)$", 1), "ByClient", "")
    heads = members.where(F.col("row_idx") == 0).select(
        *ARCHIVE_KEYS, F.col("cells").alias("header"), date.alias("file_date"), table.alias("table_name"))
    return heads


def archive_member_ingest_frame(rows: DataFrame) -> DataFrame:
    """ZIP members as dated tables; over-long rows dropped, line breaks scrubbed except in column 1."""
    heads = archive_files(rows).where(F.col("file_date").isNotNull())
    data = file_join(rows.where(F.col("member").isNotNull() & (F.col("row_idx") > 0)), heads, ARCHIVE_KEYS)
    data = data.where(F.size("cells") <= F.size("header"))
    entries = F.transform("header", lambda h, i: F.struct(
        (i + 1).alias("column_pos"), h.alias("column_name"),
        F.when(i == 0, F.get(F.col("cells"), i)).otherwise(scrub_line_breaks(F.get(F.col("cells"), i)))
        .alias("value")))
    return data.select("object_name", "member", "row_idx", F.inline(entries), "table_name", "file_date",
                       mdy_text(F.col("file_date")).alias("data_date")).select(
        "object_name", "member", "row_idx", "column_pos", "table_name", "file_date", "data_date",
        "column_name", "value")


def archive_rejects_frame(rows: DataFrame) -> DataFrame:
    """Dropped over-long rows and archives whose name has no real date, with a reason."""
    heads = archive_files(rows)
    bad = heads.where(F.col("file_date").isNull()).select(
        "object_name", "member", F.lit(None).cast("long").alias("row_idx"), F.lit("bad_date").alias("reason"))
    data = rows.where(F.col("member").isNotNull() & (F.col("row_idx") > 0)).join(
        heads.where(F.col("file_date").isNotNull()), list(ARCHIVE_KEYS))
    long_rows = data.where(F.size("cells") > F.size("header")).select(
        "object_name", "member", "row_idx", F.lit("too_many_fields").alias("reason"))
    return bad.unionByName(long_rows)


def trade_finance_files(rows: DataFrame, check_data_rows: bool = True) -> DataFrame:
    """Per trade finance file: id and line columns, date, and the reject verdict (data-row check optional)."""
    files = files_under(rows, "trade-finance/")
    heads = first_row_headers(files)
    if check_data_rows:
        has_data = files.where(F.col("row_idx") > 0).groupBy(*FILE_KEYS).agg(F.lit(True).alias("has_data"))
        heads = file_join(heads, has_data, how="left")
    else:
        heads = heads.withColumn("has_data", F.lit(True))
    name = file_name(F.col("object_name"))
    id_pos = F.when(F.array_contains("header", "Loan Number"), F.array_position("header", "Loan Number")) \
        .otherwise(F.array_position("header", "Primary Loan ID"))
    line = F.coalesce(*[F.when(name.contains(x), F.lit(x)) for x in TRADE_FINANCE_LINES])
    stamp = F.nullif(F.regexp_extract(name, r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})", 1), F.lit(""))
    reason = (F.when(F.col("id_pos") == 0, F.lit("no_id_column"))
              .when(F.size("header") < MIN_TRADE_FINANCE_COLUMNS, F.lit("too_few_columns"))
              .when(~F.coalesce("has_data", F.lit(False)), F.lit("no_data_rows")))
    out = heads.select(*FILE_KEYS, "header", "has_data", id_pos.alias("id_pos"), line.alias("name_line"),
                       F.array_position("header", "Warehouse Line Allocation").alias("line_pos"),
                       mdy_text(F.try_to_date(stamp, "MM.dd.yyyy")).alias("trade_finance_date"))
    return out.withColumn("reject_reason", reason)


def trade_finance_ingest_frame(rows: DataFrame) -> DataFrame:
    files = trade_finance_files(rows, check_data_rows=False).where(F.col("reject_reason").isNull())
    data = data_rows(files_under(rows, "trade-finance/"), files)
    cell = lambda pos: F.when(pos > 0, F.get(F.col("cells"), pos - 1))
    return data.select("object_name", "row_idx", cell(F.col("id_pos")).alias("loan_number"),
                       F.coalesce("name_line", cell(F.col("line_pos"))).alias("warehouse_line"),
                       "trade_finance_date")


def trade_finance_rejects_frame(rows: DataFrame) -> DataFrame:
    return trade_finance_files(rows).where(F.col("reject_reason").isNotNull()).select("object_name", "reject_reason")


def insurance_sheet_extract_frame(rows: DataFrame) -> DataFrame:
    """Force-placed insurance rows below the first row (after row 0) holding 'loan #'."""
    sheets = files_under(rows, "svc-keystone-merchants/").where(F.col("sheet") == "Force Placed")
    found = sheets.where((F.col("row_idx") > 0) & any_cell_contains(F.col("cells"), "loan #")) \
        .groupBy(*FILE_KEYS).agg(F.min("row_idx").alias("header_row"))
    heads = rows_at(sheets, found).select(
        *FILE_KEYS, "header_row", F.transform("cells", lambda h: snake(h)).alias("names"))
    data = file_join(sheets, heads).where(F.col("row_idx") > F.col("header_row"))
    key_cell = lambda name: F.get(F.col("cells"), F.array_position("names", name).cast("int") - 1)
    data = data.where(key_cell("loan").isNotNull() & key_cell("trans_code").isNotNull())
    return emit_cells(data, F.col("names"), ["object_name", "row_idx"], named_only=False).select(
        "object_name", "row_idx", "column_pos", "column_name", "value")


# ---------------------------------------------------------------- runners

def _rows(spark, tables_dir):
    return read_table(spark, tables_dir, "sheet_rows")


def header_rule_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_rule_catalog_frame(_rows(spark, tables_dir))


def locate_header_rows(spark: SparkSession, tables_dir: str, marker: str = "Loan Number") -> DataFrame:
    return locate_header_rows_frame(_rows(spark, tables_dir), marker)


def grid_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid_trim_frame(_rows(spark, tables_dir))


def servicer_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return servicer_csv_ingest_frame(_rows(spark, tables_dir))


def database_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return database_export_ingest_frame(_rows(spark, tables_dir), read_table(spark, tables_dir, "landed_objects"))


def property_data_ingest(spark: SparkSession, tables_dir: str,
                         valid_from: dt.datetime = DEFAULT_VALID_FROM) -> DataFrame:
    return property_data_ingest_frame(_rows(spark, tables_dir), F.lit(valid_from).cast("timestamp"))


def custody_inventory_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return custody_inventory_ingest_frame(_rows(spark, tables_dir))


def archive_member_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_member_ingest_frame(_rows(spark, tables_dir))


def trade_finance_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_finance_ingest_frame(_rows(spark, tables_dir))


def insurance_sheet_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insurance_sheet_extract_frame(_rows(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB), for tests

NULL_TOKENS_SQL = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', " \
                  "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"

HEADER_RULE_CATALOG_SQL = """
WITH h AS (SELECT object_name, member, sheet, cells FROM sheet_rows
           QUALIFY row_idx = min(row_idx) OVER (PARTITION BY object_name, member, sheet)),
p AS (SELECT *, unnest(generate_series(1, len(cells))) AS column_pos FROM h),
c AS (SELECT object_name, member, sheet, column_pos, cells[column_pos] AS raw,
             len(list_filter(cells[1:column_pos - 1], lambda x: x = cells[column_pos])) AS rep FROM p),
n AS (SELECT *, CASE WHEN raw IS NULL OR raw = '' THEN 'Unnamed: ' || (column_pos - 1)
                     WHEN rep > 0 THEN raw || '.' || rep ELSE raw END AS name FROM c),
k AS (SELECT *, regexp_replace(name, '[^a-zA-Z0-9]', '', 'g') AS alnum FROM n)
SELECT object_name, member, sheet, column_pos::INTEGER AS column_pos, raw, name,
       regexp_replace(regexp_replace(name, '^([0-9])', '_\\1'), '\\.', '_', 'g') AS sanitized,
       regexp_replace(replace(replace(name, ' ', ''), '.', ''), '^([0-9])', '_\\1') AS compact,
       lower(CASE WHEN regexp_matches(alnum, '^[A-Z]') THEN substr(regexp_replace(alnum, '([A-Z])', '_\\1', 'g'), 2)
                  ELSE regexp_replace(alnum, '([A-Z])', '_\\1', 'g') END) AS camel_snake,
       lower(replace(replace(regexp_replace(replace(name, '#', ''), '^\\s+|\\s+$', '', 'g'), chr(10), '_'), ' ', '_'))
           AS snake,
       regexp_matches(name, '^[\\p{L}\\p{N}_#$!@%&]') AS kept
FROM k
"""

LOCATE_HEADER_ROWS_SQL = """
WITH s AS (SELECT * FROM sheet_rows WHERE sheet IS NOT NULL),
f AS (SELECT object_name, sheet, min(row_idx) AS first_row FROM s GROUP BY ALL),
x AS (SELECT s.object_name, s.sheet,
             min(CASE WHEN list_bool_or(list_transform(cells, lambda c: coalesce(contains(lower(c), 'loan number'), FALSE)))
                      THEN s.row_idx END) AS header_any,
             min(CASE WHEN cells[1] = 'Loan Number' THEN s.row_idx END) AS hit
      FROM s JOIN f USING (object_name, sheet) WHERE s.row_idx > f.first_row GROUP BY ALL)
SELECT f.object_name, f.sheet, x.header_any, coalesce(x.hit, f.first_row) AS header_first_cell
FROM f LEFT JOIN x USING (object_name, sheet)
"""

GRID_TRIM_SQL = """
WITH c AS (SELECT object_name, member, sheet, row_idx, cells, unnest(generate_series(1, len(cells))) AS pos
           FROM sheet_rows),
k AS (SELECT object_name, member, sheet, list(DISTINCT pos ORDER BY pos) AS kept FROM c
      WHERE cells[pos] IS NOT NULL GROUP BY ALL),
t AS (SELECT r.object_name, r.member, r.sheet, r.row_idx, list_transform(k.kept, lambda p: r.cells[p]) AS cells
      FROM sheet_rows r JOIN k ON r.object_name = k.object_name AND r.member IS NOT DISTINCT FROM k.member
                                  AND r.sheet IS NOT DISTINCT FROM k.sheet)
SELECT * FROM t WHERE list_bool_or(list_transform(cells, lambda c: c IS NOT NULL))
"""

SERVICER_CSV_INGEST_SQL = f"""
WITH f AS (SELECT * FROM sheet_rows WHERE starts_with(object_name, 'svc-keystone/to-process/')
                                       OR starts_with(object_name, 'subsvc-meridian/')),
h AS (SELECT object_name, cells AS header, regexp_extract(object_name, '[^/]*$') AS name,
             CASE WHEN starts_with(object_name, 'svc-keystone/to-process/') THEN 'servicer_daily'
                  ELSE 'subservicer_daily' END AS feed
      FROM f WHERE row_idx = 0),
hd AS (SELECT *,
              CASE WHEN regexp_matches(regexp_extract(name, '[0-9]+'), '^[0-9]{{8}}$')
                   THEN CAST(try_strptime(regexp_extract(name, '[0-9]+'), '%Y%m%d') AS DATE) END AS file_date,
              regexp_replace(CASE WHEN feed = 'servicer_daily'
                                  THEN regexp_replace(regexp_extract(name, '^[^_]*_(.*)$', 1), '\\.[^.]*$', '')
                                  ELSE split_part(name, '_', 1) END, ' \\([0-9]+\\)$', '') AS table_name
       FROM h),
hp AS (SELECT object_name, header, unnest(generate_series(1, len(header))) AS pos FROM hd),
hc AS (SELECT object_name, pos, header[pos] AS raw,
              len(list_filter(header[1:pos - 1], lambda x: x = header[pos])) AS rep FROM hp),
names AS (SELECT object_name, pos,
                 regexp_replace(regexp_replace(CASE WHEN rep > 0 THEN raw || '.' || rep ELSE raw END,
                                               '^([0-9])', '_\\1'), '\\.', '_', 'g') AS column_name
          FROM hc WHERE raw IS NOT NULL AND raw <> ''),
ok AS (SELECT hd.object_name, hd.file_date, hd.table_name FROM hd
       WHERE file_date IS NOT NULL
         AND EXISTS (SELECT 1 FROM f WHERE f.object_name = hd.object_name AND f.row_idx > 0)
         AND (SELECT count(*) FROM names n WHERE n.object_name = hd.object_name) >= 4)
SELECT d.object_name, d.row_idx, n.pos::INTEGER AS column_pos, ok.table_name, ok.file_date AS ingestion_date,
       strftime(ok.file_date, '%m/%d/%Y') AS data_date, n.column_name,
       CASE WHEN d.cells[n.pos] IN {NULL_TOKENS_SQL} THEN NULL ELSE d.cells[n.pos] END AS value
FROM f d JOIN ok USING (object_name) JOIN names n USING (object_name) WHERE d.row_idx > 0
"""

DATABASE_EXPORT_INGEST_SQL = f"""
WITH a AS (SELECT object_name, max(updated_at) AS arrived FROM landed_objects
           WHERE event_type = 'OBJECT_FINALIZE' AND starts_with(object_name, 'dbexport/dbo/') GROUP BY 1),
f AS (SELECT * FROM sheet_rows WHERE starts_with(object_name, 'dbexport/dbo/')),
h AS (SELECT object_name, cells AS header FROM f WHERE row_idx = 0),
d AS (SELECT f.object_name, f.row_idx, f.cells, h.header, a.arrived,
             unnest(generate_series(1, len(h.header))) AS pos
      FROM f JOIN h USING (object_name) JOIN a USING (object_name) WHERE f.row_idx > 0)
SELECT object_name, row_idx, pos::INTEGER AS column_pos, split_part(object_name, '/', 3) AS table_name,
       CAST(arrived AT TIME ZONE 'UTC' AS DATE) AS ingestion_date, header[pos] AS column_name,
       CASE WHEN cells[pos] IN {NULL_TOKENS_SQL} THEN NULL ELSE cells[pos] END AS value
FROM d
"""

PROPERTY_DATA_INGEST_SQL = f"""
WITH f AS (SELECT *, regexp_extract(object_name, '[^/]*$') AS name FROM sheet_rows
           WHERE starts_with(object_name, 'propdata/')),
h AS (SELECT object_name, cells AS header,
             CASE WHEN contains(name, 'avm') THEN 'avm' WHEN contains(name, 'rent') THEN 'rent'
                  WHEN contains(name, 'hpi') THEN 'hpi' END AS table_name
      FROM f WHERE row_idx = 0),
d AS (SELECT f.object_name, f.row_idx, f.cells, h.header, h.table_name,
             unnest(generate_series(1, len(h.header))) AS pos
      FROM f JOIN h USING (object_name) WHERE f.row_idx > 0 AND h.table_name IS NOT NULL)
SELECT object_name, row_idx, pos::INTEGER AS column_pos, table_name, header[pos] AS column_name,
       CASE WHEN cells[pos] IN {NULL_TOKENS_SQL} THEN NULL ELSE cells[pos] END AS value,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS valid_from, TRUE AS isactive
FROM d
"""

CUSTODY_INVENTORY_INGEST_SQL = """
WITH f AS (SELECT * FROM sheet_rows WHERE starts_with(object_name, 'custody/')),
h AS (SELECT object_name, member, sheet, cells AS header,
             split_part(regexp_extract(object_name, '[^/]*$'), '_', 2) AS doc_type,
             try_strptime(split_part(regexp_extract(object_name, '[^/]*$'), '_', 1), '%Y%m%d%H%M%S') AS file_ts
      FROM f WHERE row_idx = 0),
d AS (SELECT f.object_name, f.row_idx, f.cells, h.header, h.doc_type, h.file_ts,
             unnest(generate_series(1, len(h.header))) AS pos
      FROM f JOIN h ON f.object_name = h.object_name AND f.member IS NOT DISTINCT FROM h.member
                   AND f.sheet IS NOT DISTINCT FROM h.sheet
      WHERE f.row_idx > 0)
SELECT object_name, row_idx, pos::INTEGER AS column_pos, doc_type, file_ts, file_ts::DATE AS ingestion_date,
       regexp_replace(regexp_replace(header[pos], '^([0-9])', '_\\1'), '\\.', '_', 'g') AS column_name,
       cells[pos] AS value
FROM d WHERE regexp_matches(header[pos], '^[\\p{L}\\p{N}_#$!@%&]')
"""

ARCHIVE_MEMBER_INGEST_SQL = """
WITH m AS (SELECT * FROM sheet_rows WHERE member IS NOT NULL),
h AS (SELECT object_name, member, cells AS header,
             CASE WHEN regexp_matches(regexp_extract(regexp_extract(object_name, '[^/]*$'), '[0-9]+'), '^[0-9]{8}$')
                  THEN CAST(try_strptime(regexp_extract(regexp_extract(object_name, '[^/]*$'), '[0-9]+'), '%Y%m%d')
                            AS DATE) END AS file_date,
             replace(regexp_extract(regexp_replace(regexp_extract(member, '[^/]*$'), '\\.csv$', ''),
                                    '^[^_]*_(.*)$', 1), 'ByClient', '') AS table_name
      FROM m WHERE row_idx = 0),
d AS (SELECT m.object_name, m.member, m.row_idx, m.cells, h.header, h.file_date, h.table_name,
             unnest(generate_series(1, len(h.header))) AS pos
      FROM m JOIN h USING (object_name, member)
      WHERE m.row_idx > 0 AND h.file_date IS NOT NULL AND len(m.cells) <= len(h.header))
SELECT object_name, member, row_idx, pos::INTEGER AS column_pos, table_name, file_date,
       strftime(file_date, '%m/%d/%Y') AS data_date, header[pos] AS column_name,
       CASE WHEN pos = 1 THEN cells[pos] ELSE replace(replace(cells[pos], chr(10), ' '), chr(13), ' ') END AS value
FROM d
"""

TRADE_FINANCE_INGEST_SQL = """
WITH f AS (SELECT * FROM sheet_rows WHERE starts_with(object_name, 'trade-finance/')),
h AS (SELECT object_name, cells AS header, regexp_extract(object_name, '[^/]*$') AS name FROM f WHERE row_idx = 0),
k AS (SELECT *,
             CASE WHEN coalesce(list_position(header, 'Loan Number'), 0) > 0 THEN list_position(header, 'Loan Number')
                  ELSE coalesce(list_position(header, 'Primary Loan ID'), 0) END AS id_pos,
             coalesce(list_position(header, 'Warehouse Line Allocation'), 0) AS line_pos,
             CASE WHEN contains(name, 'NBK Line A') THEN 'NBK Line A' WHEN contains(name, 'HCB Facility') THEN 'HCB Facility'
                  WHEN contains(name, 'WSF Repo') THEN 'WSF Repo' END AS name_line,
             strftime(CAST(try_strptime(nullif(regexp_extract(name, '([0-9]{2}\\.[0-9]{2}\\.[0-9]{4})', 1), ''),
                                        '%m.%d.%Y') AS DATE), '%m/%d/%Y') AS tfd
      FROM h)
SELECT d.object_name, d.row_idx, d.cells[k.id_pos] AS loan_number,
       coalesce(k.name_line, CASE WHEN k.line_pos > 0 THEN d.cells[k.line_pos] END) AS warehouse_line,
       k.tfd AS trade_finance_date
FROM f d JOIN k USING (object_name) WHERE d.row_idx > 0 AND k.id_pos > 0 AND len(k.header) >= 3
"""

INSURANCE_SHEET_EXTRACT_SQL = """
WITH s AS (SELECT * FROM sheet_rows WHERE starts_with(object_name, 'svc-keystone-merchants/') AND sheet = 'Force Placed'),
hr AS (SELECT object_name, min(row_idx) AS header_row FROM s
       WHERE row_idx > 0 AND list_bool_or(list_transform(cells, lambda c: coalesce(contains(lower(c), 'loan #'), FALSE)))
       GROUP BY 1),
h AS (SELECT s.object_name, hr.header_row,
             list_transform(s.cells, lambda c: lower(replace(replace(regexp_replace(replace(c, '#', ''),
                            '^\\s+|\\s+$', '', 'g'), chr(10), '_'), ' ', '_'))) AS names
      FROM s JOIN hr ON s.object_name = hr.object_name AND s.row_idx = hr.header_row),
d AS (SELECT s.object_name, s.row_idx, s.cells, h.names FROM s JOIN h USING (object_name)
      WHERE s.row_idx > h.header_row AND s.cells[list_position(h.names, 'loan')] IS NOT NULL
        AND s.cells[list_position(h.names, 'trans_code')] IS NOT NULL),
e AS (SELECT *, unnest(generate_series(1, len(names))) AS pos FROM d)
SELECT object_name, row_idx, pos::INTEGER AS column_pos, names[pos] AS column_name, cells[pos] AS value FROM e
"""


# ---------------------------------------------------------------- writers

def write_servicer_tables(rows: DataFrame, root: str, batch: str | None = None) -> None:
    """Add the new files of a run to the servicer tables by (table_name, ingestion_date), and to the reject table."""
    from servicerlake.sinks.parquet import write_batch
    write_batch(servicer_csv_ingest_frame(rows), f"{root}/tables", ("table_name", "ingestion_date"), batch=batch)
    write_batch(servicer_rejects_frame(rows), f"{root}/rejects", batch=batch)


def write_archive_tables(rows: DataFrame, root: str, batch: str | None = None) -> None:
    """Add the new archives of a run to their member tables by (table_name, file_date), and to the reject table."""
    from servicerlake.sinks.parquet import write_batch
    write_batch(archive_member_ingest_frame(rows), f"{root}/tables", ("table_name", "file_date"), batch=batch)
    write_batch(archive_rejects_frame(rows), f"{root}/rejects", batch=batch)


def write_trade_finance(rows: DataFrame, root: str, run_date: dt.date, batch: str | None = None) -> None:
    """Add the new trade-finance files of a run under its date, and the rejected ones with their reasons."""
    from servicerlake.sinks.parquet import write_batch
    write_run_dated(trade_finance_ingest_frame(rows), f"{root}/tables", run_date, batch)
    write_batch(trade_finance_rejects_frame(rows), f"{root}/rejects", batch=batch)


def write_custody_inventory(rows: DataFrame, root: str) -> None:
    """Replace the (ingestion_date, doc_type, file stamp) partition of each loaded inventory."""
    from servicerlake.sinks.parquet import overwrite_partitions
    df = custody_inventory_ingest_frame(rows).withColumn("file_stamp", F.date_format("file_ts", "yyyyMMddHHmmss"))
    overwrite_partitions(df, root, ("ingestion_date", "doc_type", "file_stamp"))


def write_run_dated(df: DataFrame, root: str, run_date: dt.date, batch: str | None = None) -> None:
    """Add the new files of a run under its date (insurance, trade finance, property data)."""
    from servicerlake.sinks.parquet import write_batch
    write_batch(df.withColumn("run_date", F.lit(run_date)), root, ("run_date",), batch=batch)


def write_wide_tables(long: DataFrame, root: str, keys=("object_name", "row_idx", "ingestion_date")) -> list[str]:
    """Write each table of a long cell table as a wide table: one column per (repaired) column name.

    The column names of each table - its header signature, a few dozen
    names - are the only values collected; the pivot itself is a distributed
    aggregation keyed by row, written partitioned by ``ingestion_date`` with
    partitions replaced on replay.  Returns the tables written.
    """
    from servicerlake.sinks.parquet import overwrite_partitions
    signatures = long.groupBy("table_name", "column_name").agg(F.min("column_pos").alias("pos")).collect()
    names: dict[str, list[tuple[int, str]]] = {}
    for r in signatures:
        names.setdefault(r["table_name"], []).append((r["pos"], r["column_name"]))
    written = []
    for table, cols in sorted(names.items(), key=lambda kv: str(kv[0])):
        ordered = [c for _, c in sorted(cols)]
        wide = (long.where(F.col("table_name") == table).groupBy(*keys)
                .pivot("column_name", ordered).agg(F.first("value")))
        overwrite_partitions(wide, f"{root}/{table}", ("ingestion_date",))
        written.append(table)
    return written


def write_database_exports(rows: DataFrame, events: DataFrame, root: str) -> None:
    """Load the newest upload of each export file, dated by its arrival; it replaces the rows of an older upload."""
    from servicerlake.sinks.uploads import latest_uploads, load_uploads
    exports = latest_uploads(events.where(F.col("object_name").startswith("dbexport/dbo/")))
    load_uploads(database_export_ingest_frame(rows, events), exports, root)


def write_property_tables(rows: DataFrame, root: str, valid_from: dt.datetime = DEFAULT_VALID_FROM,
                          batch: str | None = None) -> None:
    """Add the new property-data files of a run to their tables under the date of ``valid_from``."""
    from servicerlake.sinks.parquet import write_batch
    df = property_data_ingest_frame(rows, F.lit(valid_from).cast("timestamp")) \
        .withColumn("valid_date", F.lit(valid_from.astimezone(dt.timezone.utc).date()))
    write_batch(df, root, ("table_name", "valid_date"), batch=batch)
