"""Landed replies of the loan-servicing API: record tables, typed flattening and loan keys.

Replies are whole JSON documents (up to tens of KB); everything below is a
projection or ``explode`` over one reply, so work spreads with the replies
and nothing is grouped except the key harvest (a partial aggregate).
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.shipping import ship_package
from servicerlake.functions.dates import mdy_text, utc_date
from servicerlake.functions.paths import file_name
from servicerlake.sources.api_replies import (
    VERSION_KEY, api_folder, envelope_values, path_ymd, record_texts, scrub_top_level_strings, unwrap,
)
from servicerlake.sources.tables import read_table

LOAN_CHARGES = "getLoanCharges"
LOAN_PORTFOLIO = "getLoanPortfolio"

CHARGE_SCHEMA = ("array<struct<loanAccount:string,date:string,reference:string,description:string,type:string,"
                 "interestRate:double,unpaidBalance:double,totalDue:double,"
                 "details:array<struct<date:string,payerName:string,amount:double>>>>")
PORTFOLIO_SCHEMA = ("array<struct<loanAccount:string,currentBalance:double,daysLate:int,noteRate:double,"
                    "loanStatus:string,property:struct<city:string,state:string,street:string,zipCode:string>>>")


def _typed_list(body, api: str, schema: str):
    return F.from_json(F.get_json_object(body, f"$.data.{api}"), schema)


def loan_charge_details_frame(replies: DataFrame) -> DataFrame:
    """One row per (charge, payment); a charge without payments gives one row with null payment fields."""
    charges = replies.select("reply_id", F.posexplode(_typed_list(F.col("body"), LOAN_CHARGES, CHARGE_SCHEMA))
                             .alias("record_pos", "c")).where(F.col("c").isNotNull())
    rows = charges.select("reply_id", "record_pos", "c", F.posexplode_outer("c.details").alias("detail_pos", "d"))
    return rows.select(
        "reply_id", "record_pos", "detail_pos", F.col("c.loanAccount").alias("loan_account"),
        F.try_to_date(F.col("c.date")).alias("charge_date"), F.col("c.reference").alias("reference"),
        F.translate(F.col("c.description"), "\n\r\t", "   ").alias("description"),
        F.col("c.type").alias("charge_type"), F.col("c.interestRate").alias("interest_rate"),
        F.col("c.unpaidBalance").alias("unpaid_balance"), F.col("c.totalDue").alias("total_due"),
        F.try_to_date(F.col("d.date")).alias("payment_date"), F.col("d.payerName").alias("payer_name"),
        F.col("d.amount").alias("payment_amount"))


def api_portfolio_flatten_frame(replies: DataFrame) -> DataFrame:
    loans = replies.select("reply_id", "received_at",
                           F.posexplode(_typed_list(F.col("body"), LOAN_PORTFOLIO, PORTFOLIO_SCHEMA))
                           .alias("record_pos", "r")).where(F.col("r").isNotNull())
    return loans.select(
        "reply_id", "record_pos", "received_at", F.col("r.loanAccount").alias("loan_account"),
        F.col("r.currentBalance").alias("current_balance"), F.col("r.daysLate").alias("days_late"),
        F.col("r.noteRate").alias("note_rate"), F.col("r.loanStatus").alias("loan_status"),
        F.col("r.property.city").alias("city"), F.col("r.property.state").alias("state"),
        F.col("r.property.street").alias("street"), F.col("r.property.zipCode").alias("zip_code"))


def api_key_harvest_frame(replies: DataFrame) -> DataFrame:
    """Distinct (api, loan account) pairs over every list of every reply, with first sighting and reply count."""
    entries = replies.select("reply_id", "received_at",
                             F.explode(envelope_values(F.col("body"))).alias("api", "value"))
    entries = entries.where(F.col("api") != VERSION_KEY)
    records = entries.select("reply_id", "received_at", "api",
                             F.explode(record_texts(F.col("value"))).alias("record")).where(F.col("record").isNotNull())
    v = F.try_parse_json(F.col("record"))
    account = F.try_variant_get(v, "$.loanAccount", "variant")
    keyed = records.select("reply_id", "received_at", "api",
                           F.when(F.schema_of_variant(account) == "STRING",
                                  F.variant_get(v, "$.loanAccount", "string")).alias("loan_account"))
    return keyed.where(F.col("loan_account").isNotNull()).groupBy("api", "loan_account").agg(
        F.min("received_at").alias("first_seen"), F.count_distinct("reply_id").alias("replies"))


def _reply_records(replies: DataFrame) -> DataFrame:
    u = unwrap(replies)
    first = F.get(F.col("keys"), 0)
    usable = u.where((F.size("keys") > 0) & (first != VERSION_KEY))
    return usable.select("reply_id", "object_name", record_texts(F.col("first_value")).alias("records"))


def api_reply_ingest_frame(replies: DataFrame) -> DataFrame:
    """Records of the first API list of each reply, dated by path, with control characters scrubbed."""
    ship_package(replies.sparkSession)
    recs = _reply_records(replies).select(
        "reply_id", "object_name", F.posexplode("records").alias("record_pos", "raw")).where(F.col("raw").isNotNull())
    file_date = path_ymd(F.col("object_name"))
    return recs.select("reply_id", "record_pos", api_folder(F.col("object_name")).alias("table_name"),
                       file_date.alias("file_date"), mdy_text(file_date).alias("data_date"),
                       scrub_top_level_strings(F.col("raw")).alias("record"))


def api_reply_failures_frame(replies: DataFrame) -> DataFrame:
    """Replies whose first list is empty or not a list."""
    recs = _reply_records(replies)
    return recs.where(F.col("records").isNull() | (F.size("records") == 0)).select(
        "reply_id", "object_name",
        F.when(F.col("records").isNull(), F.lit("not_a_list")).otherwise(F.lit("empty_list")).alias("reason"))


def raw_reply_landing_frame(replies: DataFrame) -> DataFrame:
    d = utc_date(F.col("received_at"))
    path = F.concat_ws("/", F.year(d).cast("string"), F.month(d).cast("string"), F.dayofmonth(d).cast("string"),
                       api_folder(F.col("object_name")), file_name(F.col("object_name")))
    return replies.select("reply_id", path.alias("landing_path"), "body")


def write_raw_replies(landing: DataFrame, root: str) -> DataFrame:
    """Write each body byte for byte to ``root/landing_path`` from the executors.

    Uses the Arrow file-system layer, so ``root`` may be a local path or an
    object-store URI.  A re-run writes the same bytes to the same paths, so a
    retried task is harmless.  Returns the written paths and sizes.
    """

    def write(batches):
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root if "://" in root else os.path.abspath(root))
        for pdf in batches:
            sizes = []
            for rel, body in zip(pdf["landing_path"], pdf["body"]):
                target = f"{base.rstrip('/')}/{rel}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                data = body.encode("utf-8")
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"reply_id": pdf["reply_id"], "landing_path": pdf["landing_path"],
                                "bytes": pd.Series(sizes, dtype="int64")})

    ship_package(landing.sparkSession)
    return landing.mapInPandas(write, "reply_id long, landing_path string, bytes long")


def write_record_tables(records: DataFrame, root: str, batch: str | None = None) -> None:
    """Add the new replies of a run to each API's table under ``root/parquet``, with a CSV copy of that run.

    The CSV copy is written from the stored batch, so both hold the same replies.
    """
    from servicerlake.sinks.parquet import write_batch
    batch = batch or uuid.uuid4().hex
    out = records.withColumnRenamed("file_date", "ingestion_date")
    write_batch(out, os.path.join(root, "parquet"), ("table_name", "ingestion_date"), batch=batch)
    stored = out.sparkSession.read.parquet(os.path.join(root, "parquet")).where(F.col("batch").cast("string") == batch)
    (stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", "table_name", "ingestion_date").option("header", True).csv(os.path.join(root, "csv")))


# ---------------------------------------------------------------- runners

def _replies(spark, tables_dir):
    return read_table(spark, tables_dir, "api_replies")


def loan_charge_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_charge_details_frame(_replies(spark, tables_dir))


def api_portfolio_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_portfolio_flatten_frame(_replies(spark, tables_dir))


def api_key_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_key_harvest_frame(_replies(spark, tables_dir))


def api_reply_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_reply_ingest_frame(_replies(spark, tables_dir))


def raw_reply_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reply_landing_frame(_replies(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB), for tests

LOAN_CHARGE_DETAILS_SQL = """
WITH c AS (SELECT reply_id, unnest(CAST(json_extract(body, '$.data.getLoanCharges') AS JSON[])) AS c,
                  generate_subscripts(CAST(json_extract(body, '$.data.getLoanCharges') AS JSON[]), 1) - 1 AS record_pos
           FROM api_replies WHERE json_extract(body, '$.data.getLoanCharges') IS NOT NULL),
cc AS (SELECT * FROM c WHERE json_type(c) <> 'NULL'),
d AS (SELECT cc.*, CAST(json_extract(c, '$.details') AS JSON[]) AS details FROM cc),
x AS (SELECT reply_id, record_pos, c, NULL::INTEGER AS detail_pos, NULL::JSON AS d FROM d
      WHERE details IS NULL OR len(details) = 0
      UNION ALL
      SELECT reply_id, record_pos, c, (generate_subscripts(details, 1) - 1)::INTEGER, unnest(details) FROM d
      WHERE len(details) > 0)
SELECT reply_id, record_pos::INTEGER AS record_pos, detail_pos, c->>'loanAccount' AS loan_account,
       TRY_CAST(c->>'date' AS DATE) AS charge_date, c->>'reference' AS reference,
       replace(replace(replace(c->>'description', chr(10), ' '), chr(13), ' '), chr(9), ' ') AS description,
       c->>'type' AS charge_type, TRY_CAST(c->>'interestRate' AS DOUBLE) AS interest_rate,
       TRY_CAST(c->>'unpaidBalance' AS DOUBLE) AS unpaid_balance, TRY_CAST(c->>'totalDue' AS DOUBLE) AS total_due,
       TRY_CAST(d->>'date' AS DATE) AS payment_date, d->>'payerName' AS payer_name,
       TRY_CAST(d->>'amount' AS DOUBLE) AS payment_amount
FROM x
"""

API_PORTFOLIO_FLATTEN_SQL = """
WITH r AS (SELECT reply_id, received_at,
                  unnest(CAST(json_extract(body, '$.data.getLoanPortfolio') AS JSON[])) AS r,
                  generate_subscripts(CAST(json_extract(body, '$.data.getLoanPortfolio') AS JSON[]), 1) - 1 AS record_pos
           FROM api_replies WHERE json_extract(body, '$.data.getLoanPortfolio') IS NOT NULL)
SELECT reply_id, record_pos::INTEGER AS record_pos, received_at, r->>'loanAccount' AS loan_account,
       TRY_CAST(r->>'currentBalance' AS DOUBLE) AS current_balance, TRY_CAST(r->>'daysLate' AS INTEGER) AS days_late,
       TRY_CAST(r->>'noteRate' AS DOUBLE) AS note_rate, r->>'loanStatus' AS loan_status,
       r->'property'->>'city' AS city, r->'property'->>'state' AS state, r->'property'->>'street' AS street,
       r->'property'->>'zipCode' AS zip_code
FROM r WHERE json_type(r) <> 'NULL'
"""

API_KEY_HARVEST_SQL = """
WITH k AS (SELECT reply_id, received_at, body, unnest(json_keys(json_extract(body, '$.data'))) AS api FROM api_replies),
l AS (SELECT reply_id, received_at, api,
             unnest(CAST(json_extract(json_extract(body, '$.data'), '$."' || api || '"') AS JSON[])) AS rec
      FROM k WHERE api <> 'getApiVersion'
        AND json_type(json_extract(json_extract(body, '$.data'), '$."' || api || '"')) = 'ARRAY')
SELECT api, rec->>'loanAccount' AS loan_account, min(received_at) AS first_seen, count(DISTINCT reply_id) AS replies
FROM l WHERE json_type(rec) = 'OBJECT' AND json_type(rec, '$.loanAccount') = 'VARCHAR'
GROUP BY ALL
"""

API_REPLY_INGEST_SQL = """
WITH d AS (SELECT reply_id, object_name, json_extract(body, '$.data') AS data FROM api_replies),
f AS (SELECT *, json_keys(data)[1] AS first_key FROM d WHERE json_type(data) = 'OBJECT' AND len(json_keys(data)) > 0),
l AS (SELECT reply_id, object_name, CAST(json_extract(data, '$."' || first_key || '"') AS JSON[]) AS recs FROM f
      WHERE first_key <> 'getApiVersion' AND json_type(json_extract(data, '$."' || first_key || '"')) = 'ARRAY'),
r AS (SELECT reply_id, object_name, unnest(recs) AS rec, generate_subscripts(recs, 1) - 1 AS record_pos FROM l),
p AS (SELECT *, CAST(try_strptime(regexp_extract_all(object_name, '[0-9]+')[1] || '-' ||
                 regexp_extract_all(object_name, '[0-9]+')[2] || '-' || regexp_extract_all(object_name, '[0-9]+')[3],
                 '%Y-%m-%d') AS DATE) AS file_date
      FROM r WHERE json_type(rec) <> 'NULL')
SELECT reply_id, record_pos::INTEGER AS record_pos, split_part(object_name, '/', 2) AS table_name, file_date,
       strftime(file_date, '%m/%d/%Y') AS data_date,
       (SELECT '{' || string_agg(to_json(k) || ':' ||
               CASE WHEN json_type(rec, '$."' || k || '"') = 'VARCHAR'
                    THEN to_json(replace(replace(replace(rec->>('$."' || k || '"'), chr(10), ' '), chr(13), ' '),
                                         chr(9), ' '))
                    ELSE CAST(json_extract(rec, '$."' || k || '"') AS VARCHAR) END, ',') || '}'
        FROM (SELECT unnest(json_keys(rec)) AS k)) AS record
FROM p
"""

RAW_REPLY_LANDING_SQL = """
SELECT reply_id,
       year(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) || '/' || month(CAST(received_at AT TIME ZONE 'UTC' AS DATE))
       || '/' || day(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) || '/' || split_part(object_name, '/', 2) || '/'
       || regexp_extract(object_name, '[^/]*$') AS landing_path,
       body
FROM api_replies
"""


# ---------------------------------------------------------------- per-key requests

FETCH_SCHEMA = "api string, loan_account string, status string, record_pos int, record string, error string"


def _records_of(text: str, api_name: str) -> list:
    """Flatten one reply: lists become their non-null items, a single object is wrapped, empty gives nothing."""
    import json
    data = (json.loads(text) or {}).get("data") or {}
    value = data.get(api_name)
    if value is None:
        return []
    if isinstance(value, list):
        return [v for v in value if v is not None]
    return [value]


def fetch_keyed_frame(keys: DataFrame, transport, unkeyed: tuple[str, ...] = (), partitions: int = 8,
                      retries: int = 3) -> DataFrame:
    """Request every ``(api, loan_account)`` through ``transport`` on the executors.

    Keys are spread over ``partitions`` tasks, which bounds the request
    concurrency.  Each request is retried ``retries`` times; a failure becomes
    a row with ``status = 'failed'`` and the error, an empty reply a row with
    ``status = 'empty'``.  APIs in ``unkeyed`` ignore the key and are
    requested once.  Requests must be read-only, since a retried task repeats
    them.
    """
    import json

    keyed = keys.where(~F.col("api").isin(*unkeyed)) if unkeyed else keys
    plan = keyed.select("api", "loan_account").distinct()
    if unkeyed:
        once = keys.sparkSession.createDataFrame([(a, None) for a in unkeyed], "api string, loan_account string")
        plan = plan.unionByName(once)
    plan = plan.repartition(partitions, "api", "loan_account")

    def run(batches):
        for pdf in batches:
            out = []
            for api_name, key in zip(pdf["api"], pdf["loan_account"]):
                key = None if key is None or (isinstance(key, float) and pd.isna(key)) else key
                error = None
                for _ in range(retries):
                    try:
                        text = transport.get(api_name, key)
                        error = None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                if error is not None:
                    out.append((api_name, key, "failed", None, None, error))
                    continue
                records = _records_of(text, api_name) if text else []
                if not records:
                    out.append((api_name, key, "empty", None, None, None))
                for i, rec in enumerate(records):
                    out.append((api_name, key, "ok", i, json.dumps(rec, ensure_ascii=False), None))
            yield pd.DataFrame(out, columns=["api", "loan_account", "status", "record_pos", "record", "error"]) \
                .astype({"record_pos": "Int32"})

    ship_package(keys.sparkSession)
    return plan.mapInPandas(run, FETCH_SCHEMA)
