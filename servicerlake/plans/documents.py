"""Counsel documents changed since the last loaded day, flattened to text fields.

The export keeps nested objects (``matter.counsel.firm``) and arrays.  Each
leaf of a nested struct becomes a field path; arrays stay whole as JSON text;
instants are written as UTC text.  The leaf list comes from the schema (not
from the data), so flattening is a single projection and ``explode``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, TimestampNTZType, TimestampType

from servicerlake.functions.dates import utc_midnight, utc_text
from servicerlake.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def leaf_columns(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, Column]]:
    """``(path, text value)`` for every leaf of the schema's nested structs."""
    out = []
    for field in schema.fields:
        path = (*prefix, field.name)
        col = F.col(path[0])
        for p in path[1:]:
            col = col.getField(p)
        t = field.dataType
        if isinstance(t, StructType):
            out.extend(leaf_columns(t, path))
        elif isinstance(t, ArrayType | MapType):
            out.append((".".join(path), F.to_json(col)))
        elif isinstance(t, TimestampType):
            out.append((".".join(path), utc_text(col)))
        elif isinstance(t, TimestampNTZType):
            out.append((".".join(path), F.date_format(col, "yyyy-MM-dd HH:mm:ss")))
        else:
            out.append((".".join(path), col.cast("string")))
    return out


def changed_since(docs: DataFrame, as_of: dt.date, last_partition: dt.date | None) -> tuple[DataFrame, dt.date]:
    """Documents created or updated since the resume point, and the partition date they load into.

    Resuming from the newest loaded partition: that day again if it is
    yesterday, otherwise the day after it.  With no partition, everything.
    """
    if last_partition is None:
        return docs, as_of - dt.timedelta(days=1)
    start = last_partition if last_partition == as_of - dt.timedelta(days=1) else last_partition + dt.timedelta(days=1)
    t = utc_midnight(F.lit(start))
    picked = docs.where((F.col("created_on") >= t) | (F.col("updated_on") >= t))
    return picked, start


def counsel_document_extract_frame(docs: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                                   last_partition: dt.date | None = None) -> DataFrame:
    picked, day = changed_since(docs, as_of, last_partition)
    leaves = leaf_columns(docs.schema)
    entries = F.array(*[F.struct(F.lit(p).alias("path"), F.lit(p.replace(".", "_")).alias("column_name"),
                                 v.alias("value")) for p, v in leaves])
    return picked.select("doc_key", F.inline(entries)).withColumn("ingested_date", F.lit(day))


def unique_names(names: list[str]) -> list[str]:
    """Make flattened names unique: a later clash gets '_2', '_3', ..."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0) + 1
        seen[n] = k
        out.append(n if k == 1 else f"{n}_{k}")
    return out


def flatten_wide(docs: DataFrame) -> DataFrame:
    """One column per leaf with unique names (``property.address`` and ``property_address`` both kept)."""
    leaves = leaf_columns(docs.schema)
    names = unique_names([p.replace(".", "_") for p, _ in leaves])
    return docs.select(*[v.alias(n) for (_, v), n in zip(leaves, names)])


def write_daily_partition(docs: DataFrame, root: str, as_of: dt.date = DEFAULT_AS_OF,
                          last_partition: dt.date | None = None) -> None:
    """Overwrite the ``ingested_date`` partition with the flattened changed documents."""
    picked, day = changed_since(docs, as_of, last_partition)
    flat = flatten_wide(picked).withColumn("ingested_date", F.lit(day))
    flat.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingested_date") \
        .parquet(os.path.join(root, "counsel_documents"))


def latest_partition(spark: SparkSession, root: str) -> dt.date | None:
    """The newest loaded ``ingested_date``, or None before the first load (the resume point)."""
    path = os.path.join(root, "counsel_documents")
    from servicerlake.sinks.parquet import dataset_exists
    if not dataset_exists(spark, path):
        return None
    return spark.read.parquet(path).select(F.max("ingested_date")).first()[0]


def counsel_document_extract(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                             last_partition: dt.date | None = None) -> DataFrame:
    return counsel_document_extract_frame(read_table(spark, tables_dir, "counsel_docs"), as_of, last_partition)


COUNSEL_DOCUMENT_EXTRACT_SQL = """
WITH d AS (SELECT * FROM counsel_docs),
l AS (
    SELECT doc_key, 'doc_key' AS path, doc_key AS value FROM d
    UNION ALL SELECT doc_key, 'created_on', strftime(created_on AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM d
    UNION ALL SELECT doc_key, 'updated_on', strftime(updated_on AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM d
    UNION ALL SELECT doc_key, 'matter.loan_number', matter.loan_number FROM d
    UNION ALL SELECT doc_key, 'matter.status', matter.status FROM d
    UNION ALL SELECT doc_key, 'matter.counsel.firm', matter.counsel.firm FROM d
    UNION ALL SELECT doc_key, 'matter.counsel.attorney', matter.counsel.attorney FROM d
    UNION ALL SELECT doc_key, 'property.address', property.address FROM d
    UNION ALL SELECT doc_key, 'property.city', property.city FROM d
    UNION ALL SELECT doc_key, 'property_address', property_address FROM d
    UNION ALL SELECT doc_key, 'tags', CAST(to_json(tags) AS VARCHAR) FROM d
    UNION ALL SELECT doc_key, 'notes', notes FROM d
)
SELECT doc_key, path, replace(path, '.', '_') AS column_name, value, DATE '2024-12-31' AS ingested_date FROM l
"""
