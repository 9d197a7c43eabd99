"""Loan-servicing API replies: the ``{"data": {"<api>": [record or null, ...]}}`` envelope.

Unwrapping stays in the JVM: ``json_object_keys`` gives the envelope keys in
their original order, ``from_json`` to a ``map<string,string>`` gives each
key's raw JSON value, and ``from_json`` to ``array<string>`` splits a list
into raw record texts.  Typed flattening then uses ``from_json`` with a
declared schema.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from servicerlake.functions.dates import ymd_date

VERSION_KEY = "getApiVersion"


def data_object(body: Column) -> Column:
    return F.get_json_object(body, "$.data")


def envelope_keys(body: Column) -> Column:
    """Keys of the ``data`` object, in document order (null when it is not an object)."""
    return F.json_object_keys(data_object(body))


def envelope_values(body: Column) -> Column:
    """``map<key, raw JSON text>`` of the ``data`` object."""
    return F.from_json(data_object(body), MapType(StringType(), StringType()))


def record_texts(list_text: Column) -> Column:
    """Raw JSON text of each element of a JSON list (null elements stay null)."""
    return F.from_json(list_text, ArrayType(StringType()))


def api_folder(object_name: Column) -> Column:
    """The API name: the folder after 'api-landing/'."""
    return F.get(F.split(object_name, "/"), 1)


def path_ymd(object_name: Column) -> Column:
    """Date from the first three digit runs of a path, read as year, month, day."""
    runs = F.regexp_extract_all(object_name, F.lit("[0-9]+"), 0)
    return ymd_date(F.get(runs, 0), F.get(runs, 1), F.get(runs, 2))


def _scrub(text):
    if text is None:
        return None
    obj = json.loads(text)
    if isinstance(obj, dict):
        obj = {k: (v.replace("\n", " ").replace("\r", " ").replace("\t", " ") if isinstance(v, str) else v)
               for k, v in obj.items()}
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


@F.pandas_udf(StringType())
def scrub_top_level_strings(records: pd.Series) -> pd.Series:
    """Replace LF, CR and tab inside a record's top-level string values; nested values are kept.

    A small Arrow-batched helper: telling top-level strings from nested ones
    and from numbers needs a JSON parse, which no built-in expression offers.
    """
    return records.map(_scrub)


def unwrap(replies: DataFrame) -> DataFrame:
    """Replies with their envelope keys, first key and the raw list of the first key."""
    keys = envelope_keys(F.col("body"))
    return replies.select(
        "reply_id", "object_name", "received_at", keys.alias("keys"),
        F.try_element_at(envelope_values(F.col("body")), F.get(keys, 0)).alias("first_value"))
