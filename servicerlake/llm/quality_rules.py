"""Quality rules whose thresholds adapt to each language and source.

Every text is measured with column expressions.  The measures of each language
and source are summarised in quantile sketches, and a document fails when a
measure lies far beyond the middle half of its own group.  Sketches merge, so a
small group borrows the sketch of its language, and a small language that of the
whole corpus, without reading the documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.operators.materialize import materialize
from servicerlake.sources.tables import read_table

_SPACES = " \t\n\x0b\f\r"
_WINDOW = 5
# Measures per word that mark junk when they are high, and the least spread that a group is credited with.
_LEAST_SPREAD = {"symbols": 0.05, "capitals": 0.05, "repeats": 0.05, "duplicate_lines": 0.02}
# Documents that a group needs for thresholds of its own.
LEAST_GROUP = 200


def measured(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with the measures of each whole text; columns of the same names are replaced.

    ``n_words`` and ``word_chars`` count words and the characters in them,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words inside five-word windows
    that occur more than once, ``n_capital_pairs`` two capitals in a row.  A null
    text has zeros.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    counted = documents.withColumns({
        "_words": F.transform(words, lambda word: F.xxhash64(word)),
        "_lines": lines,
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_capital_pairs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}")).cast("long"),
    })
    word = F.col("_words")
    windows = F.when(F.size(word) >= _WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(word) - _WINDOW), lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(_WINDOW)))))
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": windows,
    }).drop("_words", "_lines")
    # Only texts with a repeated window are sorted: equal windows then lie side by side.
    repeated = F.size("_windows") > F.size(F.array_distinct("_windows"))
    counted = counted.withColumn("_sorted", F.when(repeated, F.array_sort(
        F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("place")))))).drop("_windows")
    equal = lambda entry, j: F.get("_sorted", j)["window"].eqNullSafe(entry["window"])
    places = F.array_sort(F.transform(
        F.filter("_sorted", lambda entry, j: equal(entry, j + 1) | ((j > 0) & equal(entry, F.greatest(j - 1, F.lit(0))))),
        lambda entry: entry["place"]))
    covered = F.aggregate(
        places, F.struct(F.lit(-_WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda seen, place: F.struct(place.alias("last"),
                                     (seen["words"] + F.least(place - seen["last"], F.lit(_WINDOW))).alias("words")),
        lambda seen: seen["words"])
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted")


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeat."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {"symbols": F.col("n_symbols") / words, "capitals": F.col("n_capital_pairs") / words,
            "repeats": F.col("n_repeat_words") / words, "duplicate_lines": F.col("n_dup_lines") / words}


def thresholds(measures: DataFrame, language_column: str = "lang", source_column: str = "source",
               reach: float = 6.0) -> DataFrame:
    """(language, source, one upper limit per measure) for every language and source in ``measures``.

    A limit is the upper quartile plus ``reach`` times the distance between the
    quartiles, or times a least spread where a group hardly varies.  Sketches are
    built with map-side partial aggregation, so a group may hold most rows.
    """
    names = list(_LEAST_SPREAD)
    values = measures.where(~base_failed()).select(
        F.col(language_column).alias("_lang"), F.col(source_column).alias("_source"),
        *(c.alias(n) for n, c in _measures().items()))
    own = materialize(values.groupBy("_lang", "_source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(n, F.lit(400)).alias(n) for n in names)))
    merged = lambda *keys: own.groupBy(*keys).agg(
        F.sum("n").alias(f"n{len(keys)}"), *(F.kll_merge_agg_double(n).alias(f"{n}{len(keys)}") for n in names))
    of_language = merged("_lang").withColumnRenamed("_lang", "_of")
    groups = own.join(of_language, F.col("_lang").eqNullSafe(F.col("_of"))).join(F.broadcast(merged()))
    chosen = lambda n: (F.when(F.col("n") >= LEAST_GROUP, F.col(n)).when(F.col("n1") >= LEAST_GROUP, F.col(f"{n}1"))
                        .otherwise(F.col(f"{n}0")))
    quartile = lambda n, q: F.kll_sketch_get_quantile_double(chosen(n), F.lit(q))
    limit = lambda n, spread: (quartile(n, 0.75) + reach * F.greatest(quartile(n, 0.75) - quartile(n, 0.25), F.lit(spread)))
    return materialize(groups.select("_lang", "_source", *(limit(n, s).alias(f"_most_{n}") for n, s in _LEAST_SPREAD.items())))


def judged(measures: DataFrame, limits: DataFrame, language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and no measure is above the
    limit of its language and source.  Nulls form a language and a source of
    their own.  A group without limits (none of its documents passed the base
    rules) has nothing that could be kept.
    """
    within = F.lit(True)
    for name, value in _measures().items():
        within = within & (value <= F.col(f"_most_{name}"))
    same = F.col(language_column).eqNullSafe(F.col("_lang")) & F.col(source_column).eqNullSafe(F.col("_source"))
    return (measures.join(limits, same, "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).drop(*limits.columns))


def passing(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that pass the rules, with their own columns.

    Each text is measured once; the measures are stored without the texts.
    ``documents`` must be a stored table, so that its rows have the same order each
    time they are read.
    """
    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    measures = materialize(measured(numbered.select("_row", text_column, "lang", "source"), text_column).drop(text_column))
    failed = materialize(judged(measures, thresholds(measures)).where(~F.col("kept")).select("_row"))
    return numbered.join(failed, "_row", "left_anti").select(*documents.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether the rules keep it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    measures = materialize(measured(documents).drop("text"))
    return judged(measures, thresholds(measures)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capital_pairs")
