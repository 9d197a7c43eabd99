"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on.
``run`` writes every stage's result as a Parquet table in the shared folder that
``spark.checkpoint.dir`` names and reads it back for the next stage, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicerlake.llm import byte_bpe, decontaminate, jaccard_join, language, quality_rules
from servicerlake.session import checkpoint_root
from servicerlake.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a recognisable language; those without text or without any letter go."""
    model = language.train(docs)
    # The verdict's columns may not meet those of the documents, so these are numbered meanwhile.
    numbered = docs.toDF(*map(str, range(len(docs.columns))))
    judged = language.identify(numbered, model, text_column=str(docs.columns.index("text")))
    return judged.where(F.col("lang_pred") != language.UNKNOWN).select(*numbered.columns).toDF(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the rules of their language and source."""
    return quality_rules.passing(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids, and whether the ids decode to the text again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.MULTILINGUAL_RANKS)
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("decodes_exactly", exact).drop("decoded")


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last stage's table."""
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
