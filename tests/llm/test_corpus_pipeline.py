"""All stages of the corpus pipeline over a small table; the texts are made up."""

from __future__ import annotations

from made_up_text import prose

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, score double, lang_pred string, row long"


def test_every_stage_takes_effect_and_keeps_other_columns(spark, tmp_path):
    clean = [(i, prose(i, 60), "en", "a", 7.5, "x", i) for i in range(1, 21)]
    rows = [*clean, (30, prose(5, 60) + " end", "en", "a", 7.5, "x", 30), (31, "12 ## 34", "en", "a", 7.5, "x", 31), (32, None, None, None, None, None, None),
            (33, "too short", "en", "a", 7.5, "x", 33), (34, prose(90, 20) + " " + prose(91, 40), "en", "a", 7.5, "x", 34)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(91, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0 and kept.count() == 23
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    assert len(ids & {5, 30}) == 1 and ids - {30, 5} == set(range(1, 21)) - {5}
    assert all((r.score, r.lang_pred, r.row) == (7.5, "x", r.doc_id) and r.decodes_exactly and r.token_ids for r in found)
