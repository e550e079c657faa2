"""Stages of the corpus pipeline on odd documents made up here, with columns whose names the stages use themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_with_taken_names(spark):
    line = "this line of seven words is repeated"
    texts = [None, "", line, f"{line}\nnew words here", "a b c " * 50]
    rows = [(k, t, "en", None if k == 1 else "s", 0, "r", f"x{k}", 5, "c") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, removed string, repeats string, size int, copies string")
    cleaned = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert cleaned.columns == docs.columns and cleaned.drop("text", "n_chars").exceptAll(docs.drop("text", "n_chars")).isEmpty()
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert len(kept) == 5 and kept[2] == line and line not in kept[3] and "new words here" in kept[3]
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.distinct().exceptAll(docs).isEmpty()
    assert corpus_pipeline.drop_repeated_passages(spark, docs.where(F.lit(False)), "").count() == 0
