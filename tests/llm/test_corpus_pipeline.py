"""The corpus pipeline on made-up documents, planted cases included."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from taxilens.llm.scratch import saved


def corpus():
    """Made-up documents in two invented vocabularies; the credential is made up too."""
    rng = random.Random(4)
    words = {"en": [f"{a}ing" for a in "bcdfghklmnprst"] + ["the", "of"], "fr": [f"{a}eau" for a in "bcdfghklmnprst"] + ["le", "des"]}
    rows = []
    for i in range(80):
        lang = "en" if i % 2 else "fr"
        rows.append([i, " ".join(rng.choices(words[lang], k=rng.randint(40, 120))), lang, f"s{i % 3}", None])
    rows.append([100, rows[0][1], None, "s0", 5])  # exact copy
    rows.append([101, rows[1][1] + " end", None, None, 5])  # near copy
    rows.append([102, "1234 5678", "en", "s1", 9])  # no language
    rows.append([103, None, None, None, None])
    rows[3][1] += " password=hunter22"
    return rows


def test_each_stage_takes_effect_and_keeps_the_rest(spark, tmp_path):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, lang string, source string, n_chars long")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, str(tmp_path)), "test")
        seen[name] = docs.collect()
        if name != "pack_sequences":
            assert docs.columns == columns
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    assert ids["label_languages"] == {*range(80), 100, 101}
    assert ids["drop_near_duplicates"] == ids["remove_secrets"] == set(range(80))
    text = {r.doc_id: r.text for r in seen["remove_secrets"]}
    assert text[3].endswith(" <assign>") and text[5] == corpus()[5][1]
    mixed = seen["mix_to_weights"]
    assert ids["pack_sequences"] == {r.doc_id for r in mixed}
    assert sum(r.piece == 0 for r in seen["pack_sequences"]) == len(mixed)


def test_unlabelled_corpus_is_kept(spark, tmp_path):
    rows = [(i, text, None, "s", n) for i, text, _, _, n in corpus()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.label_languages(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {*range(80), 100, 101} and all(r.lang is None for r in found)


def test_run_takes_the_documents_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(corpus(), schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_empty_corpus(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_extra_columns_pass_whatever_their_names(spark, tmp_path):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, lang string, source string, n_chars long")
    extra = ["secrets", "kinds", "_kinds", "found", "_found", "copy", "_copy", "times", "_times"]
    docs = docs.select("*", *(F.col("doc_id").alias(name) for name in extra))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, str(tmp_path)), "test")
        wrong = [f"{c} is distinct from doc_id" for c in extra]
        assert docs.count() and docs.where(" or ".join(wrong)).count() == 0, name
    assert corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).count() >= docs.count()


def test_given_labels_stay_and_missing_ones_are_filled(spark, tmp_path):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, lang string, source string, n_chars long")
    odd = docs.withColumn("lang", F.expr("if(doc_id = 2, 'en', if(doc_id = 4, null, lang))"))
    found = {r.doc_id: r.lang for r in corpus_pipeline.label_languages(spark, odd, str(tmp_path)).collect()}
    assert found[2] == "en" and found[4] == "fr"
