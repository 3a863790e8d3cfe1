"""Held-out accuracy and odd texts of language identification."""

import os

from pyspark.sql import functions as F

from taxilens.llm.languages import fit_languages, identify, predicted_language


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 2
    model = fit_languages(docs.where(~held_out), per_language=100)
    found = docs.where(held_out & F.col("lang").isNotNull()).select("lang", predicted_language("text", model).alias("p")).collect()
    assert len(found) > 100
    assert sum(r.lang == r.p.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.p.score <= 1 for r in found)


def test_texts_without_letters_are_unknown(spark):
    rows = [(i, ("der die das " if i % 2 else "the of and ") * 5, "de" if i % 2 else "en") for i in range(40)]
    odd = [(90, None, "en"), (91, "", None), (92, "12 +- 😀", None), (93, "é", None), (94, "the and " * 50_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    found = {r.doc_id: r.p for r in docs.select("doc_id", predicted_language("text", model).alias("p")).collect()}
    assert [found[i].lang for i in (90, 91, 92)] == ["und"] * 3 and found[90].score == 0
    assert found[93].lang in ("de", "en") and found[94].lang == "en"
    assert all(found[i].lang == lang for i, _, lang in rows)


def test_few_labels(spark):
    none = fit_languages(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))
    assert identify("some text", none) == ("und", 0.0)
    one = fit_languages(spark.createDataFrame([(1, "ein Text", "de")], "doc_id long, text string, lang string"))
    assert identify("some text", one) == ("de", 1.0)


def test_three_related_languages_and_one_other(spark):
    words = {"en": "the of and ", "de": "der und das ", "nl": "het een van ", "fr": "le la et "}
    rows = [(4 * i + j, w * (i % 9 + 1), lang) for i in range(30) for j, (lang, w) in enumerate(words.items())]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.pair_machines) == 3 and len(model.family_machines) == 2
    assert all(identify(w * 3, model)[0] == lang for lang, w in words.items())


def test_languages_with_shared_or_missing_ids_are_learned(spark):
    words = {"en": ("the of and ", 1), "de": ("der und das ", None), "nl": ("het een van ", 7)}
    rows = [(doc_id, w * (i % 40 + 1), lang) for i in range(3000) for lang, (w, doc_id) in words.items()]
    rows += [(3, "le la et ", "fr")] * 3000
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, per_language=50)
    assert all(identify(w * 3, model)[0] == lang for lang, (w, _) in words.items())
    assert identify("le la et le", model)[0] == "fr"
