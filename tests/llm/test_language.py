import os

from pyspark.sql import functions as F

from taxilens.llm.language import fit_language_model, identify_languages, keep_known_languages
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_language_model(docs.where(~held_out))
    found = identify_languages(docs.where(held_out), model).where("lang is not null and text is not null")
    right, clean = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.97 and clean > 0.97


def test_unknown_language_is_rejected(spark):
    rows = [(i, f"the house and the garden number {i} are there with the others", "en") for i in range(40)]
    rows += [(100 + i, f"das haus und der garten {i} sind nicht hier bei den anderen", "de") for i in range(40)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["the garden and the house are with the others there", "дом и сад стоят рядом с рекой и старым лесом за полем"]
    languages, scores, accepted = model.predict([*texts, "12 !", None])
    assert languages[0] == "en" and accepted[0] and 0 < scores[0] <= 1
    assert not accepted[1]
    assert languages[2:] == ["und", "und"] and scores[2:] == [0.0, 0.0]


def test_odd_rows(spark, odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    rows = {r["doc_id"]: r for r in identify_languages(odd_docs, model).collect()}
    assert rows[1]["lang_pred"] == rows[2]["lang_pred"] == rows[7]["lang_pred"] == "und"
    assert keep_known_languages(spark, odd_docs, "").columns == odd_docs.columns
    assert keep_known_languages(spark, no_docs, "").collect() == []
    assert identify_languages(odd_docs, fit_language_model(no_docs)).where("lang_pred != 'und'").count() == 0
