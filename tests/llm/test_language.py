import numpy as np
from pyspark.sql import functions as F

from gustline.llm import language
from tests.conftest import table_root
from tests.llm.rows import odd_documents, odd_table


def test_held_out_documents_are_identified(spark):
    docs = spark.read.parquet(table_root("sf0.01") + "/documents.parquet")
    model = language.train_language_model(docs.where("doc_id % 4 != 2"), per_language=100)
    found = language.identify_languages(docs.where("doc_id % 4 = 2 AND lang IS NOT NULL"), model)
    right, known, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count_if("lang_known"), F.count(F.lit(1))).first()
    assert right >= 0.98 * n and known >= 0.98 * n
    assert model.predict("")[0] == model.predict("12 ?!")[0] == model.predict(None)[0] == "und"
    strange, score = model.predict("Это русский текст")
    assert score < 0.9


def test_odd_documents(spark):
    docs = odd_table(spark).withColumn("score", F.lit("mine"))
    model = language.train_language_model(docs)
    found = language.identify_languages(docs, model).collect()
    assert len(found) == len(odd_documents())
    for r in found:
        letters = any(map(str.isalpha, r.text or ""))
        assert r.lang_pred == ("en" if letters else "und") and r.lang_known == letters and 0 <= r.score <= 1


def test_without_labels_no_language_is_known(spark):
    model = language.train_language_model(odd_table(spark).limit(0))
    assert model.languages == [] and model.predict("some text") == ("und", 0.0)


def test_long_texts_are_read_in_stretches(monkeypatch):
    text = "été " * 500
    whole = np.sort(np.concatenate(list(language.subwords(text))))
    monkeypatch.setattr(language, "STRETCH", 101)
    assert (np.sort(np.concatenate(list(language.subwords(text)))) == whole).all()
