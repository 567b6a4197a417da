from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import table_root
from tests.llm.rows import odd_documents, odd_table


def test_stages_keep_the_columns_and_drop_what_they_should(spark):
    docs, left = odd_table(spark), {}
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.staged(stage(spark, docs, ""), name)
        assert name == corpus_pipeline.STAGES[-1][0] or after.columns == docs.columns
        docs, left[name] = after, after.count()
    letters = [t for _, t, *_ in odd_documents() if any(map(str.isalpha, t or ""))]
    assert left["known_languages"] == len(letters) and left["distinct_texts"] == len(set(letters))
    assert left["distinct_contents"] <= left["distinct_texts"]
    assert all(len(r.piece_ids) > 0 for r in docs.collect())


def test_columns_of_the_documents_stay_as_they_are(spark):
    added = odd_table(spark).withColumn("score", F.lit("mine")).withColumn("lang_pred", F.lit(1)).withColumn("row", F.lit(2)).withColumn("id_key", F.lit(3)).withColumn("digest", F.lit(4))
    docs = added
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, ""), name)
        assert docs.columns == added.columns
    assert {tuple(r)[5:] for r in docs.collect()} == {("mine", 1, 2, 3, 4)}


def test_an_empty_table_passes_all_stages(spark):
    docs = odd_table(spark).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, ""), name)
    assert docs.count() == 0


def test_run_reads_the_documents_table(spark):
    assert corpus_pipeline.run(spark, table_root("sf0.001")).count() > 0
