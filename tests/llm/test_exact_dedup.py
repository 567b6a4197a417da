from collections import defaultdict

from gustline.llm.exact_dedup import DigestIndex
from tests.llm.rows import odd_documents, odd_table


def test_one_row_of_each_text_stays(spark, tmp_path):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_documents():
        groups[text or ""].append(doc_id)
    found = DigestIndex(spark, str(tmp_path / "index"), 4).add(odd_table(spark)).collect()
    assert len(found) == len(odd_documents())
    want = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids)) for ids in groups.values() for i in ids)
    assert sorted((str(r.id), str(r.keep_id), r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.id == r.keep_id for r in found if r.kept)


def test_later_batches_meet_the_stored_index(spark, tmp_path):
    docs = odd_table(spark)
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    first = index.add(docs.where("doc_id < 20")).where("kept").count()
    again = DigestIndex(spark, str(tmp_path / "index"), 4)
    second = again.new_rows(docs)
    assert second.columns == docs.columns
    texts = [r.text or "" for r in second.collect()]
    assert len(texts) == len(set(texts)) and not set(texts) & {r.text for r in docs.where("doc_id < 20").collect()}
    assert first + len(texts) == again.table().count() == len({t or "" for _, t, *_ in odd_documents()})
    assert again.add(docs).where("kept").count() == 0


def test_clashing_columns_and_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", 7, "x"), (2, "a", 8, "y")], "doc_id long, text string, position int, digest string")
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    assert index.new_rows(docs.limit(0)).count() == 0
    assert [tuple(r) for r in index.new_rows(docs).collect()] == [(2, "a", 8, "y")]


def test_a_batch_that_stopped_after_its_digests_were_stored_keeps_the_same_rows(spark, tmp_path):
    docs = odd_table(spark)
    with DigestIndex(spark, str(tmp_path / "index"), 4) as index:
        index.add(docs.where("doc_id < 9"), batch="monday")
        first = sorted(map(str, index.new_rows(docs, batch="tuesday").collect()))
        size = index.table().count()
        assert first and sorted(map(str, index.new_rows(docs, batch="tuesday").collect())) == first
        assert index.table().count() == size
        assert index.new_rows(docs, batch="wednesday").count() == 0
        name = index.name
    assert not spark.catalog.tableExists(name)
