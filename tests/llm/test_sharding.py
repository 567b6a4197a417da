from collections import defaultdict

from pyspark.sql import functions as F

from gustline.llm.sharding import assign_shards, shard_documents
from tests.llm.rows import odd_documents, odd_table


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 20).alias("size"),
                                    F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("group"))
    found = assign_shards(rows, 7, "size", "group", "doc_id").collect()
    assert len(found) == 3000
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.group].add(r.shard)
    share = sum(sizes.values()) / 7
    assert sorted(sizes) == list(range(7)) and all(abs(s - share) <= 0.002 * share + 70 for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # A third of all rows share one group, which fills more than two shards; the others stay whole.
    assert len(homes[0]) >= 3 and all(len(h) == 1 for g, h in homes.items() if g)


def test_odd_documents(spark):
    docs = odd_table(spark).withColumn("shard", F.lit("mine")).withColumn("text_key", F.lit(1))
    found = shard_documents(docs, 5)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "text_key", "size", "shard", "slot"]
    rows = found.collect()
    assert sorted((str(r.doc_id), r["size"]) for r in rows) == sorted((str(i), len((t or "").encode()) + 16) for i, t, *_ in odd_documents())
    assert shard_documents(docs.limit(0), 5).count() == 0
    assert {r.shard for r in shard_documents(docs, 1).collect()} == {0}


def test_rows_that_are_equal_in_everything_are_still_divided(spark):
    rows = spark.range(100).select(F.lit(1).alias("doc_id"), F.lit(10).alias("size"), F.lit(1).alias("group"))
    counts = assign_shards(rows, 4, "size", "group", "doc_id").groupBy("shard").count().collect()
    assert sorted(r["count"] for r in counts) == [25, 25, 25, 25]


def test_small_groups_are_never_cut(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(100).alias("size"), (F.col("id") % 1500).alias("group"))
    found = assign_shards(rows, 12, "size", "group", "doc_id")
    assert found.groupBy("group").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    counts = [r["count"] for r in found.groupBy("shard").count().collect()]
    assert len(counts) == 12 and max(counts) - min(counts) <= 4
