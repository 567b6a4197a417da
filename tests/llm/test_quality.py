import re
from collections import Counter

from pyspark.sql import functions as F

from gustline.llm.quality import MEASURES, QUALITY_RULES, judge_quality, rule_order
from tests.llm.rows import odd_documents, odd_table, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + n for i, w in enumerate(windows) if counts[w] > 1 for n in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_count(spark):
    texts = [t for _, t, *_ in odd_documents()]
    texts += ["a b c d e f a b c d e", "x " * 40, "a\nb\na\n\n \na", "1 2 3 4 5 1 2 3 4 5 1 2 3 4 5 6", "<b> | #1 & $2 next", prose(50, 1) * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r[m] for m in MEASURES) for r in judge_quality(rows).collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_junk_goes_and_prose_stays(spark):
    clean = [prose(80 + i, i) for i in range(40)]
    junk = ["word " * 60, prose(60, 1).replace(" ", " | "), prose(60, 2).upper(), "\n".join(["one line of some words"] * 9), "too short", "12 34 56 " * 2 + "7 8 9 10 11 12 13 14",
            " ".join(w + " " + w for w in prose(40, 3).split())]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(clean + junk)], "doc_id long, text string")
    assert {r.doc_id for r in judge_quality(rows).where("kept").collect()} == set(range(len(clean)))


def test_odd_rows_and_clashing_columns(spark):
    docs = odd_table(spark).withColumn("kept", F.lit("mine")).withColumn("row", F.lit(1)).withColumn("measures", F.lit(2))
    found = judge_quality(docs)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "measures", *MEASURES, "kept"]
    rows = found.collect()
    assert len(rows) == len(odd_documents()) and all(r.kept in (True, False) for r in rows)
    assert judge_quality(docs.limit(0)).count() == 0


def test_verdicts_do_not_depend_on_the_order(spark):
    found = judge_quality(odd_table(spark))
    for row in found.withColumn("any", F.coalesce(F.greatest(*map(F.expr, QUALITY_RULES.values())), F.lit(False))).collect():
        assert row.kept is not row.any


def test_rules_that_reject_nothing_go_last(spark):
    rows = spark.range(4000).select(F.col("id").alias("n"), F.repeat(F.lit("ab "), 200).alias("text"))
    rules = {"nothing": "n < 0", "costly": "regexp_count(text, '(a|b)+ ') > n", "most": "n >= 400", "left": "n < 300"}
    order = rule_order(rows, rules)
    assert order[0] == "most" and order.index("nothing") > order.index("left")
