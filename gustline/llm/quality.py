"""Quality rules for texts, applied as a short-circuit cascade.

Every text is measured once.  Rules are conditions on its measures or on the
text itself, and a text stays if none holds.  On a sample each rule is timed and
its rejections are counted; the rule that rejects most per second goes first, and
each next one is judged by what those before it leave.  As later rules only see
what earlier ones let through, the order saves time and never changes a verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.staging import WORD, staged, unfold, whole_row

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# What speaks against a text, by name, in SQL.  ``text`` is never null here.
BASE_RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
}
QUALITY_RULES = BASE_RULES | {
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "doubled_words": r"5 * regexp_count(text, '(?<!\\S)(\\S++)\\s++\\1(?!\\S)') > n_words",
    "few_letters": r"10 * regexp_count(text, '\\p{L}\\S*+') < 7 * n_words",
    "capitals": r"2 * regexp_count(text, '\\p{Lu}') > word_chars",
    "cut_lines": r"10 * regexp_count(text, '(\\.\\.\\.|…)[ \\t\\r]*(\\n|$)') > 3 * n_lines",
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often and in whatever inner function it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words stand in a window of ``width`` words that the array holds twice or more.

    Windows are compared by 64-bit hashes.  Work grows with the number of words
    and, where some repeat, with their sorting.
    """
    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        again = bound(placed, lambda p: F.filter(p, lambda one, i: (one["key"] == F.get(p, i - 1)["key"]) | (one["key"] == F.get(p, i + 1)["key"])))
        places = F.sort_array(F.transform(again, lambda one: one["at"]))
        # A window adds the words up to the next one's start, at most all of its own.
        added = bound(places, lambda p: F.transform(p, lambda at, i: F.least(F.lit(width), F.get(p, i + 1) - at)))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        keys = F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + n) for n in range(1, width)]))
        return bound(keys, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(F.lit(0).cast("long")))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_measures(text: Column) -> Column:
    """The ``MEASURES`` of a text as a struct of longs; a null text has none of anything.

    Words are runs of characters other than ASCII white space.  A repeated line
    has a word and equals an earlier line; ``n_lines`` counts lines with a word.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def measures(words: Column, lines: Column) -> Column:
        figures = (F.size(words), F.length(F.array_join(words, "")), F.regexp_count(text, F.lit(SYMBOLS)),
                   F.size(lines), F.size(lines) - F.size(F.array_distinct(lines)), repeated_words(words))
        return F.struct(*[f.cast("long").alias(name) for name, f in zip(MEASURES, figures)])

    return bound(words, lambda w: bound(lines, lambda s: measures(w, s)))


def judge_quality(docs: DataFrame, rules: Mapping[str, str] = QUALITY_RULES, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Add the ``MEASURES`` and ``kept`` to every row; they replace columns of the same names.

    ``rules`` are SQL conditions on ``text`` and the measures under which a text
    goes; a condition that is null speaks against nothing.  A null text counts
    as empty.  Repeated rows are each judged, and an empty table stays empty.
    About ``sample_rows`` rows are sampled to put the rules in order.
    """
    def measured(rows: DataFrame) -> DataFrame:
        text = F.col("row").getField(text_col)
        found = rows.select(whole_row(rows)).select("row", F.coalesce(text, F.lit("")).alias("text"), text_measures(text).alias("measures"))
        return found.select("row", "text", *[F.col("measures").getField(m).alias(m) for m in MEASURES])

    share = min(1.0, sample_rows / max(1, docs.count()))
    verdict = F.lit(True)
    for name in reversed(rule_order(measured(docs.sample(share, seed=1)).drop("row"), rules)):
        verdict = F.when(F.expr(rules[name]), F.lit(False)).otherwise(verdict)
    return unfold(measured(docs).withColumn("kept", verdict), *MEASURES, "kept")


def rule_order(sample: DataFrame, rules: Mapping[str, str], runs: int = 3) -> list[str]:
    """The rules' names, most rejections per second first, counted among the rows that earlier rules leave."""
    sample = staged(sample, "rule_sample")

    def seconds(condition: str) -> float:
        """The shortest of some runs, as others may have been disturbed."""
        times = []
        for _ in range(runs):
            start = time.perf_counter()
            sample.agg(F.count_if(F.expr(condition))).collect()
            times.append(time.perf_counter() - start)
        return min(times)

    idle = seconds("text IS NULL")
    cost = {name: max(seconds(rule) - idle, 0.001) for name, rule in rules.items()}
    # As many rows as there are different outcomes, and never more than the sample has.
    flags = [F.coalesce(F.expr(rule), F.lit(False)).alias(name) for name, rule in rules.items()]
    left = [r.asDict() for r in sample.select(*flags).groupBy(*rules).agg(F.count(F.lit(1)).alias("count of rows")).collect()]
    order: list[str] = []
    while len(order) < len(rules):
        gain = {name: sum(r["count of rows"] for r in left if r[name]) / cost[name] for name in rules if name not in order}
        order.append(max(gain, key=lambda name: (gain[name], -cost[name])))
        left = [r for r in left if not r[order[-1]]]
    return order
