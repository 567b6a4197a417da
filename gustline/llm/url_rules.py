"""Allow and block rules for URLs, matched by one sorted sweep.

A rule names a host and a path prefix and holds for the host's subdomains too.
With the host's labels reversed (``org.example/en/``) everything a rule covers
lies in one interval of sorted keys, and the intervals of two rules are nested
or apart.  A sweep over the sorted keys of rules and URLs carries the stack of
the rules that are open at each point; its top is the longest rule that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.staging import unfold, whole_row

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; ASCII capitals are lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _key(labels: Column, path: Column) -> Column:
    """Reversed host, a slash that no host has, and the path, as bytes."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def apply_url_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has string columns ``host``, ``path`` and ``verdict``.  A rule
    fits its host and all subdomains when the URL's path starts with the
    rule's.  Of several that fit, the one with the longest host and path
    together wins, then the one with the longest host; of repeated rules the
    alphabetically last verdict holds.  Rules with a null host or path fit
    nothing.  A URL that no rule fits gets ``default`` and a null ``rule``; so
    do null URLs and those without ``://``, whose host and path are empty.
    """
    pages = pages.select(whole_row(pages), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    found = match_rules(pages.select("host", "path").distinct(), rules)
    judged = pages.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return unfold(judged, "host", "path", "rule", "verdict")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning ``rule`` and its ``verdict`` for each distinct ``host`` and ``path`` of ``urls`` that has one."""
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.select(
        F.size(F.split("host", "\\.")).alias("depth"),
        _key(F.reverse(F.split("host", "\\.")), F.col("path")).alias("key"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("found"),
    )
    depth = rules.agg(F.coalesce(F.max("depth"), F.lit(1))).first()[0]
    # Every part of the URLs meets every rule, so no host is too common for a single task.
    parts = 4 * int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = _rule_events(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "key", F.lit(0).alias("kind"), "open",
        F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))
    # A rule can fit the host itself or any domain above it; no rule has more labels than ``depth``.
    labels = F.reverse(F.split("host", "\\."))
    domains = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth)))
    keys = urls.select(
        F.pmod(F.xxhash64("host", "path"), F.lit(parts)).cast("int").alias("part"), "host", "path",
        F.explode(F.transform(domains, lambda n: _key(F.slice(labels, F.lit(1), n), F.col("path")))).alias("key"))
    keys = keys.select("part", "key", F.lit(1).alias("kind"), F.lit(None).cast(events.schema["open"].dataType).alias("open"), "host", "path")
    sweep = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.union(keys).withColumn("open", F.last("open", ignorenulls=True).over(sweep)).where("kind = 1")
    best = swept.groupBy("part", "host", "path").agg(F.max(F.try_element_at("open", F.lit(-1))).alias("found"))
    return best.where("found IS NOT NULL").select("host", "path", "found.rule", "found.verdict")


def _rule_events(rules: DataFrame) -> DataFrame:
    """The sorted keys at which a rule opens or closes, with the stack of rules ``open`` from there on."""
    prefixes = F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))
    outer = rules.select(F.col("key").alias("start"), F.col("found").alias("outer"))
    stacks = (
        rules.select("key", F.explode(prefixes).alias("start")).join(outer, "start")
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct(F.length("start").alias("n"), "outer"))).alias("stack"))
        .select("key", F.transform("stack", lambda rule: rule["outer"]).alias("stack"))
    )
    # No UTF-8 text has the byte FF, so a rule closes behind all keys that start with its own.
    return stacks.select("key", F.col("stack").alias("open")).union(
        stacks.select(F.concat("key", F.lit(b"\xff")), F.slice("stack", F.lit(1), F.size("stack") - 1)))
