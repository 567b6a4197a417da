import re

from pyspark.sql import functions as F

from gustline.llm.url_rules import apply_url_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/1", "allow"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.b.com", "", "block"), ("b.com", "/fr/", "block"), (None, "/", "block"), ("net", None, "block")]
URLS = [None, "", "no scheme.org/", "http://", "http://org", "http://org/", "HTTP://Example.ORG/es/1/x?q#f", "http://x.example.org/es/2", "http://xexample.org/es/2",
        "https://example.org/en/12", "https://example.org/en/2", "http://b.com/fr/é", "http://a.b.com", "http://z.a.b.com/fr/", "http://organic.com/de/",
        "http://example.org?/es/", "http://example.org#/es/", "http://example.org:80/es/", "a://b://org/", "http://.org/x", "http://org./x", "http://ÄB.com/de/\n1",
        "http://" + "a." * 300 + "com/de/" + "x" * 5000]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in RULES
            if h is not None and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_are_those_of_trying_every_rule(spark):
    rules = spark.createDataFrame([*RULES, RULES[0]], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in apply_url_rules(pages, rules).collect()}
    assert found == {i: plain(u) for i, u in enumerate(URLS * 2)}
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in apply_url_rules(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_the_sweep_stays_out_of_python(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.range(3).select(F.lit("http://org/").alias("url"))
    plan = apply_url_rules(pages, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan
