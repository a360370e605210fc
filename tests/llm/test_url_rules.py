"""URL rules on small made-up URLs, against a plain search through all rules."""

import random
import re

import pytest

from storefold.llm import url_rules

PAGES = "page_id long, url string, host string, verdict string"  # the last two clash with result columns
ODD = [
    None, "", "no scheme", "http://", "http://net", "http://a.net", "http://a.net/", "HTTP://WWW.Example.NET/en/a?x=/de/",
    "http://example.net/en", "http://example.net/en/#/x", "http://notexample.net/en/", "http://example.net./en/", "http://a..net/x",
    "x\n://é.net/ü\n/", "http://a://b.net/", "http://fr.org/fr/" + "x" * 50_000, "http://net.example/", "http://example.com:80/de/",
]


def brute_force(url, rules, otherwise="allow"):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h) + len(p), len(h), v == "block", h + p, v)
        for h, p, v in rules
        if h and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    if not fits:
        return host, path, None, otherwise if host else "block"
    return host, path, *max(fits)[3:]


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], PAGES)
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}


def test_odd_urls(spark):
    assert judged(spark, ODD, url_rules.RULES) == {i: brute_force(u, url_rules.RULES) for i, u in enumerate(ODD)}


def test_nested_rules_over_many_ranges(spark):
    rng = random.Random(5)
    host = lambda: ".".join(rng.choice("abc") for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice("x/") for _ in range(rng.randint(0, 4)))
    rules = [(host(), path(), rng.choice(["allow", "block"])) for _ in range(60)] + [("", "/", "block"), (None, "/", "allow")]
    urls = [f"http://{host()}{path()}" for _ in range(1500)] + ["http://a.b/x"] * 800  # a third are of one page
    assert judged(spark, urls, rules) == {i: brute_force(u, rules) for i, u in enumerate(urls)}


@pytest.mark.parametrize("n_rules", [0, 1])
def test_no_pages(spark, n_rules):
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string").limit(n_rules)
    assert url_rules.judge_urls(spark.createDataFrame([], PAGES), rules).collect() == []


def test_repeated_and_missing_page_ids(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "", ""), (1, "http://a.net/", "", ""), (None, "http://a.com/", "", "")], PAGES)
    found = url_rules.judge_urls(pages, spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string"))
    assert sorted((r.page_id or 0, r.verdict) for r in found.collect()) == [(0, "allow"), (1, "block"), (1, "block")]
