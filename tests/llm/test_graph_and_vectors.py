"""Neighbour search against brute force, and url verdicts on made-up pages."""

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import link_trust, vantage_points


def test_factor_one_finds_the_exact_neighbours(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(700, 6)).astype("float32")
    x[300:320] = x[0]  # copies tie
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(x)] + [(800, None, ""), (900, [0.0] * 6, ""), (1000, [float("nan")] * 6, ""), (None, [1.0] * 6, "")]
    found = vantage_points.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string"), F.col("vec_id") % 100 == 0, k=5).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    x = x.astype(float)
    for q in range(0, 700, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        assert got.pop(q) == np.lexsort((np.arange(700), distance))[:5].tolist()
    assert not got


def test_rules_then_links_decide(spark):
    link = lambda url: f'<a href="{url}">x</a>'
    rows = [
        (1, "http://a.net/x", None), (2, "https://b.Example.net/en/1?q", ""), (3, "http://good.org/fr/", link("http://friend.info/")),
        (4, "http://friend.info/p", ""), (5, "http://shady.info/p#t", link("http://a.net/y") * 3), (6, None, ""), (7, "no host", ""), (8, "http://lone.info", "<p>"), (8, "http://lone.info", "<p>"),
    ]
    found = link_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == {
        1: ("a.net", "/x", "net/", "block"), 2: ("b.example.net", "/en/1", "example.net/en/", "allow"), 3: ("good.org", "/fr/", "org/fr/", "allow"),
        4: ("friend.info", "/p", None, "allow"), 5: ("shady.info", "/p", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("lone.info", "", None, "allow"),
    }
    assert len(found) == len(rows)


def test_trust_passes_hosts_without_pages(spark):
    rows = [(1, "http://example.com/de/1", ""), (2, "http://www.a.example.com/", ""), (3, "http://x.y.b.example.com/", ""), (4, "http://10.0.3.4/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["verdict"] for r in link_trust.judge_urls(pages).collect()} == {1: "block", 2: "block", 3: "block", 4: "allow"}
    edges = link_trust.host_edges(pages.select(link_trust.url_host(F.col("url")).alias("host"), "html")).collect()
    assert len(edges) == len(set(edges)) == 10 and not any(r["source"].endswith("3.4") for r in edges)


def test_distrust_follows_a_long_chain_of_links(spark):
    rows = [(0, "http://h0.net/", "")] + [(i, f"http://h{i}.info/", f'<a href="http://h{i - 1}.{"info" if i > 1 else "net"}/">x</a>') for i in range(1, 14)]
    found = link_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 14 and {r["verdict"] for r in found} == {"block"}
