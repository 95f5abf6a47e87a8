"""Verdicts on web addresses against a comparison of every address with every rule."""

from __future__ import annotations

import os

import duckdb

from cellarbook.llm.jobs import URL_VERDICTS_SQL, url_verdicts_job
from cellarbook.llm.url_rules import with_url_verdict

RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("example.com", "/de/a/b/c", "allow"),
    ("shop.example.com", "/de", "allow"),
    ("example.com", "", "allow"),
    ("twice.org", "/", "allow"),
    ("twice.org", "/", "block"),
    (None, "/", "block"),
]
# Made-up addresses.
URLS = [
    None, "", "no address", "http://", "://", "https://example.net", "https://example.net/", "http://EXAMPLE.NET/en/x",
    "http://example.net/EN/x", "http://notexample.net/en/x", "http://a.b.c.example.net/en/", "http://net/x", "http://xnet/x",
    "http://example.com?q=/de/", "http://example.com/de/?q", "http://example.com/de/a/b/cat", "http://example.com/de/a/b/",
    "http://shop.example.com/dessert#/x", "http://example.com.org/de/", "http://twice.org/x", "x://y://example.com/de/",
    "http://example.com:80/de/", "http://..example.com/de/", "http://ÉXAMPLE.com/de/\n?x", "http://example.com/de/" + "f/" * 20_000,
    "http://" + "a." * 5_000 + "example.net/en/",
]


def judged(url: str | None) -> tuple:
    _, found, rest = (url or "").partition("://")
    rest = rest if found else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [
        (len(h + p), len(h), verdict, h.lower() + p)
        for h, p, verdict in RULES
        if h and ("." + host).endswith("." + h.lower()) and path.startswith(p)
    ]
    *_, verdict, rule = max(fitting, default=("allow", None))
    return host, path, rule, verdict


def test_verdicts(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = [(i, u, "mine", "mine") for i, u in enumerate([*URLS, *URLS[5:9]])] + [(None, URLS[7], None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    got = with_url_verdict(pages, rules).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r.judged) == judged(r.url), r.url
        assert (r.host, r.rule) in {("mine", "mine"), (None, None)}
    assert {r.judged.verdict for r in got} == {"allow", "block"}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert tuple(with_url_verdict(pages, rules, default="block").first().judged) == ("a.net", "/x", None, "block")
    assert with_url_verdict(pages.limit(0), rules).count() == 0


def test_pages_match_sql(spark, odd_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{os.path.join(odd_dir, 'pages.parquet')}'")
    got = [tuple(r) for r in url_verdicts_job(spark, odd_dir).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, con.execute(URL_VERDICTS_SQL).fetchall()))
    assert len({r[3] for r in got}) > 3
