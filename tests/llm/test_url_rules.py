"""Verdicts on web addresses against a plain reading of the rules; all addresses and rules are made up."""

import os
import random

import pytest

from mercator.llm import url_rules
from sql_compare import canonical

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "", "block"),
    ("a.net", "/x", "allow"), ("a.net", "/x/y", "block"), ("net", "/x/y/z/", "allow"), ("B.net", "/q/", "allow"), ("b.net", "/q/", "block"),
    ("net", None, "allow"),
]


def _split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]


def _judge(url):
    host, path = _split(url)
    fitting = [
        (len(h + p), len(h), verdict, h.lower() + p)
        for h, p, verdict in RULES
        if p is not None and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    *_, verdict, rule = max(fitting, default=("allow", None))
    return host, path, rule, verdict


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_verdicts_equal_a_plain_reading(spark, rules):
    rng = random.Random(1)
    hosts = ["com", "example.com", "www.Example.COM", "a.net", "x.a.net", "b.net", "net", "xnet", "other.org", "", ".com", "a.net.", "É.com"]
    paths = ["", "/", "/en/", "/en", "/en/a/b", "/x", "/xx/y", "/x/y", "/x/y/z/w", "/q/1", "/en/\nb", "//x", "/x?u=http://a.com/", "?a=/b", "#/x"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no address", "http://a.net/x/y", "http://a.net/x/y", "http://b.net/" + "x/" * 5000]
    pages = [(i // 2, url, "clash", "clash") for i, url in enumerate(urls)] + [(None, "http://a.com/", "x", "y"), (7, None, "x", "y")] * 2
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, rule string, host string"), rules)
    assert canonical(found.collect()) == canonical([(page_id, *_judge(url)) for page_id, url, *_ in pages])


def test_more_rules_than_are_broadcast(spark, rules, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://s{i % 7}.a.net/x/y{i}") for i in range(200)], "page_id long, url string")
    expected = canonical(url_rules.judge_urls(pages, rules).collect())
    monkeypatch.setattr(url_rules, "broadcast_reference", lambda df: df.hint("merge"))
    assert canonical(url_rules.judge_urls(pages, rules).collect()) == expected


def test_no_pages_and_no_rules(spark, rules):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules.limit(0), "block").collect()] == [(1, "a.com", "/", None, "block")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_verdicts_equal_sql(spark, data_root, folder):
    import duckdb

    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{data_dir}/pages.parquet'")
    expected = con.execute(url_rules.PAGE_VERDICTS_SQL).fetchall()
    assert canonical(url_rules.page_verdicts(spark, data_dir).collect()) == canonical(expected)
