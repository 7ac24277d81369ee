from __future__ import annotations

import re

import pytest

from cartwheel.llm.url_filter import fit_url_model, judge_urls, judge_urls_job, labelled_urls


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(labelled_urls(spark))


def test_hosts_paths_and_rules(spark, model):
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "www.example.net/en/1": ("", "", None),
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net#/en/": ("example.net", "", None),
        "x://net/": ("net", "/", "net/"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None),
        "http://m.example.com/de/1": ("m.example.com", "/de/1", "example.com/de/"),
        "http://a.org/fr/\n#b": ("a.org", "/fr/\n", "org/fr/"),
        "http://É.org?u=http://net/": ("É.org", "", None),
        "://": ("", "", None),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    verdicts = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = list(cases)
    for row in judge_urls(pages, model).collect():
        assert (row.host, row.path, row.rule) == cases[urls[row.page_id]]
        assert row.verdict in ("block", "allow")
        assert row.rule is None or row.verdict == verdicts[row.rule]


def test_model_blocks_unwanted_hosts_only(spark, model, data_root):
    rows = judge_urls_job(spark, f"{data_root}/sf0.1").where("rule is null").select("host", "verdict").distinct().collect()
    unwanted = re.compile("casino|bets|pills|ads-|spam|adult")
    for row in rows:
        assert row.verdict == ("block" if unwanted.search(row.host) else "allow"), row


def test_empty_and_repeated_rows(spark, model):
    pages = spark.createDataFrame([(1, "http://a.com/", "x")] * 2, "page_id long, url string, host string")
    assert judge_urls(pages, model).count() == 2
    assert judge_urls(pages.limit(0), model).count() == 0
