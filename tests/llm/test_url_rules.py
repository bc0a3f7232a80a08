"""Address rules from a table against a trial of every rule on every address."""

from __future__ import annotations

import itertools
import re

import pytest

from keelson.llm import url_filter

RULES = "site string, pattern string, literals array<string>, verdict string"
# Made-up rules: several words each, shared words, none at all, capitals, and an allowed exception.
ROWS = [
    ("shop.example/", None, None, "block"),
    ("shop.example/help/", None, None, "allow"),
    (None, r"(?s).*free.*casino", ["free", "casino"], "block"),
    (None, r"(?s).*/free/trial/", ["Free", "trial"], "allow"),
    (None, r"(?s).*[0-9]{6}", [], "block"),
    (None, r"(?s).*/print/", None, "block"),
]


def test_rules_of_a_table_equal_a_trial_of_every_rule(spark):
    sites, patterns = url_filter.read_rules(spark.createDataFrame([*ROWS, ROWS[0]], RULES))
    assert (len(sites), len(patterns)) == (2, 4)
    hosts, parts = ("shop.example", "a.shop.example", "free.example", "casino.example"), ("help", "free", "trial", "casino", "print", "123456", "")
    urls = [f"http://{h}/{a}/{b}/" for h, a, b in itertools.product(hosts, parts, parts)]
    found = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), sites, patterns).collect()}
    for url in urls:
        host, path = url_filter.split_url(url)
        fitting = [s for s in sites if f".{host}".endswith("." + s.site.split("/")[0]) and path.startswith("/" + s.site.split("/", 1)[1])]
        matching = sorted((p for p in patterns if re.match(p.pattern, f"{host}\n{path}")), key=lambda p: p.pattern)
        site = max(fitting, key=lambda s: len(s.site), default=None)
        assert found[url] == ((site.site, site.verdict) if site else (None, matching[0].verdict if matching else "allow"))


@pytest.mark.parametrize("row", [("a/", "b", [], "block"), (None, None, [], "block"), ("a/", None, None, "maybe"), ("a", None, None, "block"), (None, "(", [], "block")])
def test_unfit_rules_are_named(spark, row):
    with pytest.raises(ValueError, match="not a"):
        url_filter.read_rules(spark.createDataFrame([row], RULES))


def test_no_rules_allow_everything(spark):
    sites, patterns = url_filter.read_rules(spark.createDataFrame([], RULES))
    found = url_filter.judge_urls(spark.createDataFrame([("http://a.example/free",)], "url string"), sites, patterns).first()
    assert (found["rule"], found["verdict"]) == (None, "allow")
