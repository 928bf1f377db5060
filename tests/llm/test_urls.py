"""Url parts, rules and the learned verdict on urls made up for the test."""

from __future__ import annotations

import random

from article_mart.llm.urls import Rule, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "shop.test", "/")]


def test_parts_and_longest_rule(spark):
    cases = {
        "http://WWW.Example.ORG/es/1?x=/y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/#/es/": ("example.org", "/en/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?q": ("example.org", "", None, None),
        "a b://SHOP.test/Ä\n/c?d": ("shop.test", "/Ä\n/c", "shop.test/", "block"),
        "//shop.test/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert got[i][:3] == (host, path, rule)
        assert got[i][3] == verdict or (verdict is None and got[i][3] in ("allow", "block"))
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_unlabelled_urls_follow_the_labelled_ones(spark):
    rnd = random.Random(6)
    words = lambda kind: "".join(rnd.choice(kind) for _ in range(3))
    kinds = {"allow": ["news", "wiki", "blog", "docs"], "block": ["casino", "bet", "win", "cash"]}
    rows = [(f"{words(k)}.test", f"/{words(k)}/{rnd.randrange(99)}", v) for v, k in kinds.items() for _ in range(300)]
    rnd.shuffle(rows)
    labelled = spark.createDataFrame(rows[:400], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p, _) in enumerate(rows[400:])], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, [], labelled).collect()}
    assert sum(got[i] == v for i, (_, _, v) in enumerate(rows[400:])) >= 0.95 * len(got)
