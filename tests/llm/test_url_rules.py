import re

from starloom.llm.url_rules import PAGE_RULES, judge_urls

RULES = "verdict string, host string, path string"


def brute(url, rules, otherwise="allow"):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h + p), len(h), h + p, v) for v, h, p in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, otherwise)))


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i % 40, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, RULES)).collect())
    want = sorted((i % 40, h, p, r or "", v) for i, u in enumerate(urls) for h, p, r, v in [brute(u, rules)])
    assert got == want


ODD = [
    None, "", "no scheme", "://", "http://", "HTTP://Example.ORG/es/x?y=://z", "a://example.org./es/", "x://org", "x://org/", "x://ORG?/",
    "http://a.b.c.example.org/en/1#q", "http://xexample.org/es/1", "http://example.org/es", "http://éx.org/ü\n/x", "http://..org/a",
    "http://com/fr/a://b.org/", "http://x.com/de/1\U0010ffff", "one://two://three.org/",
]


def test_page_rules_match_brute_force(spark):
    urls = [f"https://{h}{p}{t}" for h in ("example.org", "www.Example.org", "a.com", "com", "b.net", "org") for p in ("/es/", "/en/1", "/fr/", "/de/", "/", "") for t in ("", "7?x", "b/c#d")]
    check(spark, (urls + ODD) * 4, PAGE_RULES)


def test_nested_and_equal_rules(spark):
    rules = [
        ("block", "b.org", "/a"), ("allow", "b.org", "/a/b"), ("block", "b.org", "/a/b/c"), ("allow", "b.org", "/a/b/c"),
        ("block", "org", "/a/b/xx"), ("allow", "a.b.org", "/a/b"), ("block", "b.org", ""), ("allow", "b.org", "/é"),
    ]
    urls = [f"s://{h}/{p}" for h in ("b.org", "a.b.org", "org", "c.b.org") for p in ("a", "a/b", "a/b/c", "a/b/c/d", "a/b/xxx", "ab", "é", "ê", "")]
    check(spark, urls, rules)


def test_empty_tables(spark):
    check(spark, [], PAGE_RULES)
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame([], RULES)).first().verdict == "allow"
