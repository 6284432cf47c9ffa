"""Rules, parts of URLs, and what the models make of URLs that no rule decides."""

from tallyscope.llm.url_filter import with_url_verdict

RULES = [("block", "bad.test", "/"), ("allow", "bad.test", "/good/"), ("allow", "fine.test", "/")]
URLS = {
    "http://A.Bad.test/x?y#z": ("a.bad.test", "/x", "bad.test/"),
    "https://bad.test/good/1": ("bad.test", "/good/1", "bad.test/good/"),
    "https://notbad.test/good/1": ("notbad.test", "/good/1", None),
    "https://bad.test": ("bad.test", "", None),
    "ftp://fine.test/a://b/c": ("fine.test", "/a://b/c", "fine.test/"),
    "x?u=http://Fine.test#/": ("fine.test", "", None),
    "no scheme/here": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    "http://é.test/\n/Ü?": ("é.test", "/\n/Ü", None),
}


def test_parts_and_rules(spark):
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] * 2, "page_id long, url string, host string")
    rows = with_url_verdict(table, RULES).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert (r.host, r.path, r.rule) == URLS[r.url]
        assert r.verdict in ("allow", "block")
    assert {r.verdict for r in rows if r.rule == "bad.test/"} == {"block"}
    assert with_url_verdict(table.limit(0), RULES).count() == 0


def test_models_follow_the_decided_urls(spark):
    decided = [f"http://shop{i}.bad.test/win-cash-{i}" for i in range(150)] + [f"http://n{i}.fine.test/essay/{i}" for i in range(150)]
    new = [f"http://x{i}.other.test/win-cash-{i}" for i in range(20)] + [f"http://x{i}.other.test/essay/{i}" for i in range(20)]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(decided + new)], "page_id long, url string")
    verdicts = {r.url: r.verdict for r in with_url_verdict(table, RULES).collect()}
    assert [verdicts[u] for u in new] == ["block"] * 20 + ["allow"] * 20
    plans = with_url_verdict(table, RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plans and "Arrow" not in plans


def test_models_read_the_whole_url(spark):
    urls = [f"http://{'good' if i % 2 else 'bad'}.org/p?{'topic=science' if i % 2 else 'spin=casino'}{i}" for i in range(200)]
    new = ["http://x.com/p?topic=science", "http://x.com/p?spin=casino", "topic=science", "spin=casino"]
    table = spark.createDataFrame([(u,) for u in urls + new], "url string")
    rules = [("allow", "good.org", "/"), ("block", "bad.org", "/")]
    found = {r.url: r.verdict for r in with_url_verdict(table, rules).collect()}
    assert [found[u] for u in new] == ["allow", "block"] * 2
