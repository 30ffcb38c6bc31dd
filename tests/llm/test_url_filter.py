"""Rules against a plain reading of them, and the trees on addresses with a clear pattern."""

from __future__ import annotations

from ledgerlens.llm.url_filter import RULES, judge


def plain(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_and_trees(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x=/y#z", "x://é.org", "a://b://c.org/"]
    urls += [f"http://n{i % 9}.example.org/en/{i}" for i in range(60)] + [f"http://v{i}.com/de/{i}/{i}?a=1&b=2" for i in range(60)]
    urls += [f"http://v{i}.net/de/{i}/{i}?a=1&b=2" for i in range(20)] + ["http://x.com/fr/" + "a" * 30_000]
    urls += [urls[9]] * 2
    made = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, bucket_name string")
    found = {r.page_id: r for r in judge(made).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        r = found[i]
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    like_blocked = [r.verdict for r in found.values() if r.host.endswith(".net")]
    assert like_blocked.count("block") > 0.9 * len(like_blocked)


def test_columns_with_the_names_of_others(spark):
    urls = [f"http://a{i}.example.org/en/{i}" for i in range(20)] + [f"http://v.net/{i}" for i in range(5)]
    made = spark.createDataFrame([(i, u, "b", "h", "s", "r") for i, u in enumerate(urls)], "page_id long, url string, bucket string, host string, suffix string, row string")
    found = judge(made)
    assert found.columns == ["page_id", "url", "bucket", "suffix", "row", "host", "path", "rule", "verdict", "chance_blocked"]
    assert {(r.bucket, r.suffix, r.row) for r in found.collect()} == {("b", "s", "r")}


def test_without_labels_all_are_allowed(spark):
    made = spark.createDataFrame([(1, "http://a.net/x"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in judge(made).collect()} == {"allow"}
    assert judge(made.limit(0)).count() == 0
