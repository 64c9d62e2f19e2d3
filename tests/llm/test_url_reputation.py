import re

from pyspark.sql import functions as F

from tidewater.llm.url_reputation import (PAGE_RULES, host_reputation, judge_urls, machine_name, page_url_verdicts,
                                          public_suffix, registered_domain)


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in PAGE_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_pages_match_plain_python(spark, corpus, odd_corpus):
    for base in (corpus, odd_corpus):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
        for r in page_url_verdicts(spark, base).collect():
            assert (r.host, r.path, r.rule) == plain(urls[r.page_id])
            assert r.verdict == PAGE_RULES[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Org", "http://a.org/", "http://ÄB.org?x=/", "x://u@h.com:8/de/1#a?b", "a://b://c.org/",
            "http://notexample.org/es/1", "http://example.org/es/1", "http://w.example.org/en/12", "http://com/fr/\nx", "http://org#/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("old"))
    got = {r.page_id: r for r in judge_urls(pages, PAGE_RULES).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in got.items()} == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), PAGE_RULES).count() == 0


def test_reputation_flows_down(spark):
    rows = [("a.bad.com", False)] * 40 + [("b.bad.com", False)] * 30 + [("new.bad.com", None)] + [("x.good.com", True)] * 50
    rows += [("y.good.com", None), ("one.good.com", False), ("lone.net", None)] + [(f"h{i}.d{i}.com", bool(i % 2)) for i in range(20)]
    got = {r.host: r.trusted for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert not got["a.bad.com"] and not got["new.bad.com"]
    assert got["x.good.com"] and got["y.good.com"] and got["one.good.com"] and got["lone.net"]
    unjudged = host_reputation(spark.createDataFrame([("a.com", None)], "host string, good boolean"))
    assert [r.trusted for r in unjudged.collect()] == [True]


def test_owners_are_told_apart(spark):
    hosts = {"a.spam.co.uk": ("co.uk", "spam.co.uk"), "me@b.c.example.com:8080": ("com", "example.com"), "com": ("com", "com"),
             "10.0.0.1:80": ("10.0.0.1", "10.0.0.1"), "[::1]:80": ("[::1]", "[::1]"), "co.uk": ("co.uk", "co.uk"), "": ("", ""),
             "x.org.": ("org", "x.org"), "www.gov.uk": ("gov.uk", "www.gov.uk"), "deep.in.a.tree.de": ("de", "tree.de")}
    df = spark.createDataFrame([(h,) for h in hosts], "host string").withColumn("name", machine_name(F.col("host")))
    df = df.withColumn("suffix", public_suffix(F.col("name"))).withColumn("domain", registered_domain(F.col("name"), F.col("suffix")))
    assert {r.host: (r.suffix, r.domain) for r in df.collect()} == hosts


def test_bad_hosts_take_their_owners_down_only(spark):
    rules = {"a.spam.co.uk/": "block", "bad.com/x": "block", "good.org/": "allow", "other.co.uk/ok": "allow", "news.com/ok": "allow"}
    urls = ["http://a.spam.co.uk/"] * 40 + ["http://bad.com/x"] * 40 + ["http://good.org/"] * 40
    urls += [f"http://n{i}.other.co.uk/ok" for i in range(40)] + [f"http://n{i}.news.com/ok" for i in range(40)]
    new = {"http://b.spam.co.uk/": "block", "http://shop.fine.co.uk/": "allow", "http://new.bad.com/": "block",
           "http://new.bad.com:8080/": "block", "http://me@new.bad.com/": "block", "http://n1.news.com:81/": "allow"}
    df = spark.createDataFrame([(i, url, True) for i, url in enumerate(urls + 2 * list(new))], "page_id long, url string, _trusted boolean")
    got = judge_urls(df, rules)
    assert got.columns == ["page_id", "url", "_trusted", "host", "path", "rule", "verdict"]
    rows = [(r.url, r.verdict) for r in got.collect() if r.url in new]
    assert len(rows) == 12 and set(rows) == set(new.items())
