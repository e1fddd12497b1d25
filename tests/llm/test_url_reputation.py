import re

from pyspark.sql import functions as F

from tessera.llm import url_reputation as R

RULES = (("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/"))


def brute(url):
    """Host, path and longest fitting rule by plain string work."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for verdict, rule in RULES:
        name, start = rule.split("/", 1)
        if ("." + host).endswith("." + name) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else None


def test_parts_and_rules_equal_a_brute_force_version(spark):
    urls = [
        None, "", "shop.com/en/", "http://shop.com", "http://shop.com/en/1?x=/y#z", "HTTP://WWW.Shop.COM/en/1", "https://a.www.shop.com/en/",
        "https://notshop.com/en/", "http://b.net/es/1", "http://b.net/ES/1", "http://b.net?u=http://shop.com/en/", "http://É.net/es/é\n?q", "://",
        "http:///es/", "a://b://c.com/x", "http://com/", "http://net/es/#", "x" * 100_000 + "://b.net/es/" + "y" * 100_000, "http://b.net/es/1",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(5)).withColumn("risk", F.lit("r"))
    got = {r.page_id: r for r in R.judged_urls(pages, RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = brute(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block"), url
    assert R.judged_urls(pages.limit(0), RULES).count() == 0


def test_hosts_are_judged_by_evidence_and_shrunk_to_their_domain(spark):
    """Made-up outcomes: one domain is mostly bad, one mostly good, one unseen."""
    seen = [(f"{h}.bad.org", i % 10 > 0) for h in "abcd" for i in range(40)] + [(f"{h}.good.org", i % 10 == 0) for h in "abcd" for i in range(40)]
    seen += [("new.bad.org", None), ("new.good.org", None), ("one.good.org", True), ("x.unseen.info", None), ("", None)] + [("worst.good.org", True)] * 60
    got = {r.host: r for r in R.host_reputation(spark.createDataFrame(seen, "host string, bad boolean")).collect()}
    assert len(got) == len({h for h, _ in seen})
    assert got["a.bad.org"].known == 40 and got["new.bad.org"].known == 0
    assert got["a.good.org"].risk < got["new.good.org"].risk < got["one.good.org"].risk < got["worst.good.org"].risk
    assert {h for h, r in got.items() if r.risk_bound > 0.5} == {"a.bad.org", "b.bad.org", "c.bad.org", "d.bad.org", "worst.good.org"}
    assert all(0 <= r.risk <= 1 and r.risk_bound <= r.risk for r in got.values())


def test_no_evidence_and_long_suffixes(spark):
    none = R.host_reputation(spark.createDataFrame([("a.org", None)], "host string, bad boolean")).first()
    assert none.risk == 0.5 and none.risk_bound < 0.5
    hosts = spark.createDataFrame([("a.b.co.uk",), ("b.co.uk",), ("a.b.org",), ("org",), ("",)], "h string")
    assert [r[0] for r in hosts.select(R.registered_domain(F.col("h"), ("co.uk",))).collect()] == ["b.co.uk", "b.co.uk", "b.org", "org", ""]


def test_outcomes_decide_where_no_rule_fits(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://b.org/")], "page_id long, url string")
    outcomes = spark.createDataFrame([("http://a.org/1", True), ("http://b.org/1", False)] * 50, "url string, bad boolean")
    assert {r.page_id: r.verdict for r in R.judged_urls(pages, RULES, outcomes).collect()} == {1: "block", 2: "allow"}
