"""Reputation of hosts. The hosts and their outcomes are made up."""

from turbolife.llm import url_reputation


def test_hosts_below_a_public_suffix_do_not_share_a_domain(spark):
    outcomes = spark.createDataFrame([("www.bad.co.uk", True)] * 200 + [("fine.org", False)] * 200, "host string, bad boolean")
    pages = spark.createDataFrame([(1, "http://shop.bad.co.uk/"), (2, "http://www.good.com.au/"), (3, "http://a.fine.org/")],
                                  "page_id bigint, url string")
    names = {(r.level, r.name) for r in url_reputation.host_reputation(outcomes).collect()}
    assert {("domain", "bad.co.uk"), ("suffix", "co.uk"), ("domain", "fine.org"), ("suffix", "org")} <= names
    judged = {r.page_id: r.verdict for r in url_reputation.judge_urls(pages, [("allow", "net/")], outcomes).collect()}
    assert judged == {1: "block", 2: "allow", 3: "allow"}
