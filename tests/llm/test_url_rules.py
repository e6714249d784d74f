"""Site rules, learnt token rules and odd URLs on made-up pages."""

from specimatch.llm.url_rules import judge_urls, site_rules

SCHEMA = "page_id long, url string, verdict string, host string"
LIST = [("allow", "org/"), ("block", "shop.org/sale/"), ("allow", "www.shop.org/sale/")]


def judged(spark, urls, rules=LIST):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], SCHEMA)
    return {r["url"]: tuple(r)[1:] for r in judge_urls(pages, site_rules(spark, rules)).collect()}


def test_longest_site_rule_wins(spark):
    got = judged(spark, [
        "https://News.ORG/a?b#c", "http://m.shop.org/sale/1", "http://www.shop.org/sale/1", "http://a.www.shop.org/sale/",
        "http://shop.org/sale", "http://workshop.org", "org/", None, "", "x://", "https://news.org/é://b.com/c", "http://org/"])
    assert got["https://News.ORG/a?b#c"] == ("news.org", "/a", "org/", "allow")
    assert got["http://m.shop.org/sale/1"][2:] == ("shop.org/sale/", "block")
    assert got["http://www.shop.org/sale/1"][2:] == got["http://a.www.shop.org/sale/"][2:] == ("www.shop.org/sale/", "allow")
    assert got["http://shop.org/sale"][2] == "org/"
    assert got["http://workshop.org"][:3] == ("workshop.org", "", None)  # no path, so no rule fits
    assert got["org/"][:3] == got[None][:3] == got[""][:3] == got["x://"][:3] == ("", "", None)
    assert got["https://news.org/é://b.com/c"][:2] == ("news.org", "/é://b.com/c")
    assert got["http://org/"][2] == "org/"


def test_learnt_rules_judge_other_sites(spark):
    urls = [f"https://shop.org/sale/casino/{i}" for i in range(40)] + [f"https://news.org/sport/{i}" for i in range(40)]
    got = judged(spark, urls + ["https://else.net/casino/7", "https://else.net/sport/7", "https://else.net/other"])
    assert got["https://else.net/casino/7"][2:] == (None, "block")
    assert got["https://else.net/sport/7"][2:] == (None, "allow")
    assert got["https://else.net/other"][2:] == (None, "allow")


def test_nothing_to_learn_from_and_long_hosts(spark):
    long = "http://" + "a." * 30_000 + "net/x"
    assert judged(spark, [long, "http://b.net/"])[long][2:] == (None, "allow")
    assert judged(spark, ["http://b.net/"], [])["http://b.net/"][2:] == (None, "allow")
    assert judged(spark, []) == {}
