import pytest
from pyspark.sql import functions as F

from sparkworks.llm.url_templates import RULES, judge_urls

SCHEMA = "page_id long, url string"


def test_rules_and_parts(spark):
    urls = ["http://A.Net/x?y#z", "https://www.Example.NET/en/1", "http://example.net/en", "http://m.example.com/de/9", "http://notexample.com/de/9",
            "http://a.org/fr/1", "http://a.org/fr", "http://net", "net/x", None, "", "x://h?a://b/c", "http://a.com#/d", "ftp://É.net/É\n?"]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA).withColumn("host", F.lit("clash")), RULES).collect()}
    assert list(found[k] for k in range(len(urls))) == [
        ("a.net", "/x", "net/", "block"), ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/en", "net/", "block"),
        ("m.example.com", "/de/9", "example.com/de/", "block"), ("notexample.com", "/de/9", None, "allow"), ("a.org", "/fr/1", "org/fr/", "allow"),
        ("a.org", "/fr", None, "allow"), ("net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("h", "", None, "allow"), ("a.com", "", None, "allow"), ("É.net", "/É\n", "net/", "block")]


def test_blocked_template_reaches_addresses_without_a_rule(spark):
    """Rules know some sellers of a made-up shop; the template covers the others."""
    rules = [("block", "shop.example", f"/offer/seller{i}") for i in range(3)] + [("allow", "shop.example", "/help/")]
    urls = [f"http://shop.example/offer/seller{i}x{j}/buy" for i in range(6) for j in range(10)]
    urls += [f"http://shop.example/help/{w}" for w in ("a", "b", "c")] * 10 + [f"http://shop.example/news/{w}" for w in ("x", "y")] * 20
    urls += [f"http://other.example/offer/seller9x{j}/buy" for j in range(30)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA).repartition(3), rules).collect()
    blocked = {urls[r.page_id] for r in found if r.verdict == "block"}
    assert blocked == {u for u in urls if u.startswith("http://shop.example/offer/")}


@pytest.mark.parametrize("times", [1, 8])
def test_one_blocked_value_says_nothing_about_others(spark, times):
    """However few pages a host has, a blocked language leaves the others alone; so does one blocked member."""
    urls = [f"http://m.example.com/{w}/page{i}" for w, n in (("de", 15), ("fr", 7), ("es", 6), ("it", 1)) for i in range(n * times)]
    urls += [f"http://n.example.com/{w}/{i}" for w, n in (("de", 9), ("fr", 1), ("es", 1)) for i in range(n)]
    urls += [f"http://club.example/member{m}/{i}" for m in (1, 2, 3) for i in range(12 * times)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA), [*RULES, ("block", "club.example", "/member1/")]).collect()
    assert {urls[r.page_id] for r in found if r.verdict == "block"} == {u for u in urls if "/de/" in u or "/member1/" in u}


def test_agreeing_values_decide_for_varying_names(spark):
    names = [a + b for a in "abcdefgh" for b in "klmnopqr"]
    urls = [f"http://shop.example/{part}/{n}" for part in ("offer", "news") for n in names] + ["http://shop.example/offer/terms"] * 40
    rules = [("block", "shop.example", f"/offer/{c}") for c in "abc"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA), rules).collect()
    assert {urls[r.page_id] for r in found if r.verdict == "block"} == {f"http://shop.example/offer/{n}" for n in names}


def test_rules_on_deep_paths_leave_their_neighbours(spark):
    urls = [f"http://shop.example/a/b/c/{w}/{i}" for w in ("bad", "news") for i in range(20)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA), [("block", "shop.example", "/a/b/c/bad/")]).collect()
    assert {urls[r.page_id] for r in found if r.verdict == "block"} == set(urls[:20])


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).collect() == []
