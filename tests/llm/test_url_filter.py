"""Tests for URL rules and the template tree. All hosts and pages are synthetic."""

import pytest

from tests.llm.corpus import (
    PAGES_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.page_labels import label_pages
from tillbook.llm.url_filter import UrlRule, fit_template_tree, classify_urls

EXAMPLES_SCHEMA = {"url": "string", "good": "boolean"}


def create_urls_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], {"url": "string"})


@pytest.fixture(scope="module")
def tree(spark):
    rows = [
        (f"http://news.test/{topic}/{n}.html", True)
        for topic in ("art", "sport")
        for n in range(20)
    ]
    rows += [(f"http://news.test/rare-{letter}/1.html", True) for letter in "abc"]
    rows += [(f"http://mixed.test/tag/{n * 7}", False) for n in range(20)]
    rows += [(f"http://mixed.test/post/{n:07}f/view", True) for n in range(30)]
    rows += [(f"http://mixed.test/post/{n:07}f/print", False) for n in range(10)]
    rows += [(f"http://spam.test/{n}", False) for n in range(6)]
    rows += [
        ("http://once.test/a/b/c", False),
        ("http://news.test/x", None),
        (None, True),
    ]
    return fit_template_tree(create_df(spark, rows, EXAMPLES_SCHEMA))


def test_merges_only_similar_branches(tree):
    page_counts = {
        (host, template): n_pages
        for host, template, n_pages, *_ in collect_sorted_rows(tree.nodes())
    }
    assert {
        key: n_pages for key, n_pages in page_counts.items() if key[0] == "news.test"
    } == {("news.test", template): 43 for template in ("", "/*", "/*/*")}
    assert page_counts["mixed.test", "/tag/*"] == 20
    assert page_counts["mixed.test", "/post/*/print"] == 10


def test_unseen_urls_use_deepest_matching_template(spark, tree):
    expected = [
        ("http://news.test/music/77.html", "/*/*", "allow"),
        ("http://mixed.test/tag/cats/page/2?q=1", "/tag/*", "block"),
        ("http://mixed.test//post/deadbeef99/view/", "/post/*/view", "allow"),
        ("http://mixed.test/post/deadbeef99/print", "/post/*/print", "block"),
        ("http://mixed.test/post/*/edit", "/post/*", "allow"),
        ("http://SPAM.test", "", "block"),
        ("http://once.test/a/b/c", "/*/*/*", "block"),
        ("http://unknown.test/" + "deep/" * 50_000, None, "allow"),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(create_urls_df(spark, [row[0] for row in expected])),
        tree,
    )
    assert_same_rows(classified_df.select("url", "template", "verdict"), expected)
    assert_conflicting_columns_preserved(classified_df)


def test_page_is_counted_once_regardless_of_path_depth(tree):
    prior = (74 + 1) / (111 + 2)
    purities = collect_sorted_rows(tree.nodes().where("host = 'once.test'"), "purity")
    assert purities == [(pytest.approx(2 * prior / 3),)] * 4


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "http://É.example.com/de/a\nb://c#/",
            "É.example.com",
            "/de/a\nb://c",
            "example.com/de/",
            "block",
        ),
        ("://org/fr/", "org", "/fr/", "org/fr/", "allow"),
        ("example.net/en/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    empty_tree = fit_template_tree(create_df(spark, [], EXAMPLES_SCHEMA))
    classified_df = classify_urls(
        create_urls_df(spark, [row[0] for row in expected]),
        empty_tree,
        queries.URL_RULES,
    )
    assert_same_rows(classified_df.drop("template", "purity"), expected)


def test_rule_overrides_template_tree(spark, tree):
    classified_df = classify_urls(
        create_urls_df(spark, ["http://spam.test/1"]), tree, [UrlRule("allow", "test")]
    )
    assert collect_sorted_rows(classified_df, "verdict") == [("allow",)]
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "test")


def test_pages_are_labelled_by_visible_text(spark):
    expected_labels = {
        "<script>casino('</p>')</script><!-- pills --><a href=bets>Heads &amp; alphabets</a>": True,
        "<p>Visit our CASINO today</p>": False,
        "<p>a | b | c</p>": False,
        "<p>" * 200_000 + "text <": True,
        "<style>unclosed": None,
        None: None,
    }
    pages_df = create_df(
        spark, [(0, None, html) for html in expected_labels], PAGES_SCHEMA
    )
    assert (
        dict(collect_sorted_rows(label_pages(pages_df), "html", "good"))
        == expected_labels
    )


def test_query_blocks_spam_hosts_and_allows_others(spark, test_data):
    classified_df = queries.url_verdicts(spark, test_data / "sf0.1").where(
        "rule IS NULL"
    )
    flags_df = classified_df.selectExpr(
        "host RLIKE 'casino|bets|pills|ads' AS spam",
        "int(verdict = 'block') AS blocked",
    )
    block_rates = dict(collect_sorted_rows(flags_df.groupBy("spam").avg()))
    assert block_rates[True] > 0.95
    assert block_rates[False] < 0.02
