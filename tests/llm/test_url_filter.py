import random
import re

from clickledger.llm.url_filter import drop_blocked_pages, classify_urls
from tests.llm.support import get_physical_plan, collect_tuples, add_conflicting_columns
from tests.support import assert_same_rows, values


def pages(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def classify_url_by_brute_force(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return max(matching_rules)[2:] if matching_rules else (None, "allow")


def test_nested_rules_and_skewed_urls_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(depth):
        labels = rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, depth))
        return ".".join(labels), "/" + "".join(
            rng.choices("ab/🙂", k=rng.randrange(depth))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["http://{}{}".format(*generate_host_and_path(4)) for _ in range(2000)] + [
        "http://b.a/ab"
    ] * 1000
    classified_df = classify_urls(
        pages(spark, list(enumerate(urls))), make_rules_df(spark, rules)
    )
    expected = [
        (page_id, *classify_url_by_brute_force(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert values(classified_df, "page_id", "rule", "verdict") == expected
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(classified_df)
    )


def test_handles_edge_case_urls_and_rules(spark):
    # These URLs are synthetic test data.
    rules = [
        ("net", "/", "block"),
        ("Example.NET", "/en/", "allow"),
        ("org", None, "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("com", "/", "maybe"),
    ]
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "HTTP://W.EXAMPLE.net/en/A?b",
            "w.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?next=/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.com/to/http://b.net/", "a.com", "/to/http://b.net/", None, "allow"),
        ("://É.org#top", "É.org", "", "org", "block"),
        ("x://net/\n" + "y" * 100_000, "net", "/\n" + "y" * 100_000, "net/", "block"),
    ] * 2
    classified_df = classify_urls(
        pages(spark, [(None, case[0]) for case in cases]), make_rules_df(spark, rules)
    )
    assert_same_rows(
        collect_tuples(classified_df, "url", "host", "path", "rule", "verdict"), cases
    )


def test_allowlist_keeps_matching_rows_with_all_columns(spark):
    pages_df = pages(
        spark, [(1, "http://a.b/"), (1, "http://a.b/"), (2, "http://c/"), (3, None)]
    )
    allowed_df = drop_blocked_pages(
        pages_df, make_rules_df(spark, [("b", "/", "allow")]), default="block"
    )
    assert allowed_df.columns == pages_df.columns and values(allowed_df, "page_id") == [
        (1,),
        (1,),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            pages(spark, []), make_rules_df(spark, [("a", "/", "block")])
        ).count()
        == 0
    )
    unmatched_df = classify_urls(
        pages(spark, [(1, "http://a/")]), make_rules_df(spark, [])
    )
    assert values(unmatched_df, "rule", "verdict") == [(None, "allow")]
