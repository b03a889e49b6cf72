import random
import re

import pytest

from surebook.llm.url_filter import classify_urls, filter_allowed_urls
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_sorted

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def brute_force_url_match(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_brute_force_with_nested_rules_and_skewed_host(spark):
    rng = random.Random(0)

    def random_host_and_path(min_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(min_labels, 4))
        return ".".join(labels), "".join(
            ["/", *rng.choices("x/y\U0010ffff", k=4)][: rng.randrange(6)]
        )

    rules = [
        (*random_host_and_path(1), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [f"http://{''.join(random_host_and_path(2))}?q=/x" for _ in range(900)]
    urls += [
        f"http://a.b{random_host_and_path(1)[1]}/{i % 200}" for i in range(600)
    ] + ["http://other/x"]
    classified_df = classify_urls(
        create_df(spark, PAGES, list(enumerate(urls))), create_df(spark, RULES, rules)
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(classified_df)
    )
    assert collect_sorted(classified_df) == [
        (page_id, url, *brute_force_url_match(url, rules))
        for page_id, url in enumerate(urls)
    ]


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("NET", "/", "block"), ("net", "/", "allow"), ("ok.net", None, "allow")]
    rules += [(None, "", "block"), ("org", "/", None)]
    long_path = "/" + "p" * 200_000
    expected = {
        None: ("", "", None, "undecided"),
        "": ("", "", None, "undecided"),
        "a.net/x": ("", "", None, "undecided"),
        "http://a.net": ("a.net", "", None, "undecided"),
        "http://internet/": ("internet", "/", None, "undecided"),
        "http://a.org/": ("a.org", "/", None, "undecided"),
        "HTTP://É.Net/A#://b.org/": ("É.net", "/A", "net/", "block"),
        "x://www.ok.net?a": ("www.ok.net", "", "ok.net", "allow"),
        f"http://net{long_path}": ("net", long_path, "net/", "block"),
    }
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES, [(None, url) for url in expected] * 2)
    )
    classified_df = classify_urls(
        pages_df, create_df(spark, RULES, rules), default="undecided"
    )
    assert classified_df.columns == pages_df.columns
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert ({row.url: row[1:] for row in rows}, len(rows)) == (
        expected,
        2 * len(expected),
    )


def test_port_or_username_does_not_bypass_block_rule(spark):
    urls = ["http://bad.net:8080/", "http://me@bad.net./", "http://bad.net@good.org/"]
    allowed_df = filter_allowed_urls(
        create_df(spark, PAGES, list(enumerate(urls))),
        create_df(spark, RULES, [("bad.net", "", "block")]),
    )
    assert collect_sorted(allowed_df) == [(2, urls[2])]


def test_handles_empty_tables(spark):
    pages_df = create_df(spark, PAGES, [(1, "http://a/b")])
    rules_df = create_df(spark, RULES, [("a", "/", "block")])
    assert collect_sorted(
        classify_urls(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
