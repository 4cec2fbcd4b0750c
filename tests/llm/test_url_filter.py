"""Tests for sweep-based URL filtering against brute-force rule matching. All URLs are synthetic."""

import random

import pytest

from tests.llm.corpora import table, add_conflicting_columns
from tests.rows import to_sorted_tuples
from tillsift.llm.url_filter import RULES, apply_url_rules, create_rules_df

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def brute_force_url_verdict(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches)[3:] if matches else (None, "block")


@pytest.mark.usefixtures("as_if_large")
def test_deeply_nested_rules(spark):
    rng = random.Random(9)

    def make_host_and_path(depth: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(1, depth))
        )
        path = rng.choices(["/", "x", "\U0010ffff"], k=rng.randrange(depth))
        return host, "/" + "".join(path)

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(4)) for _ in range(400)
    ]
    url_parts = [make_host_and_path(6) for _ in range(1_000)] + [("a.ab", "/x")] * 500
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        ((n, f"http://{h}{p}?q=/x") for n, (h, p) in enumerate(url_parts)),
    )
    result_df = apply_url_rules(pages_df, table(spark, RULE_SCHEMA, rules), "block")
    assert to_sorted_tuples(result_df) == [
        (n, *parts, *brute_force_url_verdict(*parts, rules))
        for n, parts in enumerate(url_parts)
    ]


def test_edge_case_urls_with_production_rules(spark):
    long_host = "sub." * 20_000 + "net"
    long_path = "/es/" + "x" * 200_000
    allowed_host = "www.example.com"
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://M.Example.COM/en/#a://b": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        f"http://{allowed_host}/en/\n": (
            allowed_host,
            "/en/\n",
            f"{allowed_host}/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        f"://{long_host}{long_path}": (long_host, long_path, "net/es/", "block"),
    }
    rows = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    result_df = apply_url_rules(
        add_conflicting_columns(table(spark, PAGE_SCHEMA, rows)),
        create_rules_df(spark, RULES),
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (page_id, *cases[url]) for page_id, url in rows
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([], (None, "allow")),
        (
            [(None, "a.org", ""), ("allow", None, "/a/b"), ("block", "ORG", None)],
            ("org", "block"),
        ),
    ],
)
def test_missing_and_incomplete_rules(spark, rules, expected):
    result_df = apply_url_rules(
        table(spark, PAGE_SCHEMA, [(1, "http://a.org/a/b")]),
        create_rules_df(spark, rules),
    )
    assert to_sorted_tuples(result_df, "rule", "verdict") == [expected]


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(
        table(spark, PAGE_SCHEMA, []), create_rules_df(spark, RULES)
    ).isEmpty()
