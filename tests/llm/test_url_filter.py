"""Tests for URL filter verdicts, compared with a brute-force reference implementation."""

import random
import re
from collections import Counter

from tallyhouse.llm.settings import URL_RULES
from tallyhouse.llm.url_filter import apply_url_rules
from tests.llm.corpus import assert_passed_through, documents

RULE_SCHEMA = "host string, path string, verdict string"


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def brute_force_verdict(url, rules):
    after_scheme = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = after_scheme.partition("/")
    host, path = ascii_lower(host), slash + rest
    matching_rules = [
        (
            len(domain + (prefix or "")),
            len(domain),
            verdict,
            ascii_lower(domain) + (prefix or ""),
        )
        for domain, prefix, verdict in rules
        if domain and verdict and f".{host}".endswith(f".{ascii_lower(domain)}")
        if path.startswith(prefix or "")
    ]
    *_, verdict, rule_name = max(matching_rules, default=("allow", None))
    return url, host, path, rule_name, verdict


def run_url_filter(spark, urls, rules):
    pages = documents(spark, [(url,) for url in urls], "url string")
    result = apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA))
    rows = result.collect()
    assert_passed_through(result, rows)
    return Counter((row.url, row.host, row.path, row.rule, row.verdict) for row in rows)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.NET/en/1?x=/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        (
            "http://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com.org/fr/", "example.com.org", "/fr/", "org/fr/", "allow"),
        ("http://É.internet?u=http://a.net/", "É.internet", "", None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/")],
    ]
    assert run_url_filter(spark, [row[0] for row in expected], URL_RULES) == Counter(
        expected
    )


def test_deeply_nested_rules_across_many_ranges(spark, small_hot_keys):
    rng = random.Random(5)

    def make_host():
        return ".".join(rng.choices(["a", "B", "ab", "é"], k=rng.randint(1, 4)))

    def make_path():
        return "/" + "".join(rng.choices("/a.é", k=rng.randint(0, 4)))

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    rules += [
        *rules[:5],
        (None, "/", "block"),
        ("a", "/", None),
        ("ab.a", None, "block"),
    ]
    urls = [f"x://{make_host()}{make_path()}" for _ in range(300)] + [
        f"x://a.a/{'a' * 100_000}"
    ] * 2
    assert run_url_filter(spark, urls, rules) == Counter(
        brute_force_verdict(url, rules) for url in urls
    )


def test_empty_tables(spark):
    assert not run_url_filter(spark, [], URL_RULES)
    assert list(run_url_filter(spark, ["x://a.net/"], [])) == [
        ("x://a.net/", "a.net", "/", None, "allow")
    ]
