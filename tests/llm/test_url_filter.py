import random

import pytest

from tallyhouse.llm import queries, statements
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.support import connect_corpus_database, with_clashing_columns
from tests.support import assert_same_rows, rows_of, table, disable_broadcast_joins

RULE_SCHEMA = "verdict string, host string, path string"

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
URL_CASES = [
    ("https://example.com/en/a", "example.com", "/en/a", "example.com/en/", "block"),
    (
        "http://M.Example.COM/en/?q=/x",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/#x",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("://É.net/fr/\né", "É.net", "/fr/\né", "net/fr/", "block"),
    ("x://net/es/", "net", "/es/", "net/es/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        f"x://{'a.' * 50_000}net/es{'/b' * 50_000}",
        f"{'a.' * 50_000}net",
        f"/es{'/b' * 50_000}",
        "net/es/",
        "block",
    ),
]


def make_pages_df(urls):
    return table(SCHEMAS["pages"], [(page_id, url, None) for page_id, url in urls])


def test_parses_urls_and_applies_longest_matching_rule(spark):
    pages_df = with_clashing_columns(
        make_pages_df((n, case[0]) for n, case in enumerate(URL_CASES))
    )
    verdicts_df = apply_url_rules(pages_df, build_rule_table(spark, queries.URL_RULES))
    assert_same_rows(
        rows_of(verdicts_df), [(n, *case[1:]) for n, case in enumerate(URL_CASES)]
    )


def test_breaks_ties_and_handles_null_rule_fields():
    rules = [
        ("allow", "a.org", "/x"),
        ("block", "org", "/xyz"),
        ("allow", "b.org", "/"),
        ("block", "B.org", "/"),
        ("allow", "c.org", None),
        ("allow", None, "/"),
        (None, "d.org", "/"),
    ]
    urls = ["x://a.org/xyz", "x://b.org/", "x://c.org", "x://d.org/"]
    verdicts_df = apply_url_rules(
        make_pages_df(enumerate(urls)), table(RULE_SCHEMA, rules), default="block"
    )
    assert_same_rows(
        rows_of(verdicts_df, "page_id", "rule", "verdict"),
        [(0, "a.org/x", "allow"), (1, "b.org/", "block")]
        + [(2, "c.org", "allow"), (3, None, "block")],
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_large_rule_table_with_prefix_collisions_matches_brute_force(prefix_bytes):
    rng = random.Random(0)

    def make_host_path(max_length):
        host = ".".join(rng.choices("abcd", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [(rng.choice(["allow", "block"]), *make_host_path(4)) for _ in range(400)]
    host_paths = [make_host_path(6) for _ in range(300)]
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, "allow", None))[2:])
        )
    pages_df = make_pages_df(
        (n, f"x://{host}{path}") for n, (host, path) in enumerate(host_paths)
    )
    with disable_broadcast_joins():
        verdicts_df = apply_url_rules(
            pages_df, table(RULE_SCHEMA, rules), prefix_bytes=prefix_bytes
        )
        assert_same_rows(rows_of(verdicts_df, "page_id", "verdict", "rule"), expected)


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    rules_df = build_rule_table(spark, queries.URL_RULES)
    pages_df = make_pages_df(
        [(1, "x://a.net/es/"), (1, "x://a.net/es/"), (1, "x://a.org/"), (None, "")]
    )
    assert sorted(rows_of(apply_url_rules(pages_df, rules_df), "verdict")) == [
        ("allow",),
        *[("block",)] * 2,
    ]
    assert (
        rows_of(apply_url_rules(pages_df, build_rule_table(spark, [])), "verdict")
        == [("allow",)] * 3
    )
    assert rows_of(apply_url_rules(make_pages_df([]), rules_df)) == []


def test_url_verdicts_match_reference_sql(spark, corpus_folder):
    expected = (
        connect_corpus_database(corpus_folder)
        .execute(statements.URL_VERDICTS_SQL)
        .fetchall()
    )
    assert_same_rows(rows_of(queries.url_verdicts(spark, corpus_folder)), expected)
