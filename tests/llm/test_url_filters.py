"""Tests that URL rules take precedence and blocks propagate to aliases with no matching rule."""

from __future__ import annotations

from ledgerwatch.llm import queries
from ledgerwatch.llm.url_filters import classify_urls, create_url_rules
from tests.llm.support import table
from tests.support import assert_rows, sample_dir

# All URLs and pages in this module are synthetic.
PAGES_SCHEMA = "page_id long, url string, html string"


def canonical_link_html(href: str) -> str:
    return f'<head><link href="{href}" rel="canonical"></head>'


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    cases = [
        (
            "HTTP://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        ("https://example.org?to=/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        ("https://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "://" + "a." * 50_000 + "com/de/",
            "a." * 50_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = table(
        spark, f"{PAGES_SCHEMA}, host int", [(None, case[0], None, 1) for case in cases]
    )
    verdicts_df = classify_urls(pages_df, create_url_rules(spark, queries.URL_RULES))
    assert_rows(verdicts_df, [(None, *case[1:], None) for case in cases])


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(strained):
    rules = [("block", "bad.test/x/"), ("allow", "good.test/")]
    rules += [("block", "tie.test"), ("allow", "tie.test")]
    cases = [
        ("http://bad.test/x/1", canonical_link_html("https://named.test"), "block"),
        ("http://NAMED.test/#top", "", "block"),
        (
            "http://a.test/1",
            "<META content='0; URL=//bad.test/x/2' http-equiv=refresh>",
            "block",
        ),
        ("http://a.test/deep/er/2", canonical_link_html("../.././1"), "block"),
        ("http://a.test/deep/3", canonical_link_html("er/2#part"), "block"),
        (
            "http://a.test/4?a=1&b=2",
            "<p>long</p>" * 200_000 + canonical_link_html("/deep/3"),
            "block",
        ),
        ("http://a.test/4", canonical_link_html("?a=1&amp;b=2"), "block"),
        ("http://good.test/1", canonical_link_html("http://bad.test/x/3"), "allow"),
        ("http://b.test/1", canonical_link_html("http://good.test/1"), "block"),
        (
            "http://b.test/2",
            "<!-- {0} --><script>{0}</script>".format(canonical_link_html("/1")),
            "allow",
        ),
        ("http://b.test/3", '<link rel="stylesheet" href="/1"><a href="/1">', "allow"),
        ("http://c.test/1", canonical_link_html("/2"), "allow"),
        ("http://c.test/2", canonical_link_html("/1"), "allow"),
        ("http://tie.test/", canonical_link_html("http://bad.test/x/1"), "allow"),
        (None, canonical_link_html("http://bad.test/x/1"), "allow"),
        ("http://hop.test/0", None, "block"),
        *(
            (f"http://fan.test/{n}", canonical_link_html("http://hop.test/7"), "block")
            for n in range(100)
        ),
    ]
    redirects = [
        (f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(60)
    ]
    redirects += [
        ("http://hop.test/60", "http://bad.test/x/"),
        (None, "http://bad.test/x/"),
    ]
    verdicts_df = classify_urls(
        table(strained, PAGES_SCHEMA, [(n, *case[:2]) for n, case in enumerate(cases)]),
        create_url_rules(strained, rules),
        table(strained, "url string, target string", redirects),
    )
    rows_by_id = {row.page_id: row for row in verdicts_df.collect()}
    assert [rows_by_id[n].verdict for n in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert [rows_by_id[n].alias_of for n in (0, 1, 7)] == [None, "bad.test/x/1", None]


def test_empty_input_returns_no_rows_and_empty_rules_use_default_verdict(spark):
    assert_rows(
        classify_urls(
            table(spark, PAGES_SCHEMA), create_url_rules(spark, queries.URL_RULES)
        ),
        [],
    )
    pages_df = table(spark, PAGES_SCHEMA, [(1, "http://a.test/", "")])
    assert (
        classify_urls(pages_df, create_url_rules(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )


def test_sample_verdicts_match_brute_force_rule_matching(spark):
    for row in queries.url_verdicts(spark, sample_dir("sf0.01")).collect():
        matching_rules = [
            (len(rule), rule, verdict)
            for verdict, rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.split('/')[0]}")
            and row.path.startswith(rule[rule.index("/") :])
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
