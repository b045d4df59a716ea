"""All URLs in this file are synthetic test data."""

from tests.llm.made_up import table
from vitalake.llm.url_rules import RULE_SCHEMA, index_rules, apply_url_rules
from vitalake.operators.frames import create_small_df

PAGES_SCHEMA = "page_id long, url string"


def test_indexes_each_rule_by_rarest_complete_token(spark):
    urls = [
        "http://a.test/en/",
        "http://a.test/de/",
        "http://b.test/en/",
        "http://c.test/en/",
    ]
    expected = {
        "a.test/en/": "a",
        "a.test/de/": "de",
        "a.test/de": "a",
        "ad*.test/": "test",
        "*/*x": "",
    }
    rules_df = create_small_df(
        spark, [(pattern, "block", 0) for pattern in expected], RULE_SCHEMA
    )
    index_df = index_rules(rules_df, table(spark, enumerate(urls), PAGES_SCHEMA))
    assert dict(index_df.select("pattern", "token").collect()) == expected


def test_handles_wildcards_ties_and_edge_cases_in_large_rule_set(spark, as_if_large):
    rules = [(f"site{i}.test/", "block", None) for i in range(0, 2000, 2)]
    rules += [
        ("*/*x(1)+", "block", 0),
        ("ad*.test", "block", 0),
        ("tie.test/", "allow", 0),
        ("tie.test/", "block", 0),
    ]
    rules += [(None, "block", 0), ("test/", None, 0)]
    blocked = [
        "http://a.test/ax(1)+b",
        "http://w.ads.test",
        "http://tie.test/",
        f"http://a.test/{'a/' * 100_000}x(1)+",
    ]
    allowed = [
        "http://a.test/x11",
        "http://bad.test/",
        "http://ad.other/.test",
        "",
        None,
    ]
    blocked += [f"http://site{i}.test/" for i in range(0, 600, 2)]
    allowed += [f"http://site{i}.test/" for i in range(1, 600, 2)]
    pages = [*enumerate(blocked + allowed), (0, blocked[0]), (None, blocked[1])]
    actual = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA), table(spark, rules, RULE_SCHEMA)
    ).collect()
    assert len(actual) == len(set(pages))
    assert {row.url: row.verdict for row in actual} == dict.fromkeys(
        blocked, "block"
    ) | dict.fromkeys(allowed, "allow")


def test_handles_empty_pages_or_rules(spark):
    rules_df = create_small_df(spark, [("test/", "allow", 0)], RULE_SCHEMA)
    assert apply_url_rules(table(spark, [], PAGES_SCHEMA), rules_df).collect() == []
    assert (
        apply_url_rules(
            table(spark, [(1, "http://a.test/")], PAGES_SCHEMA),
            rules_df.limit(0),
            "block",
        )
        .first()
        .verdict
        == "block"
    )
