"""Tests for URL rules and aliases. All hosts and pages are synthetic."""

import pytest

from blotter.llm.html_links import declared_aliases
from blotter.llm.url_filter import apply_url_rules, parse_rules
from tests.helpers import to_multiset, create_df
from tests.llm.corpora import TABLE_SCHEMAS, collect_by_id, with_conflicting_columns

RULES = ["block bad.test/", "allow bad.test/fine/", "allow good.test/"]


def canonical(*targets):
    return "".join(f'<link rel="canonical" href="{target}">' for target in targets)


@pytest.mark.parametrize(
    ("markup", "aliases"),
    [
        (
            "<LINK HREF='../b?x=1&amp;y=2' REL='alternate Canonical'/>",
            ["http://a.test/b?x=1&y=2"],
        ),
        (
            "<meta http-equiv=Refresh content=\"0; URL='//c.test/'\">",
            ["http://c.test/"],
        ),
        (
            '<base href="http://d.test/e/"><link rel=canonical href=f>',
            ["http://d.test/e/f"],
        ),
        ('<meta http-equiv="refresh" content="30">', []),
        (
            '<link rel="stylesheet" href="canonical.css"><a rel="canonical" href="/g">',
            [],
        ),
        (f"<!-- {canonical('/h')} --><script>'{canonical('/i')}'</script>", []),
        (canonical("http://[broken", ""), []),
        ("<!--" * 50_000, []),
    ],
    ids=range(8),
)
def test_declared_aliases(markup, aliases):
    assert declared_aliases("http://a.test/dir/page", markup) == aliases


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(
    spark, join_route
):
    cases = [
        ("http://bad.test/1", canonical("http://one.test/"), "block"),
        ("HTTPS://One.test:443?utm_source=x#top", None, "block"),
        ("http://m.one.test/", None, "block"),
        ("http://one.test/?page=2", None, "allow"),
        (
            "http://two.test/",
            '<meta http-equiv="refresh" content="0;url=//one.test">',
            "block",
        ),
        ("http://hop0.test/", "", "block"),
        ("http://bad.test/fine/", canonical("/3"), "allow"),
        ("http://bad.test/4", canonical("http://good.test/4"), "block"),
        ("http://four.test/", canonical("http://bad.test/4"), "allow"),
        ("http://loop.test/a", canonical("b", "a"), "allow"),
        ("http://loop.test/b", canonical("a"), "allow"),
        (None, canonical("http://bad.test/1"), "allow"),
    ]
    # The redirect chain ends at a URL that was never fetched.
    hops = [*(f"http://hop{i}.test/" for i in range(12)), "http://bad.test/2", None]
    redirects_df = create_df(spark, "url string, target string", zip(hops, hops[1:]))
    pages_df = create_df(
        spark,
        TABLE_SCHEMAS["pages"],
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
    )
    results = collect_by_id(
        apply_url_rules(pages_df, parse_rules(spark, RULES), redirects_df)
    )
    assert [results[page_id].verdict for page_id in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert (results[0].rule, results[1].rule) == ("bad.test/", None)
    assert results[0].alias_class == results[4].alias_class != results[5].alias_class


def test_prefers_allow_on_rule_length_tie_and_preserves_null_and_duplicate_ids(spark):
    lines = ["block b.test/xy", "allow a.B.test/", "block c.test", "allow c.test"]
    rules = parse_rules(spark, lines)
    rows = [(None, "http://a.b.test/xy", ""), *[(1, "http://c.test", "")] * 2]
    pages_df = with_conflicting_columns(create_df(spark, TABLE_SCHEMAS["pages"], rows))
    expected = [(None, "a.b.test/", "allow"), *[(1, "c.test", "allow")] * 2]
    assert to_multiset(
        apply_url_rules(pages_df, rules).select("page_id", "rule", "verdict")
    ) == to_multiset(expected)


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="Not a rule"):
        parse_rules(spark, ["deny bad.test/"])
