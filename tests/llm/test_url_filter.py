"""Tests for explicit URL rules on hand-written cases and template learning on synthetic sites."""

import pytest
from pyspark.sql import functions as F

from haulsight.llm import jobs
from haulsight.llm.url_filter import Rule, TreeSettings, classify_urls
from tests.llm.building import to_sorted_tuples, with_conflicting_columns

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/a?x=/#y",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/19#top",
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("x://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://a.com/fr/b://c.com/de/", "a.com", "/fr/b://c.com/de/", "com/fr/", "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("/go?to=http://É.net/a\nb", "É.net", "/a\nb", None, "allow"),
    ("http://deep.net" + "/a" * 20_000, "deep.net", "/a" * 20_000, None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, spam boolean").coalesce(
            3
        )
    )


def test_rules_classify_unlabelled_edge_case_urls(spark):
    rows = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    unlabelled_df = pages(spark, [(page_id, case[0], None) for page_id, case in rows])

    result = classify_urls(
        unlabelled_df, F.col("spam"), jobs.URL_RULES, TreeSettings(max_depth=2)
    ).collect()

    assert to_sorted_tuples(row[:5] for row in result) == to_sorted_tuples(
        (page_id, *case[1:]) for page_id, case in rows
    )
    assert {row.template for row in result if row.host == "deep.net"} == {"/*/*/**"}


def test_templates_merge_similar_sections_and_block_spam_sections(
    spark, without_broadcasts
):
    spam_per_ten_pages = {
        "a.net/news": 1,
        "a.net/blog": 0,
        "a.net/help": 1,
        "a.net/offers": 9,
        "b.net/offers": 0,
    }
    rows = [
        (0, f"http://{section}/{n}.html", n % 10 < spam_count)
        for section, spam_count in spam_per_ten_pages.items()
        for n in range(60)
    ]
    rows += [(0, "http://c.net/only", True)]
    unseen_urls = "a.net/offers/999.html a.net/offers/new a.net/offers/7ok a.net/sport/1 b.net/offers/1 c.net/x".split()
    rows += [
        (page_id, f"http://{url}", None) for page_id, url in enumerate(unseen_urls, 1)
    ]

    result = classify_urls(
        pages(spark, rows), F.col("spam"), [Rule("allow", "a.net", "/offers/7ok")]
    ).collect()

    assert {row.template for row in result if row.host == "a.net"} == {
        "/*/*",
        "/offers/*",
    }
    assert [row.verdict for row in sorted(result) if row.page_id] == ["block"] * 2 + [
        "allow"
    ] * 4
    host_prior = (66 + 5 * 67 / 306) / 245
    assert next(row.purity for row in result if row.page_id == 1) == pytest.approx(
        (54 + 5 * host_prior) / 65
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), F.col("spam")).collect() == []


def test_job_learns_from_suspicious_urls_and_noisy_text(spark, tmp_path):
    html_by_host = {
        "big-casino.net": "<p>welcome</p>",
        "roads.net": "<p>welcome</p>",
        "noise.net": "<p>$$$ buy ###</p>",
    }
    rows = [
        (n, f"http://{host}/{n}", html if n else None)
        for host, html in html_by_host.items()
        for n in range(12)
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    result = jobs.url_verdicts(spark, str(tmp_path)).select("host", "verdict").collect()

    assert set(result) == {
        ("big-casino.net", "block"),
        ("roads.net", "allow"),
        ("noise.net", "block"),
    }


def test_job_uses_longest_matching_rule_or_purity_threshold(spark, small_dir):
    url_by_page_id = dict(
        spark.read.parquet(f"{small_dir}/pages.parquet")["page_id", "url"].collect()
    )

    result = jobs.url_verdicts(spark, small_dir).collect()

    assert sorted(row.page_id for row in result) == sorted(url_by_page_id)
    for row in result:
        assert f"://{row.host}{row.path}" in url_by_page_id[row.page_id]
        host_rules = [
            rule for rule in jobs.URL_RULES if row.host.endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if row.path.startswith(rule.path)]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        assert row.rule == (longest_match and longest_match.host + longest_match.path)
        assert row.verdict == (
            longest_match.verdict
            if longest_match
            else "block" if row.purity >= 0.6 else "allow"
        )
