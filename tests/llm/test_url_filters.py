"""Tests for URL filtering. All hosts and pages are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlake.llm.queries import URL_RULES, url_verdicts
from cardlake.llm.url_filters import (
    address,
    extract_declared_links,
    drop_blocked,
    evaluate_urls,
    build_rule_table,
)
from tests.llm.support import listed, pages
from tests.support import columns, read_rows, rows, values

RULES = [
    ("block", "spam.test", "/"),
    ("allow", "good.test", "/"),
    ("allow", "spam.test", "/about"),
]


def split(url: str | None) -> tuple[str, str]:
    if "://" not in (url or ""):
        return "", ""
    host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
    return host.encode().lower().decode(), slash + path


def reference_rule_match(url: str | None, rules) -> tuple:
    host, path = split(url)
    matches = [
        (len(domain + path_prefix), action == "allow", domain + path_prefix, action)
        for action, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return max(matches)[2:] if matches else (None, None)


def canonical(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def refresh(target: str) -> str:
    return f"<meta http-equiv=refresh content='0; url={target}'>"


def test_rule_evaluation_matches_brute_force(spark):
    rng = random.Random(1)
    rules = [
        *URL_RULES,
        ("allow", "a.example.org", "/e"),
        ("block", "a.com", "/f"),
        ("block", "org", "/"),
    ]
    hosts = [
        "org",
        "ORG",
        "example.org",
        "a.Example.org",
        "xexample.org",
        "a.com",
        "É.com",
        "",
        "org:80",
        ".org",
        "org.",
    ]
    suffixes = [
        "",
        "/",
        "/es/",
        "/es",
        "/ES/",
        "/en/12",
        "/fr/?x",
        "/de/#y",
        "?q=/de/",
        "#/es/",
        "/x://a.com/de/",
        "/de/\n",
    ]
    urls = [
        f"{rng.choice(['http://', '://', 'x'])}{host}{suffix}"
        for host in hosts
        for suffix in suffixes
    ] + [None, ""]
    verdicts = listed(
        evaluate_urls(
            pages(spark, list(enumerate(urls))), build_rule_table(spark, rules)
        )
    )
    assert len(verdicts) == len(urls)
    for row in verdicts:
        rule, action = reference_rule_match(row["url"], rules)
        assert (row["host"], row["path"], row["rule"]) == (*split(row["url"]), rule)
        assert row["verdict"] == (action or ("block" if row["blocked_by"] else "allow"))


def test_extracts_declared_links_from_markup_variants(spark):
    links_by_html = {
        '<LINK href=../other REL="alternate Canonical"/>': [
            ("http://a.test/other", "canonical")
        ],
        "<link\nrel=canonical href='//b.test/?x=1&amp;y=2' >": [
            ("http://b.test/?x=1&y=2", "canonical")
        ],
        """<meta content="5;URL='/moved'" http-equiv="Refresh">""": [
            ("http://a.test/moved", "redirect")
        ],
        "x" * 2_000_000
        + canonical("https://c.test/"): [("https://c.test/", "canonical")],
        f"<!-- {canonical('/a')} --><script>'{refresh('/b')}'</script>": [],
        '<meta http-equiv="refresh" content="30"><link rel="not-canonical" href="/c"><link rel=canonical>': [],
        canonical("http://[broken") + canonical("mailto:someone"): [],
    }
    links_df = extract_declared_links(
        pages(
            spark,
            [
                (n, f"http://a.test/dir/{n}", html)
                for n, html in enumerate(links_by_html)
            ],
        )
    )
    expected = [
        (f"http://a.test/dir/{n}", *link)
        for n, links in enumerate(links_by_html.values())
        for link in links
    ]
    assert rows(links_df) == Counter(expected)


def test_equivalent_urls_normalize_to_same_address(spark):
    urls_by_address = {
        "a.test/x": [
            "http://a.test/x",
            "https://WWW.a.test:443/x/#top",
            "http://m.a.test./x/index.html?utm_source=f",
        ],
        "a.test/x?p=2": [
            "http://a.test/x?p=2",
            "http://me@a.test/x/?utm_medium=m&p=2&gclid=1",
        ],
        "a.test/X": ["http://a.test/X?"],
        "m.test": ["http://m.test", "http://www.m.test./"],
        None: [None, "", "a.test/x", "file:///x"],
    }
    urls_df = columns(
        spark, url=[url for variants in urls_by_address.values() for url in variants]
    )
    expected = Counter(
        (url, normalized)
        for normalized, variants in urls_by_address.items()
        for url in variants
    )
    assert rows(urls_df.withColumn("address", address(F.col("url")))) == expected


def test_block_propagates_to_aliases_unless_allowlisted(spark):
    crawl = [
        (1, "http://short.test/1", refresh("http://mirror.test/page")),
        (
            2,
            "https://www.mirror.test/page/",
            canonical("http://spam.test/never-crawled"),
        ),
        (3, "http://good.test/page", canonical("http://mirror.test/page")),
        (4, "http://spam.test/trick", canonical("http://good.test/other")),
        (5, "http://logged.test/", None),
        (6, "http://mirror.test/unrelated", canonical("http://spam.test/about")),
    ]
    redirects_df = columns(
        spark,
        url=["http://logged.test", None],
        target=["http://short.test/1", "http://spam.test/"],
    )
    verdicts_df = evaluate_urls(
        pages(spark, crawl), build_rule_table(spark, RULES), redirects_df
    )
    alias_block = ("block", "http://spam.test/never-crawled")
    expected = [
        (1, *alias_block),
        (2, *alias_block),
        (3, "allow", None),
        (4, "block", None),
        (5, *alias_block),
        (6, "allow", None),
    ]
    assert rows(verdicts_df, "page_id", "verdict", "blocked_by") == Counter(expected)


def test_link_chains_cycles_and_hub_match_brute_force_without_broadcast(
    spark, as_if_large
):
    rng = random.Random(2)
    urls = [
        f"http://{rng.choices(['free', 'spam', 'good'], [30, 1, 3])[0]}.test/{n}"
        for n in range(300)
    ]
    targets = (
        {n: n + 1 for n in range(20)} | {20: 0} | dict.fromkeys(range(200, 300), 199)
    )
    targets |= {n: rng.randrange(21, 199) for n in rng.sample(range(21, 199), 90)}
    crawl = [
        (n, url, [canonical, refresh][n % 2](urls[targets[n]]) if n in targets else "")
        for n, url in enumerate(urls)
    ]

    reachable = {n for n, url in enumerate(urls) if "spam" in url}
    while (
        frontier := {
            node for edge in targets.items() if reachable & set(edge) for node in edge
        }
        - reachable
    ):
        reachable |= frontier
    allowed = [n for n, url in enumerate(urls) if n not in reachable or "good" in url]
    assert any("free" in urls[n] for n in reachable) and any(
        "free" in urls[n] for n in allowed
    )
    assert (
        values(
            drop_blocked(pages(spark, crawl), build_rule_table(spark, RULES)), "page_id"
        )
        == allowed
    )


def test_handles_edge_case_rows_and_rules(spark):
    spam_page = (1, "http://spam.test/", canonical("file:///"))
    crawl = [
        spam_page,
        spam_page,
        (None, None, canonical("http://spam.test/")),
        (2, "", ""),
        (2, "file:///", None),
    ]
    input_df = pages(spark, crawl, clashing=True)
    verdicts_df = evaluate_urls(
        input_df,
        build_rule_table(
            spark, [*RULES, *RULES, ("block", None, None), ("block", "", "")]
        ),
    )
    assert len(set(verdicts_df.columns)) == len(verdicts_df.columns) and set(
        input_df.columns
    ) < set(verdicts_df.columns)
    assert rows(verdicts_df, "page_id", "verdict", "tag") == {
        (1, "block", "extra"): 2,
        (None, "allow", "extra"): 1,
        (2, "allow", "extra"): 2,
    }
    assert rows(
        evaluate_urls(input_df.select("url"), build_rule_table(spark, [])), "verdict"
    ) == {("allow",): 5}
    with pytest.raises(Exception, match="must allow or block"):
        evaluate_urls(input_df, build_rule_table(spark, [("deny", "spam.test", "/")]))


def test_url_verdicts_report_matches_rules(spark, sample_dir):
    expected = Counter()
    for page in read_rows(sample_dir, "pages"):
        rule, action = reference_rule_match(page["url"], URL_RULES)
        expected[page["page_id"], *split(page["url"]), rule, action or "allow"] += 1
    assert (
        rows(
            url_verdicts(spark, sample_dir),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )
