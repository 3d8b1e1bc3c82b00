"""URL allow and block rules, with blocks propagated to every alias of a blocked URL.

Two URLs are aliases if a redirect or canonical link connects them, or if they normalize to the same address, for
example with and without ``www.``. Alias groups are the connected components of these links. If a rule blocks any
URL in a group, even one that was never crawled, the whole group is blocked, except for URLs that a rule explicitly
allows. Allow rules do not propagate, so a page cannot bypass a block by linking to an allowed URL.

The rule table can be any size. Only URLs are shuffled, and `skew_join` handles skew from heavily linked URLs.
"""

import html
from collections.abc import Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.expressions import ascii_lower
from cardlake.llm.frames import pack_rows, stored
from cardlake.operators.components import connected_components
from cardlake.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "alias_group", "blocked_by")

# Capture groups: host, path and query.
_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)\??([^#]*+)"

# URL parts removed during normalization because they do not affect which page is served.
_HOST_NORMALIZATION_PATTERN = (
    r"\A(?:[^@]*+@)?(?:(?:www|m)\.(?=[^.]++\.[^:]))?|\.?(?::80|:443)?\z"
)
_PATH_NORMALIZATION_PATTERN = r"/(?:index\.(?:html?|php))?\z"
_TRACKING_PARAMETER_PATTERN = r"&(?:utm_[a-z]++|gclid|fbclid)=[^&]*+"

# Group 2 captures a link or meta tag. Comments, scripts and styles are matched only to skip their contents.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)|(<(?:link|meta)\s[^<>]*+>)"
)
_REFRESH_TARGET_PATTERN = (
    r"""(?is)\A\s*+[\d.]++\s*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*+)"""
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame that the operators expect from ``(action, host, path)`` tuples."""
    schema = pa.schema(dict.fromkeys(["action", "host", "path"], pa.string()))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, rule, strict=True)) for rule in rules], schema
    )
    return spark.createDataFrame(arrow_table).limit(arrow_table.num_rows)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to a ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to a ``?`` or ``#``; empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalize ``url`` so that conventionally equivalent forms compare equal; null if it has no host."""
    host = F.nullif(
        F.regexp_replace(url_host(url), _HOST_NORMALIZATION_PATTERN, ""), F.lit("")
    )
    query = F.regexp_replace(
        F.concat(F.lit("&"), _extract_url_part(url, 3)), _TRACKING_PARAMETER_PATTERN, ""
    )
    host_and_path = F.concat(
        host, F.regexp_replace(url_path(url), _PATH_NORMALIZATION_PATTERN, "")
    )
    return F.concat(
        host_and_path,
        F.regexp_replace(F.regexp_replace(query, r"\A&\z", ""), r"\A&", "?"),
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``(url, target, kind)`` for each 'canonical' link and meta refresh 'redirect' in a page's ``html``.

    Targets are resolved to absolute URLs. Tags inside comments or scripts and targets without a host are ignored.
    """
    html_text = F.make_valid_utf8("html")
    tags = F.when(
        html_text.rlike("(?i)canonical|refresh"),
        F.regexp_extract_all(html_text, F.lit(_TAG_PATTERN), 2),
    )
    is_canonical = F.col("tag").ilike("<link%") & _extract_attribute("rel").rlike(
        r"(?i)(?<!\S)canonical(?!\S)"
    )
    is_refresh = F.col("tag").ilike("<meta%") & _extract_attribute("http-equiv").ilike(
        "refresh"
    )
    refresh_target = F.regexp_extract(
        _extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1
    )
    raw_target = F.when(is_canonical, _extract_attribute("href")).when(
        is_refresh, refresh_target
    )
    kind = F.when(is_canonical, "canonical").otherwise("redirect")
    links = pages.select("url", F.explode(tags).alias("tag")).filter(
        (raw_target != "") & (url_host(F.col("url")) != "")
    )
    target = F.explode(
        F.arrow_udf(_resolve_urls, "array<string>")(
            F.make_valid_utf8("url"), raw_target
        )
    )
    return links.select("url", target.alias("target"), kind.alias("kind")).filter(
        url_host(F.col("target")) != ""
    )


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, action)`` for each distinct ``url`` that matches a rule; ``rule`` is its host and path.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest rule wins;
    ties go to 'allow', then to the last rule in code point order. A null path matches every path, and a rule
    without a host matches nothing. An action other than 'allow' or 'block' raises an error.

    URLs are joined on their host suffixes, then on their path prefixes at the lengths used by that host's rules.
    A URL is therefore never paired with a non-matching rule, however many rules its host has.
    """
    is_valid_action = F.col("action").isin(ALLOW, BLOCK)
    action = F.when(is_valid_action, F.col("action")).otherwise(
        F.raise_error("A rule must allow or block.")
    )
    site = ascii_lower(F.col("host")).alias("site")
    path_prefix = F.coalesce("path", F.lit("")).alias("start")
    rule_table = stored(
        rules.filter(F.col("host") != "")
        .select(site, path_prefix, action.alias("action"))
        .distinct(),
        "url-rules",
    )
    max_labels = rule_table.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 1

    host_suffixes = (
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    )
    parsed_urls = urls.select(
        "url",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    sites = parsed_urls.select(
        "url",
        "path",
        F.explode(F.array_distinct(F.array(*host_suffixes))).alias("site"),
    )
    host_matches = skew_join(
        sites,
        rule_table.groupBy("site").agg(
            F.collect_set(F.length("start")).alias("lengths")
        ),
        "site",
    )
    candidates = host_matches.withColumn("length", F.explode("lengths")).filter(
        F.col("length") <= F.length("path")
    )
    matches = skew_join(
        candidates.select("url", "site", F.left("path", "length").alias("start")),
        rule_table,
        ["site", "start"],
    )

    rule = F.concat("site", "start")
    best_match = F.max(
        F.struct(F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action")
    )
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.action")
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the matching ``rule``, and the ``verdict``.

    The verdict is the matching rule's action. Without a match it is 'block' if any alias is blocked, with the
    smallest such URL in ``blocked_by``, and 'allow' otherwise. ``alias_group`` is the smallest `address` among all
    aliases. Links come from the ``html`` column, if present, and ``redirects``, a crawl log of ``url`` and ``target``.

    A URL without a host, including a null or empty one, has no rule or aliases and is allowed. Null or empty HTML
    yields no links, and HTML is never truncated. Cycles and link chains of any length are supported. Duplicate
    rows each get the same result, and empty input produces empty output.
    """
    packed_rows = pack_rows(pages.drop(*_RESULT_COLUMNS), url=_url_or_empty())
    with_verdicts = skew_join(
        packed_rows, _compute_verdicts(pages, rules, redirects), "url"
    )
    url_parts = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    return with_verdicts.withColumns(url_parts).select("row.*", *_RESULT_COLUMNS)


def drop_blocked(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``pages`` that `evaluate_urls` allows."""
    blocked_urls = (
        _compute_verdicts(pages, rules, redirects)
        .filter(F.col("verdict") == BLOCK)
        .select("url")
    )
    return skew_join(
        pack_rows(pages, url=_url_or_empty()), blocked_urls, "url", "left_anti"
    ).select("row.*")


def _compute_verdicts(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    """Return one verdict row per distinct URL that appears in ``pages`` or in a link."""
    with_html = (
        pages
        if "html" in pages.columns
        else pages.select("url", F.lit("").alias("html"))
    )
    links = extract_declared_links(with_html).select("url", "target")
    if redirects is not None:
        links = links.union(redirects.select("url", "target").dropna())
    links = stored(links.distinct(), "url-links")

    all_urls = pages.select(_url_or_empty().alias("url")).union(
        links.select(F.explode(F.array("url", "target")))
    )
    urls = stored(
        all_urls.distinct().withColumn(
            "address", F.coalesce(address(F.col("url")), F.lit(""))
        ),
        "urls",
    )
    endpoints = [address(F.col(column)) for column in links.columns]
    edges = links.filter(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    with_roots = skew_join(
        urls,
        connected_components(edges).withColumnRenamed("node", "address"),
        "address",
        "left",
    )
    alias_groups = with_roots.select(
        "url", F.coalesce("root", "address").alias("alias_group")
    )
    with_rules = stored(
        alias_groups.join(match_url_rules(urls, rules), "url", "left"), "ruled-urls"
    )

    blocked_groups = (
        with_rules.filter(F.col("action") == BLOCK)
        .groupBy("alias_group")
        .agg(F.min("url").alias("blocked_by"))
    )
    inherited_verdict = F.when(F.col("blocked_by").isNotNull(), BLOCK).otherwise(ALLOW)
    return skew_join(with_rules, blocked_groups, "alias_group", "left").select(
        "url",
        "rule",
        F.coalesce("action", inherited_verdict).alias("verdict"),
        F.nullif("alias_group", F.lit("")).alias("alias_group"),
        F.when(F.col("action").isNull(), F.col("blocked_by")).alias("blocked_by"),
    )


def _url_or_empty() -> Column:
    return F.coalesce("url", F.lit(""))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _extract_attribute(name: str) -> Column:
    """Extract a quoted or unquoted HTML attribute value from the ``tag`` column; empty if absent."""
    value = F.regexp_extract(
        "tag", rf"""(?i)\s{name}\s*+=\s*+("[^"]*+|'[^']*+|[^\s>]++)""", 1
    )
    return F.regexp_replace(value, r"""\A["']""", "")


def _resolve_urls(bases: pa.Array, references: pa.Array) -> pa.Array:
    """Resolve each reference to a one-element list holding its absolute URL, or an empty list if malformed."""

    def resolve(base: str, reference: str) -> list[str]:
        try:
            return [urljoin(base, html.unescape(reference).strip())]
        except ValueError:
            return []

    return pa.array(
        map(resolve, bases.to_pylist(), references.to_pylist()), pa.list_(pa.string())
    )
