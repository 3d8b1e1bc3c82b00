"""Tests for column expressions, checked against plain Python reference implementations."""

import unicodedata
from itertools import product

import pytest
from pyspark.sql import functions as F

from cardlake.functions import dates, links, patterns, text
from cardlake.operators.responses import annotate_responses
from tests import brute_force
from tests.support import columns, day, make_df, make_response


def evaluate(spark, expression, inputs):
    """Evaluate ``expression`` with ``inputs`` as column ``x`` and return the results in input order."""
    result = columns(spark, at=list(range(len(inputs))), x=inputs).select(
        "at", expression.alias("y")
    )
    return [row.y for row in sorted(result.collect())]


def test_trim_matches_browser_whitespace_rules(spark):
    characters = [chr(code_point) for code_point in [*range(0x3100), 0xFEFF, 0x1F702]]
    inputs = [
        f"{character}a{character}b{character}{character}" for character in characters
    ]
    assert evaluate(spark, text.trim_white_space("x"), inputs) == [
        brute_force.trim(value) for value in inputs
    ]


def test_words_tokenizes_by_character_class(spark):
    inputs = ["Draw 2 cards, DRAW_again", "Æon’s 𐐀b", "", "--", None]
    expected = [["draw", "cards", "draw", "again"], ["æon", "s", "𐐨b"], [], [], None]
    assert evaluate(spark, text.words("x"), inputs) == expected
    assert evaluate(spark, text.words("x", text.LETTERS_AND_DIGITS), ["a1 ½ ٣"]) == [
        ["a1", "٣"]
    ]


def test_fold_accents_strips_diacritics_and_preserves_other_letters(spark):
    inputs = ["Café", unicodedata.normalize("NFD", "Café"), "ÆØß", "İ", "한", ""]
    assert evaluate(spark, text.fold_accents("x"), [*inputs, None]) == [
        *map(brute_force.fold, inputs),
        None,
    ]


def test_digest_distinguishes_null_from_empty(spark):
    digests = evaluate(
        spark,
        text.digest("x"),
        [None, [], [None], [""], ["", ""], ["a", "b"], ["a,b"], ["a", "b"]],
    )
    assert len(set(map(bytes, digests))) == 7


def test_like_matching_agrees_with_reference_for_all_short_terms(spark):
    terms = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product("a%_\\.", repeat=size)
    ]
    names = [
        "".join(chars) for size in range(4) for chars in product("a%_\\.", repeat=size)
    ] + ["🜂", "\n", "a\n"]
    pattern = patterns.term_pattern("x")
    matcher_columns = {
        "plain": patterns.extract_contains_literal(pattern),
        "regex": patterns.like_to_regex(pattern),
    }
    matchers = columns(spark, x=terms).withColumns(matcher_columns)
    matching_names = F.filter(
        F.lit(names), lambda name: patterns.fits(name, F.col("plain"), F.col("regex"))
    )
    actual = dict(matchers.select("x", matching_names).collect())
    assert actual == {
        term: [name for name in names if brute_force.matches_like(name, term)]
        for term in terms
    }


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    regex = patterns.like_to_regex(patterns.term_pattern(F.lit("a%" * 40 + "b")))
    assert evaluate(spark, F.rlike("x", regex), ["a" * 255, "a" * 254 + "b"]) == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("link", "expected"),
    [
        ('<a>; rel="next", <b>; rel="last"', "a"),
        ("<b>; rel=last, <a,1>;rel=next", "a,1"),
        ('<a>; rel="next", <b>; rel=next', "b"),
        ('<a>; title="x, y"; rel="next"; type="t"', "a"),
        ('<a>; title="; rel=next;"; rel="prev"', None),
        ('<a>; rel="next-set", <b>; rel=nextpage, <c>; norel=next', None),
        ("<a?x=; rel=next;>; rel=prev", None),
        ("", None),
        (None, None),
    ],
)
def test_extracts_next_url_from_link_header(spark, link, expected):
    assert (
        evaluate(spark, links.extract_link_url("x", "next"), [link, ""])[0] == expected
    )


def test_parses_and_sets_page_parameter(spark):
    urls = [
        "u?page=7",
        "u?per_page=9&page=08#x",
        "u?per_page=9",
        "u?page=",
        "u?page=2x",
        "u?page=-1",
        "u?page=" + "9" * 30,
    ]
    assert evaluate(spark, links.page_number("x"), urls) == [
        7,
        8,
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, links.set_page_parameter("x", F.lit(3)), urls[:2]) == [
        "u?page=3",
        "u?per_page=9&page=3#x",
    ]


def test_response_validation_requires_one_complete_json_value(spark):
    # Synthetic response bodies, deliberately malformed.
    invalid = [
        None,
        "",
        " ",
        "{} junk",
        "{}]",
        "1,2",
        "{}{}",
        "NaN",
        "[1,]",
        "{'a':1}",
        '"a\tb"',
        "01",
        '{"a":1',
        "\ufeff{}",
    ]
    valid = [
        "{}",
        " {}\r\n",
        "null",
        "0",
        '"x"',
        "[]",
        '{"a":1,"a":2}',
        '{"cards":[1],"cards":[1,null]}',
    ]
    responses = [
        make_response(1, page_no, body=body)
        for page_no, body in enumerate(invalid + valid)
    ]
    actual = (
        annotate_responses(make_df(spark, "api_responses", responses))
        .select("page", "problem", "card_count")
        .collect()
    )
    expected = (
        [("not_json", None)] * len(invalid)
        + [(None, 0)] * (len(valid) - 1)
        + [(None, 2)]
    )
    assert [row[1:] for row in sorted(actual)] == expected


def test_as_of_and_next_date_lookups(spark):
    days = [day(2), day(4)]
    lookup_dates = [day(1), day(2), day(3), day(9)]
    assert evaluate(
        spark, dates.latest_date_on_or_before(days, F.col("x")), lookup_dates
    ) == [None, day(2), day(2), day(4)]
    assert evaluate(spark, dates.next_date(days, F.col("x")), days) == [day(4), None]
