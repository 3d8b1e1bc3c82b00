"""Convert search terms to patterns that match lowercase names.

A term is interpreted as the LIKE pattern ``%term%``: ``%`` matches any sequence of characters, ``_`` matches
one code point, and a backslash escapes the next character, even the trailing ``%``. In this module, a *pattern*
is the normalized form of that LIKE pattern: lowercase, with backslashes only before ``%``, ``_`` or a backslash.
Consecutive wildcards are normalized to their underscores followed by at most one ``%``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LITERAL_SEGMENT_PATTERN = r"(?:[^%_\\]++|\\.)++"


def term_pattern(term: Column | str) -> Column:
    """Build the normalized pattern for a term, preserving its wildcards."""
    wrapped = F.concat(F.lit("%"), F.lower(term), F.lit("%"))
    escaped = F.regexp_replace(wrapped, r"(?s)(\\[%_\\])|\\(.)", "$1$2")
    collapsed = F.regexp_replace(escaped, r"(\\.)|%(?=_*+%)", "$1")
    return F.regexp_replace(collapsed, r"(\\.)|(%)(_++)", "$1$3$2")


def literal_pattern(term: Column | str) -> Column:
    """Build the pattern for a term, treating wildcards and backslashes as literal characters."""
    return F.concat(
        F.lit("%"), F.regexp_replace(F.lower(term), r"[%_\\]", r"\\$0"), F.lit("%")
    )


def extract_literal_segments(pattern: Column | str) -> Column:
    """Return the literal segments between wildcards. A matching name contains all of them."""
    return F.transform(
        F.regexp_extract_all(pattern, F.lit(_LITERAL_SEGMENT_PATTERN), 0), _unescape
    )


def extract_contains_literal(pattern: Column | str) -> Column:
    """Return the substring to search for if the pattern has the form ``%literal%``, otherwise null."""
    matches = F.regexp_extract_all(
        pattern, F.lit(rf"\A%({_LITERAL_SEGMENT_PATTERN})%\z"), 1
    )
    return _unescape(F.get(matches, 0))


def like_to_regex(pattern: Column | str) -> Column:
    """Convert a pattern to an equivalent regular expression.

    Each segment between two ``%`` becomes an atomic group that matches its first occurrence. Spark's
    built-in LIKE backtracks, so a single term such as ``a%a%a%a%a%a%b`` could stall an entire job.
    """
    regex = pattern
    for like_escape, hex_escape in (
        (r"\\", r"\x5c"),
        (r"\%", r"\x25"),
        (r"\_", r"\x5f"),
    ):
        regex = F.replace(regex, F.lit(like_escape), F.lit(hex_escape))
    regex = F.regexp_replace(regex, r"[\p{Punct}&&[^\\%_]]", r"\\$0")
    regex = F.regexp_replace(F.translate(regex, "_", "."), "%+", ")(?>.*?")
    return F.concat(F.lit(r"(?s)\A(?>"), regex, F.lit(r"\z)"))


def fits(name: Column, literal: Column, regex: Column) -> Column:
    """Check whether a lowercase name matches a pattern, given its `extract_contains_literal` and `like_to_regex`."""
    return F.when(literal.isNotNull(), name.contains(literal)).otherwise(
        F.rlike(name, regex)
    )


def _unescape(run: Column) -> Column:
    return F.regexp_replace(run, r"\\(.)", "$1")
