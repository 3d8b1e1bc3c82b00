"""Column expressions for HTTP ``Link`` headers and pagination URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the page query parameter and captures its value.
PAGE_PARAMETER_PATTERN = r"(?<=[?&])page=([^&#]*)"


def link_entry_regex(rel: str) -> str:
    """Build a regex that captures the URL of an entry with exactly this ``rel``, quoted or unquoted."""
    other_parameter = r'\s*;(?:[^;,"<]++|"[^"]*+")*+'
    return rf'<([^<>]*)>(?:{other_parameter})*?\s*;\s*rel\s*=\s*(?:"{rel}"|{rel})\s*(?=[;,]|$)'


def extract_link_urls(link_header: Column | str, rel: str) -> Column:
    """Return the URLs of all entries with this ``rel``, in header order."""
    return F.regexp_extract_all(link_header, F.lit(link_entry_regex(rel)), 1)


def extract_link_url(link_header: Column | str, rel: str) -> Column:
    """Return the URL of the last entry with this ``rel``, or null if there is none."""
    return F.try_element_at(extract_link_urls(link_header, rel), F.lit(-1))


def page_number(url: Column | str) -> Column:
    """Return the URL's ``page`` parameter, or null if it is not a non-negative integer."""
    return F.regexp_extract(
        F.regexp_extract(url, PAGE_PARAMETER_PATTERN, 1), r"\A[0-9]+\z", 0
    ).try_cast("bigint")


def strip_page_parameter(url: Column | str) -> Column:
    """Remove the ``page`` parameter and query separators, leaving a key shared by all pages of a collection."""
    return F.regexp_replace(url, rf"[?&]{PAGE_PARAMETER_PATTERN}|[?&]", "")


def set_page_parameter(url: Column | str, page: Column) -> Column:
    """Set the URL's existing ``page`` parameter to ``page``."""
    return F.regexp_replace(
        url,
        F.lit(PAGE_PARAMETER_PATTERN),
        F.concat(F.lit("page="), page.cast("string")),
    )
