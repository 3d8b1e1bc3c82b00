"""Column expressions for trimming, hashing, tokenizing and normalizing text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that a browser trims from search input: tab through carriage return, Unicode separators and the BOM.
WHITE_SPACE = r"[\t-\r\p{Z}\x{FEFF}]"

# Regex character class contents (without brackets) that define word characters.
LETTERS = r"\p{L}"
LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"


def trim_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def is_non_empty(text: Column | str) -> Column:
    """Return true if ``text`` is neither null nor empty. Whitespace counts as content."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return F.coalesce(null_if_empty(text), F.lit(default))


def digest(*columns: Column | str) -> Column:
    """Return a SHA-256 digest to shuffle and compare instead of the full values. Null and '' hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def words(text: Column | str, alphabet: str = LETTERS) -> Column:
    """Tokenize ``text`` into lowercase words of ``alphabet`` characters, preserving order and duplicates."""
    normalized = F.lower(F.regexp_replace(text, f"[^{alphabet}]+", " "))
    return F.array_remove(F.split(normalized, " "), "")


def fold_accents(text: Column | str) -> Column:
    """Lowercase ``text``, apply NFD normalization and remove nonspacing marks."""
    # Spark has no Unicode normalization function, so that step uses an Arrow UDF.
    normalize_nfd = F.arrow_udf(
        lambda values: pc.utf8_normalize(values, "NFD").cast(pa.string()), "string"
    )
    return F.regexp_replace(normalize_nfd(F.lower(text)), r"\p{Mn}+", "")
