"""Parse and serialize JSON pages, ``{"cards": [{...}, ...]}``, as variants and typed card structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.cards import JSON_KEYS, card_type

# The page schema uses the API's casing because Spark matches JSON keys case-sensitively.
PAGE_TYPE = f"struct<cards:array<{card_type(JSON_KEYS)}>>"
CARDS_TYPE = f"array<{card_type()}>"

# Bit flags for JSON value types. An integer is a long, or a decimal if it exceeds 64 bits.
JSON_TYPE_FLAGS = {
    "struct": 1,
    "array": 2,
    "string": 4,
    "boolean": 8,
    "long": 16,
    "double": 32,
    "decimal": 64,
}

# Numeric types in widening order.
NUMERIC_TYPES = ("long", "decimal", "double")

# Options that disable the limits of Spark's JSON reader. The key length limit and variant limits cannot be disabled.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches each JSON string as a short string, a long value or a long key. For a long key, only the quotes are captured.
_JSON_STRING_PATTERN = (
    r'("(?:[^"\\]|\\.){0,10000}+")|("(?:[^"\\]++|\\.)*+")(?!\s*+:)'
    r'|(")(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+(")'
)

# JSON shorter than this cannot exceed any variant limit.
_MIN_OVERSIZED_BYTES = 1000


def parse_oversized_page(json_col: str) -> Column:
    """Parse JSON in ``json_col`` that exceeds the variant depth or size limits, keeping only `PAGE_TYPE` fields.

    Return a variant, or null if the input is short or invalid. The input is a single JSON value if and only if
    it parses as both an object member and an array element.
    """
    sanitized = F.expr(_strip_long_keys_sql(json_col))
    sentinel = F.xxhash64(json_col).cast("string")
    envelope = F.format_string(
        '{"page":%1$s,"list":[%1$s],"seal":"%2$s"}', sanitized, sentinel
    )
    parsed = F.from_json(envelope, f"page {PAGE_TYPE}", UNLIMITED_JSON_OPTIONS)
    is_valid = (
        F.from_json(
            envelope, "seal string", UNLIMITED_JSON_OPTIONS | _STRICT_JSON_OPTIONS
        )["seal"]
        == sentinel
    )
    page = F.try_parse_json(F.coalesce(F.to_json(parsed["page"]), F.lit("null")))
    return F.when((F.octet_length(json_col) > _MIN_OVERSIZED_BYTES) & is_valid, page)


def members(value: Column | str) -> Column:
    """Return a variant's keys and values as a map, or null if it is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def elements(value: Column | str, path: str = "$") -> Column:
    """Return the elements of the array at ``path`` in a variant, or null if there is no array."""
    return F.try_variant_get(value, path, "array<variant>")


def scalar_json_type(value: Column | str) -> Column:
    """Return the type name of a scalar variant: a key of `JSON_TYPE_FLAGS`, or 'null'."""
    type_mapping = {
        "STRING": "string",
        "BIGINT": "long",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    # Variants also store 2.0 as a decimal, but with lower precision, so it falls through to double.
    type_mapping |= {
        f"DECIMAL({precision},0)": "decimal" for precision in range(19, 39)
    }
    type_lookup = F.expr(
        f"map({', '.join(f'{sql_type!r}, {json_type!r}' for sql_type, json_type in type_mapping.items())})"
    )
    return F.coalesce(
        F.try_element_at(type_lookup, F.schema_of_variant(value)), F.lit("double")
    )


def cards_sql(typed_cards: str, corrupt_record: str, key: str | None = None) -> str:
    """Build a SQL expression for the cards of a page that was parsed as `PAGE_TYPE`.

    Spark discards the whole array if any element is not an object. A page that does not match the schema
    is therefore reparsed card by card, and non-object elements become null cards. The page is either
    ``corrupt_record`` itself or nested in it under ``key``.
    """
    fallback_schema = "struct<cards:array<string>>"
    path = "cards"
    if key is not None:
        fallback_schema = f"struct<{key}:{fallback_schema}>"
        path = f"{key}.cards"
    fallback_sql = (
        f"transform(from_json({_strip_long_keys_sql(corrupt_record)}, '{fallback_schema}').{path}, "
        f"card -> if(startswith(card, '{{'), from_json(card, '{card_type(JSON_KEYS)}'), null))"
    )
    return f"cast(if({corrupt_record} is null, {typed_cards}, {fallback_sql}) as {CARDS_TYPE})"


def encode_page(cards: Column | str) -> Column:
    """Serialize an array of typed cards as a JSON page."""
    return F.to_json(F.struct(cards).cast(PAGE_TYPE))


def _strip_long_keys_sql(json_col: str) -> str:
    return f"regexp_replace({json_col}, r'{_JSON_STRING_PATTERN}', '$1$2$3$4')"
