"""Card schema and constants shared by the feed, the serving table and the card browser."""

# Card keys as returned by the API. Column names are their lowercase equivalents.
JSON_KEYS = (
    "id",
    "name",
    "type",
    "manaCost",
    "subtypes",
    "text",
    "artist",
    "rarity",
    "imageUrl",
)
FIELDS = tuple(key.lower() for key in JSON_KEYS)

# All fields except the id, which identifies the printing.
CONTENT_FIELDS = FIELDS[1:]

# Serving table columns in order, and their maximum lengths in code points. The text column is unbounded.
SERVING_COLUMNS = ("name", "subtypes", "text", "artist", "rarity", "imageurl")
WIDTHS = {"name": 255, "subtypes": 255, "artist": 255, "rarity": 50, "imageurl": 255}
SERVING_SCHEMA = ", ".join(f"{column} string" for column in SERVING_COLUMNS)

# Key columns of a snapshot, which is the data stored for one feed on one date.
SNAPSHOT_KEY = ["feed", "snapshot_date"]

# Delimiter used to join a card's subtypes into one string.
SUBTYPE_SEPARATOR = ", "

# Default labels that the browser displays for missing values.
DISPLAY_DEFAULTS = {
    "artist": "Unbekannt",
    "rarity": "Keine Angabe",
    "subtypes": "Keine Angabe",
    "text": "Keine Beschreibung",
}

# Maximum cards per search, maximum pages in a capped extract, and the API timeout in seconds.
MAX_SEARCH_RESULTS = 102
MAX_PAGES = 11
HTTP_TIMEOUT = 10

# A response with this HTTP status or higher fails its fetch run.
MIN_HTTP_ERROR_STATUS = 400


def card_type(fields: tuple[str, ...] = FIELDS) -> str:
    """Return the DDL struct type of a card with the given fields."""
    field_ddls = (
        f"{name}:{'array<string>' if name == 'subtypes' else 'string'}"
        for name in fields
    )
    return f"struct<{','.join(field_ddls)}>"
