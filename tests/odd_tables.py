"""Generate small input tables of edge-case rows. All content, including the malformed JSON, is synthetic.

Values are sampled from short lists so that ties, duplicates and near-duplicates are common. The data is
skewed: the first value of each list appears in about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from cardlake.cards import FIELDS, JSON_KEYS, SERVING_COLUMNS

NAMES = [
    "Ash Ring",
    "ash ring",
    "ASH RING",
    "Ring",
    "Ash",
    "Æon Ring",
    "Luck 100%",
    "Luck 1000",
    "a_b",
    "axb",
    "back\\slash",
    "end\\",
    "Café",
    "Cafe\u0301",
    "Cafe",
    "Straße",
    "🜂",
    "🜂 Ring",
    "two\nlines",
    '"Quoted"',
    "(.*)",
    "[a-z]",
    " padded ",
    "𐐨ring",
    "",
    " ",
    None,
    "\\N",
    "null",
    "a" * 255,
    "é" * 254 + "🜂",
    "b" * 255 + "  ",
]
TEXTS = [
    "Draw a card.",
    "Draw a card. Draw a card.",
    "Call Ash Ring, then Ring.",
    "Ashes and Rings",
    "Ring2 Ring_",
    "(.*)",
    "𐐨Ring 🜂",
    "a🜂",
    "Luck 100%!",
    "Luck 100%x",
    'CR\r\nLF,"quoted" \\',
    "two\nlines",
    "Café Cafe\u0301",
    "",
    " ",
    None,
    "ring " * 300 + "Æon Ring",
    "\ufeffdraw 2 cards\x00",
]
ARTISTS = [
    "Annabel Lee",
    "annabel  lee ",
    "Annabel Le",
    "Anabel Le",
    "Anabel Lo",
    "Anabel L",
    "AnabelL",
    "Annabel Lée",
    "Annabel 🜂ee",
    "Annbael Lee",
    "Bo",
    "bo",
    "Bob",
    "Unbekannt",
    "",
    "  ",
    None,
]
RARITIES = [
    "Common",
    "common ",
    "Uncommon",
    "RARE",
    "Fabled",
    "Keine Angabe",
    "",
    " ",
    None,
    "r" * 50 + " ",
]
TYPES = [
    "Creature — Owl",
    " Creature  — Owl — Sage",
    "creature",
    "Relic",
    "— Owl",
    "",
    None,
]
COSTS = [
    "{2}{F}",
    "{X}",
    "{x}",
    "{007}",
    "{999999999}{999999999}{999999999}",
    "{1234567890}",
    "{٣}",
    "{}",
    "{1}\n",
    "{{1}}",
    "2F",
    "",
    None,
]
SUBTYPES = [
    ["Owl", "Sage"],
    ["Sage", "Owl"],
    ["Owl, Sage"],
    ["Owl", None, "", "Owl", "owl", "Æ"],
    ["🜂", "\uffee"],
    [None],
    [""],
    [],
    None,
]
IMAGES = [
    "img/0",
    *(f"img/{number}" for number in range(1, 25)),
    " ",
    "",
    "",
    None,
    None,
]
OVERSIZED_VALUES = [
    ("name", "w" * 256),
    ("rarity", "r" * 50 + "\t"),
    ("artist", "🜂" * 256 + " "),
    ("imageurl", "i" * 300),
]
TERMS = [
    "ring",
    "RING",
    "\u3000Ring\t\ufeff",
    "ash ring",
    "ash rng",
    "ahs ring",
    "sh rign",
    "æ",
    "100%",
    "100\\%",
    "100\\",
    "\\",
    "\\\\",
    "end\\\\",
    "\\Ring",
    "%",
    "_",
    "___",
    "%_%",
    "a_b",
    "a\\_b",
    "a%g",
    "g%a",
    "o_l",
    "_ ring",
    "caf_",
    "cafe",
    "café",
    "cafe\u0301",
    "\u0301",
    "strasse",
    "🜂",
    "_ring",
    ".*",
    "(.*)",
    "[a-z]",
    "$1",
    "' OR 1=1 --",
    "draw card",
    "Card, draw!",
    "draw 2",
    "zz",
    "a" * 254,
    "a" * 257,
    "a" * 900,
    "a%a%a%b",
    "",
    " \xa0",
    "\x1fring",
    None,
    None,
]
DEEPLY_NESTED_JSON = {"a": [{"b": [[{"c": {"d": [{"e": 1}, {"e": 1}, {"e": 2.5}]}}]]}]}
EDGE_CASE_FIELDS = [
    ("name", 12),
    ("name", True),
    ("id", 7),
    ("subtypes", "Owl"),
    ("subtypes", [1, None, "x"]),
    ("text", ["a", 1]),
    ("imageURL", "x"),
    ("power", 3),
    ("power", 2.5),
    ("size", "1"),
    ("size", 1),
    ("deep", DEEPLY_NESTED_JSON),
    ("none", None),
    ("list", []),
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"cards":[{"id":',
    '{"cards":[]} junk',
    '{"cards":[]}]',
    "1,2",
    "{'cards':[]}",
]
CARDLESS_BODIES = [
    "{}",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"cards":[{"id":"x"}]}]',
    '{"cards":null}',
    '{"cards":{"id":"x"}}',
    '{"Cards":[{}]}',
]
LINK_STYLES = [
    '<{}>; rel="{}"',
    "<{}>;rel={}",
    '<{}>; title="a, b; rel=next; c"; rel="{}"; type="x"',
    "<{}> ; rel = {} ",
]

_START = datetime(2024, 12, 22)


class _DataGenerator(random.Random):
    def pick(self, options: list):
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def time(self, days: int) -> datetime:
        quarter_hours = self.randrange(days * 96)
        return _START + timedelta(
            minutes=15 * quarter_hours, microseconds=self.choice([0, 0, 0, 1, 999_999])
        )

    def card(self, oversized_rate: float) -> dict:
        ids = ["c0", *(f"c{number}" for number in range(1, 40)), "C1", "", None]
        field_options = (
            ids,
            NAMES,
            TYPES,
            COSTS,
            SUBTYPES,
            TEXTS,
            ARTISTS,
            RARITIES,
            IMAGES,
        )
        card = {
            field: self.pick(options) for field, options in zip(FIELDS, field_options)
        }
        return card | dict(
            [self.choice(OVERSIZED_VALUES)] if self.random() < oversized_rate else []
        )

    def served(self, oversized_rate: float = 0.0) -> dict:
        card = self.card(oversized_rate)
        subtypes = card["subtypes"] and ", ".join(filter(None, card["subtypes"]))
        return {column: card[column] for column in SERVING_COLUMNS} | {
            "subtypes": subtypes or self.choice(["", None])
        }

    def raw_pages(self) -> list[dict]:
        card_pool = [self.card(0.05) for _ in range(70)]
        page_ids = self.sample(range(1, 1000), 150)
        pages = []
        for page_id in page_ids:
            feed = self.pick(["big", "b", "B", "", 'q"uo,te/=%', "gone", "new"])
            day_offsets = {"gone": [0, 1], "new": [12]}.get(
                feed, [0, 1, 2, 3, 4, 5, 6, 8, 9, 11, 12]
            )
            cards = [
                self.choice([*card_pool, None, None]) for _ in range(self.randrange(6))
            ]
            snapshot_date = _START.date() + timedelta(days=self.choice(day_offsets))
            cards = None if self.random() < 0.05 else cards
            pages.append(
                dict(
                    page_id=page_id,
                    snapshot_date=snapshot_date,
                    feed=feed,
                    landed_at=self.time(14),
                    cards=cards,
                )
            )
        return pages + [
            dict(
                page_id=1000,
                snapshot_date=date(2025, 1, 4),
                feed="b",
                landed_at=_START,
                cards=[],
            )
        ]

    def final_cards(self) -> list[dict]:
        rows = []
        for day_offset, oversized_rate in (
            (-3, 0.0),
            (-1, 0.0),
            (0, 0.1),
            (2, 0.0),
            (3, 0.1),
        ):
            cards = [self.served(oversized_rate) for _ in range(50)]
            partition = {"snapshot_date": _START.date() + timedelta(days=day_offset)}
            rows += [
                partition | {column: value or "" for column, value in row.items()}
                for row in cards + cards[:5]
            ]
        return rows

    def body(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(CARDLESS_BODIES)
        cards = []
        for _ in range(self.randrange(4)):
            card = dict(zip(JSON_KEYS, self.card(0.03).values()))
            card.pop(self.choice(JSON_KEYS))
            card.update(self.sample(EDGE_CASE_FIELDS, self.randrange(3)))
            cards.append(self.choice([card] * 8 + [None, 5, "card", [card], {}]))
        return json.dumps(
            {"cards": cards},
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, "\r"]),
        )

    def chain(
        self, run_id: int, feed: str, num_pages: int, wildness: float
    ) -> list[dict]:
        def build_page_url(page_number: int) -> str:
            return f"https://api.example/c?set={feed},x&per_page=9" + (
                f"&page={page_number}" if page_number != 1 else ""
            )

        responses = []
        for page_number in range(1, num_pages + 1):
            next_page = page_number + 1 if page_number < num_pages else None
            if self.random() < wildness:
                next_page = self.randrange(1, num_pages + 2)
            entries = [
                (
                    build_page_url(
                        self.choice([num_pages, num_pages, num_pages + 2, 0])
                    ),
                    "last",
                ),
                (build_page_url(1), "next-set"),
            ]
            entries += [(build_page_url(next_page), "next")] if next_page else []
            self.shuffle(entries)
            entries = [(build_page_url(2), "next")] * (
                next_page is not None and self.random() < 0.2
            ) + entries
            status, body = 200, self.body()
            if self.random() < wildness / 5:
                status_cases = [(None, body), (400, body), (429, "{}"), (399, body)]
                status, body = self.choice(
                    [
                        *status_cases,
                        *((200, malformed) for malformed in MALFORMED_BODIES),
                    ]
                )
            link_header = ", ".join(
                self.choice(LINK_STYLES).format(*entry) for entry in entries
            )
            responses.append(
                dict(
                    run_id=run_id,
                    url=build_page_url(page_number),
                    page=(
                        self.randrange(-1, 5)
                        if self.random() < wildness / 2
                        else page_number
                    ),
                    fetched_at=self.time(self.choice([1, 4])),
                    elapsed_ms=self.choice([None, 5, 120, 10_000]),
                    status=status,
                    link=(
                        link_header
                        if next_page or self.random() < 0.7
                        else self.choice([None, ""])
                    ),
                    body=body,
                )
            )
        return responses

    def fetches(self) -> tuple[list[dict], list[dict]]:
        runs, responses = [], []
        for run_id in range(1, 61):
            feed = self.choice(["big", "b", "B", "", 'q"uo,te/=%', "x", "y", "z"])
            num_pages = self.choice([1, 2, 3, 5, 11, 12, 15]) if run_id > 2 else 70
            chain = self.chain(
                run_id, feed, num_pages, wildness=self.choice([0, 0.1, 0.5])
            )
            run_date = date(2025, 1, self.choice([2, 3, 5]))
            time_fields = dict(
                run_date=run_date,
                started_at=_START + timedelta(hours=self.randrange(4)),
            )
            if run_id % 20:
                runs.append(
                    dict(
                        run_id=run_id,
                        feed=feed,
                        start_url=chain[0]["url"],
                        **time_fields,
                    )
                )
            if run_id % 19:
                responses += chain
        return runs, self.redelivered(responses)

    def search_requests(self) -> list[dict]:
        requests = []
        for request_id in range(600):
            timestamp = self.time(self.choice([1, 1, 6])) - timedelta(
                days=self.choice([0, 0, 0, 4])
            )
            visitor_id = self.pick([1, 2, 3, 4, None])
            term = TERMS[request_id] if request_id < len(TERMS) else self.pick(TERMS)
            requests.append(
                dict(
                    request_id=request_id,
                    visitor_id=visitor_id,
                    requested_at=timestamp,
                    logged_at=timestamp,
                    term=term,
                )
            )
        return self.redelivered(requests)

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        self.shuffle(rows)
        return rows


def build_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    runs, responses = generator.fetches()
    return {
        "fetch_runs": runs,
        "api_responses": responses,
        "raw_pages": generator.raw_pages(),
        "final_cards": generator.final_cards(),
        "served_cards": generator.redelivered([generator.served() for _ in range(400)]),
        "search_requests": generator.search_requests(),
    }
