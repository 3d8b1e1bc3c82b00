"""Brute-force reference implementations used to verify several jobs."""

import unicodedata
from collections import Counter
from functools import cache

import regex


def trim(term: str) -> str:
    whitespace = {
        c
        for c in term
        if "\t" <= c <= "\r" or c == "\ufeff" or unicodedata.category(c).startswith("Z")
    }
    return term.strip("".join(whitespace)) if whitespace else term


def fold(text: str) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFD", text.lower())
        if unicodedata.category(c) != "Mn"
    )


def words(text: str) -> frozenset[str]:
    return frozenset(word.lower() for word in regex.findall(r"\p{L}+", text))


def matches_like(name: str, term: str) -> bool:
    name, pattern = name.lower(), f"%{term.lower()}%"

    @cache
    def matches_from(name_pos: int, pattern_pos: int) -> bool:
        if pattern_pos == len(pattern):
            return name_pos == len(name)
        symbol = pattern[pattern_pos]
        has_more = name_pos < len(name)
        if symbol == "%":
            return matches_from(name_pos, pattern_pos + 1) or (
                has_more and matches_from(name_pos + 1, pattern_pos)
            )
        if symbol == "\\":
            return (
                has_more
                and name[name_pos] == pattern[pattern_pos + 1]
                and matches_from(name_pos + 1, pattern_pos + 2)
            )
        return (
            has_more
            and symbol in ("_", name[name_pos])
            and matches_from(name_pos + 1, pattern_pos + 1)
        )

    return matches_from(0, 0)


def edit_distance(source: str, target: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_distance``."""
    if abs(len(source) - len(target)) > max_distance:
        return None
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        if min(row) > max_distance:
            return None
    return row[-1] if row[-1] <= max_distance else None


def groups(nodes, is_linked) -> list[set]:
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(is_linked(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components


def count_terms(requests: list[dict]) -> Counter:
    term_by_request = {
        request["request_id"]: request["term"] or "" for request in requests
    }
    return Counter(
        term
        for term in (trim(value).lower() for value in term_by_request.values())
        if term
    )


def count_names(cards: list[dict]) -> Counter:
    return Counter(card["name"] for card in cards if card["name"] is not None)


def raw_cards(pages: list[dict]) -> list[dict]:
    return [
        card | {"day": page["snapshot_date"]}
        for page in pages
        for card in page["cards"] or []
        if card is not None
    ]
