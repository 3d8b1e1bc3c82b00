import random
import re
from collections import Counter

import pytest

from cardlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    benchmark,
    collect_by_id,
    documents,
    listed,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, values


def brute_force(docs: list[tuple], items: list[tuple], window: int) -> Counter:
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    expected = Counter()
    for doc_id, text, *_ in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(matched_positions)),
            tuple(sorted(matched_ids - {None})),
        ] += 1
    return expected


def summary(result) -> Counter:
    def expand_spans(spans):
        return tuple(span["start"] + n for span in spans for n in range(span["length"]))

    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            expand_spans(row["spans"]),
            tuple(row["item_ids"]),
        )
        for row in listed(result)
    )


@pytest.mark.parametrize(
    "window, alphabet, shortest", [(10, "ab", 10), (10, "abcdefg", 1), (4, "abcd", 3)]
)
def test_matches_brute_force_with_many_duplicate_hashes(
    spark, as_if_large, window, alphabet, shortest
):
    rng = random.Random(window)

    def make_text(length):
        return " ".join(rng.choices(alphabet, k=length))

    items = [(n, make_text(shortest + n % 14)) for n in range(20)] + [(20, "a " * 12)]
    docs = [(n, make_text(rng.randint(0, 60))) for n in range(120)] + [(200, "a " * 40)]
    docs += [
        (300 + n, f"{make_text(n % 3)} {item} {make_text(n % 2)}") for n, item in items
    ]
    result = find_contamination(documents(spark, docs), benchmark(spark, items), window)
    assert summary(result) == brute_force(docs, items, window)


def test_detects_all_ten_word_overlaps_and_ignores_nine_word_overlaps(spark):
    item_words = [f"w{n}" for n in range(40)]
    spans = [(start, length) for length in (9, 10) for start in range(41 - length)]
    docs = [
        (
            100 * n + start,
            f"{generate_text(start, start)} {', '.join(item_words[start : start + n]).upper()}! end",
        )
        for start, n in spans
    ]
    result = find_contamination(
        documents(spark, docs), benchmark(spark, [(1, " ".join(item_words))])
    )
    assert {doc_id: row["n_hit"] for doc_id, row in collect_by_id(result).items()} == {
        100 * n + start: n % 9 * 10 for start, n in spans
    }
    assert not re.search("Python|Arrow", get_physical_plan(result))


def test_handles_instruction_shared_by_all_benchmark_items(spark, as_if_large):
    instruction = " ".join(f"w{n}" for n in range(11))
    items = [(n, f"{instruction} q{n}") for n in range(2000)]
    docs = [
        (1, f"{instruction} " * 500),
        (2, f"{instruction[6:]} q7"),
        (3, instruction[6:]),
    ]
    docs += [(n, f"d{n} {instruction}") for n in range(10, 30)]
    result = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert summary(result) == brute_force(docs, items, 10)


def test_handles_edge_cases(spark):
    items = [
        (1, generate_text(6, 30)),
        (1, generate_text(6, 30)),
        (None, generate_text(8, 12)),
        (2, None),
        (3, "?"),
        (4, generate_text(119, 1000)),
    ]
    items += [(5, "École i̇stanbul"), (6, "École İSTANBUL")]
    docs_df = documents(spark, make_edge_case_documents(), clashing=True)
    benchmark_df = benchmark(spark, items)
    assert summary(find_contamination(docs_df, benchmark_df)) == brute_force(
        make_edge_case_documents(), items, 10
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        1,
        2,
        3,
        4,
        7,
        9,
        None,
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert values(
        find_contamination(
            documents(spark, [(1, "a b"), (2, None)]), benchmark(spark, [])
        ),
        "n_hit",
    ) == [0, 0]
