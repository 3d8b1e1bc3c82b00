import random
import re
from collections import Counter, defaultdict

import pytest

from cardlake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.support import collect_by_id, documents, make_edge_case_documents
from tests.support import get_physical_plan, rows


def brute_force(
    docs: list[tuple], min_documents: int, min_length: int, keep_first: bool
) -> Counter:
    def normalize_lines(text):
        return [
            line.encode().strip().lower().decode() for line in (text or "").split("\n")
        ]

    occurrences = defaultdict(list)
    for doc_id, text, *_ in set(docs):
        for position, key in enumerate(normalize_lines(text)):
            occurrences[key].append((-1 if doc_id is None else doc_id, text, position))
    duplicate_keys = {
        key
        for key, entries in occurrences.items()
        if len({entry[:2] for entry in entries}) >= min_documents
    }
    expected = Counter()
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            lines[position]
            for position, key in enumerate(normalize_lines(text))
            if key not in duplicate_keys
            or len(key) < min_length
            or keep_first
            and min(occurrences[key])[::2] == (doc_id, position)
        ]
        expected[
            doc_id,
            text if retained_lines == lines else "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


@pytest.mark.parametrize("settings", [(10, 1, False), (3, 4, True), (1, 1, True)])
def test_matches_brute_force(spark, as_if_large, settings):
    rng = random.Random(1)
    common_lines = ["Menu", " menu\r", "MENU\t", "Été", "été", "a", "", "  ", "b ", "b"]
    line_pool = common_lines * 6 + [f"line {n}" for n in range(60)]
    docs = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9)))) for n in range(80)
    ]
    docs_df = documents(spark, docs)
    deduped_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, *settings))
    assert rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == brute_force(
        docs, *settings
    )


def test_bitmaps_are_run_length_encoded_and_lines_count_once_per_document(spark):
    docs = documents(spark, [(1, "a\nb\nad\nad\nc\nown\nown\nown"), (2, "ad")])
    bitmaps = build_keep_bitmaps(docs, min_documents=2)
    result = collect_by_id(bitmaps.select("document.doc_id", "keep"))
    assert (
        result[1]["keep"] == [{"start": 0, "length": 2}, {"start": 4, "length": 4}]
        and result[2]["keep"] == []
    )
    assert not re.search(
        "Python|Arrow", get_physical_plan(apply_bitmaps(docs, bitmaps))
    )


def test_handles_edge_cases(spark):
    docs = [*make_edge_case_documents(), (10, "ad\nown\n" * 20_000), (11, "ad")]
    docs_df = documents(spark, docs, clashing=True)
    deduped_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, min_documents=2))
    assert rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == brute_force(
        docs, 2, 1, False
    )
    assert set(rows(deduped_df, "document", "row")) == {("extra", "extra")}
