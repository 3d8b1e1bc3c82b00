import random
import re
from collections import Counter

import pytest

from cardlake.llm import phrase_counts
from cardlake.llm.collocations import mine_collocations, rank_collocations
from cardlake.llm.phrase_counts import frequent_phrases
from tests.llm.support import documents, listed, make_edge_case_documents, generate_text
from tests.support import columns, rows


def reference_counts(
    docs: list[tuple], min_count: int, max_words: int
) -> dict[tuple, int]:
    counts = Counter()
    for _, text, lang, *_ in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = [
                (start, start + n)
                for start in range(len(words))
                for n in range(max_words + 1)
            ]
            counts.update(
                ("und" if lang is None else lang, " ".join(words[a:b]))
                for a, b in spans
                if b <= len(words)
            )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(
    docs: list[tuple], min_count: int, max_words: int, top: int | None = None
) -> Counter:
    counts = reference_counts(docs, min_count, max_words)
    scored = []
    for (lang, phrase), count in counts.items():
        words = phrase.split(" ")
        superphrase_counts = (
            n
            for (other_lang, other), n in counts.items()
            if other_lang == lang and other != phrase and f" {phrase} " in f" {other} "
        )
        if len(words) > 1 and all(100 * n < 50 * count for n in superphrase_counts):
            splits = [
                (
                    k,
                    counts[lang, " ".join(words[:k])],
                    counts[lang, " ".join(words[k:])],
                )
                for k in range(1, len(words))
            ]
            score, *split = min(
                (10**6 * count**2 // (n_prefix * n_suffix), k, n_prefix, n_suffix)
                for k, n_prefix, n_suffix in splits
            )
            scored.append((lang, -score, -count, phrase, split))
    ranks, ranked = Counter(), Counter()
    for lang, score, count, phrase, split in sorted(scored):
        ranks[lang] += 1
        if top is None or ranks[lang] <= top:
            ranked[
                lang, ranks[lang], phrase, -count, *split, counts[lang, ""], -score
            ] = 1
    return ranked


def make_random_documents(count: int) -> list[tuple]:
    rng = random.Random(1)
    parts = [
        "a ",
        "A ",
        "b ",
        "c\t",
        "d  ",
        "é ",
        "É ",
        "😀 ",
        "x\xa0y ",
        "new york city ",
        "e",
        ". ",
        ",",
        "\r",
        "\x0b",
    ]
    return [
        (n, "".join(rng.choices(parts, k=n % 90)), ["en", "en", "und", None, ""][n % 5])
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "longest, counting",
    [(3, {"shards": 1}), (4, {"shards": 4}), (3, {"filter_bytes": 8})],
)
def test_counts_are_exact_across_shard_counts_and_with_saturated_filters(
    spark, longest, counting
):
    docs = make_random_documents(200)
    result = frequent_phrases(documents(spark, docs), 4, longest, **counting)
    assert rows(result, "lang", "phrase", "count") == {
        (*key, n): 1 for key, n in reference_counts(docs, 4, longest).items()
    }


def test_interleaves_phrase_lengths_and_counts_each_phrase_for_one_cycle(
    spark, monkeypatch
):
    phrases_by_step = []
    original_advance = phrase_counts._advance

    def advance_spy(counters, step_counts, *args):
        phrases_by_step.append(
            {row["key"].decode().partition("\n")[0] for row in listed(step_counts)}
        )
        return original_advance(counters, step_counts, *args)

    monkeypatch.setattr(phrase_counts, "_advance", advance_spy)
    docs = documents(
        spark, [(n, f"a b c. a b c. slow pair. a rare{n}") for n in range(4)]
    ).coalesce(1)
    threshold_step = dict(
        rows(
            frequent_phrases(docs, min_count=2, shards=4), "phrase", "reached"
        ).elements()
    )

    def get_steps(phrase):
        return [
            step for step, phrases in enumerate(phrases_by_step) if phrase in phrases
        ]

    assert [get_steps("a"), get_steps("a b"), get_steps("a b c")] == [
        [0, 1, 2, 3],
        [1, 2, 3, 4],
        [2, 3, 4, 5],
    ]
    assert (
        threshold_step["slow"],
        get_steps("slow pair"),
        threshold_step["slow pair"],
    ) == (1, [2, 3, 4, 5], 3)
    assert not any(get_steps(f"a rare{n}") for n in range(4))


def test_collocations_match_brute_force_without_broadcast_joins(spark, as_if_large):
    docs = make_random_documents(300)
    expected = reference_collocations(docs, 5, 4)
    assert {"new york city"} == {row[2] for row in expected} & {
        "new york city",
        "new york",
        "york city",
    }
    assert (
        rows(
            mine_collocations(documents(spark, docs), min_count=5, longest=4, shards=2)
        )
        == expected
    )


def test_handles_edge_cases_and_text_longer_than_one_slice(spark):
    docs = make_edge_case_documents() + [
        (10, "la " * 13, None),
        (11, f"{generate_text(1, 50)} {'y' * 200_000} " * 25, "long"),
    ]
    expected = reference_collocations(docs, 10, 3, top=20)
    assert ("und", 1, "la la la", 11, 1, 13, 12, 13, 775641) in expected
    assert (
        rows(mine_collocations(documents(spark, docs, clashing=True), top=20))
        == expected
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15
    counts = {
        "": 9 * count,
        "a": count,
        "b": count + 1,
        "c": 3 * count,
        "a b": count,
        "a c": count,
    }
    lengths = [len(phrase.split()) for phrase in counts]
    phrases = columns(
        spark,
        lang=["en"] * 6,
        phrase=list(counts),
        n_words=lengths,
        count=list(counts.values()),
    )
    assert rows(rank_collocations(phrases), "phrase", "score") == {
        ("a b", 999_999): 1,
        ("a c", 333_333): 1,
    }
