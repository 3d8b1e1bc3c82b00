"""Tests for DataFrame operators, checked against plain Python reference implementations."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from cardlake.functions.patterns import term_pattern
from cardlake.operators import chains, joins, neighbours, ranking, records
from cardlake.operators.components import connected_components
from cardlake.operators.edits import join_within_two_edits
from cardlake.operators.matching import match_patterns, with_rarest_key
from cardlake.operators.neighbours import find_most_similar
from cardlake.session import get_broadcast_threshold
from tests import brute_force
from tests.support import (
    card,
    columns,
    make_df,
    page,
    get_physical_plan,
    make_response,
    rows,
    run,
    setting,
    url,
    values,
)


def test_clean_normalizes_fields_and_drops_cards_without_images(spark):
    scout = card(
        "Scout",
        subtypes=["Elf", "Scout"],
        text="one\ntwo",
        artist=" A. Vale ",
        rarity="Common",
    )
    aura = card("Aura", subtypes=["a", None, "", "b"])
    pages = [
        page(1, 1, scout, scout),
        page(2, 1, card("Null", imageurl=None), card("Empty", imageurl=""), None),
        page(3, 1, card("Blank", subtypes=[], imageurl=" "), {"imageurl": "u"}, aura),
        page(4, 1),
        page(5, 1) | {"cards": None},
    ]
    assert rows(records.clean(make_df(spark, "raw_pages", pages), "position")) == {
        (1, "Scout", "Elf, Scout", "one\ntwo", " A. Vale ", "Common", "img/Scout"): 1,
        (2, "Scout", "Elf, Scout", "one\ntwo", " A. Vale ", "Common", "img/Scout"): 1,
        (1, "Blank", "", "", "", "", " "): 1,
        (2, "", "", "", "", "", "u"): 1,
        (3, "Aura", "a, , b", "", "", "", "img/Aura"): 1,
    }


def test_malformed_element_does_not_drop_other_cards_on_page(spark):
    body = '{"cards": [5, {"name": 12, "subtypes": "Owl", "imageUrl": "u"}, [], {"name": "x", "imageURL": "v"}]}'
    cleaned = records.clean(
        records.parse_pages(columns(spark, page=[body])), "position"
    )
    assert rows(cleaned, "position", "name", "subtypes") == {(2, "12", ""): 1}


def test_lowercase_column_names_raises_on_collision(spark):
    assert records.lowercase_column_names(columns(spark, imageUrl=["u"])).columns == [
        "imageurl"
    ]
    with pytest.raises(ValueError, match="imageurl"):
        records.lowercase_column_names(
            spark.range(1).select(
                F.lit(1).alias("imageUrl"), F.lit(2).alias("imageURL")
            )
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    keys = [1] * 100 + [2] * 20 + [3, 4] + [None] * 30
    skewed_df = columns(spark, key=keys, row=[i % 50 for i in range(len(keys))])
    skewed_df = skewed_df.withColumn("key", F.col("key").cast("int"))
    lookup_df = columns(spark, key=[1, 1, 3, 5, None], fact=list("abcde"))
    joined = joins.skew_join(skewed_df, lookup_df, "key", how)
    assert "Broadcast" not in get_physical_plan(joined)
    assert rows(joined) == rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "keys", [[1] * 100 + [2] * 20 + [3, 3, 4] + [None] * 30, [1, 2, None]]
)
def test_grouped_skew_join_matches_regular_join(spark, as_if_large, keys, how):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("total"))

    skewed_df = columns(spark, key=keys)
    details_df = columns(spark, key=[1, 1, 3, 5, None], amount=[1, 1, 2, 4, 8])
    joined = joins.skew_join_grouped(skewed_df, details_df, "key", sum_by_key, how)
    assert "Broadcast" not in get_physical_plan(joined)
    assert rows(joined) == rows(skewed_df.join(sum_by_key(details_df), "key", how))


def test_skew_join_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined = joins.skew_join(skewed_df, skewed_df.select("key").distinct(), "key")
        rows_per_partition = Counter(
            values(joined.select(F.spark_partition_id().alias("task")), "task")
        )
    assert max(rows_per_partition.values()) < 9000 / 4


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 100))
    for threshold, is_broadcast in (("20k", True), ("10k", False)):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            assert (
                "BroadcastHashJoin"
                in get_physical_plan(joins.skew_join(spark.range(5), lookup_df, "id"))
            ) == is_broadcast


@pytest.mark.parametrize(
    ("text", "limit"),
    [("-1", -1), ("10485760b", 10 << 20), ("10MB", 10 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_parses_size_units(spark, text, limit):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", text):
        assert get_broadcast_threshold(spark) == limit


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    numbered = ranking.add_global_row_number(spark.range(5000), [F.desc("id")], "place")
    assert numbered.rdd.getNumPartitions() > 1
    assert rows(numbered) == {
        (4999 - row_number, row_number): 1 for row_number in range(5000)
    }


def test_explode_range_crosses_block_boundaries(spark):
    exploded = ranking.explode_range(
        columns(spark, last=[0, 1, 4096, 9000, None]), "last", "n"
    )
    assert rows(exploded) == {
        (last, n): 1 for last in (1, 4096, 9000) for n in range(1, last + 1)
    }


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(600), 600)
    components = [nodes[:400], nodes[400:402], nodes[402:]]
    edges = [
        *zip(components[0], components[0][1:]),
        tuple(components[1]),
        *((components[2][0], node) for node in components[2][1:]),
    ]
    edges_df = columns(
        spark, high=[max(edge) for edge in edges], low=[min(edge) for edge in edges]
    )
    assert rows(connected_components(edges_df)) == {
        (node, min(component)): 1
        for component in components
        for node in sorted(component)[1:]
    }


def run_pagination(spark, responses, run_ids):
    visits = chains.follow_pagination(
        make_df(spark, "fetch_runs", list(map(run, run_ids))),
        make_df(spark, "api_responses", responses),
    )
    visits_by_run = {run_id: [] for run_id in run_ids}
    for row in sorted(
        chains.with_final_stop_reason(visits).collect(), key=lambda row: row.hop
    ):
        visits_by_run[row.run_id].append((row.hop, row.url, row.ending))
    return visits_by_run


def test_pagination_handles_all_four_page_link_graphs(spark):
    link_graphs = dict(enumerate(product([None, 1, 2, 3, 4, 5], repeat=4)))
    responses = [
        make_response(run_id, page_no, to=next_page)
        for run_id, next_pages in link_graphs.items()
        for page_no, next_page in enumerate(next_pages, 1)
    ]
    expected = {}
    for run_id, next_pages in link_graphs.items():
        path = [1]
        while path[-1] < 5 and next_pages[path[-1] - 1] not in (None, *path):
            path.append(next_pages[path[-1] - 1])
        stop_reason = (
            "missing"
            if path[-1] == 5
            else "complete" if next_pages[path[-1] - 1] is None else "loop"
        )
        expected[run_id] = [
            (hop, url(page_no), stop_reason if hop == len(path) else None)
            for hop, page_no in enumerate(path, 1)
        ]
    assert run_pagination(spark, responses, list(link_graphs)) == expected


def test_pagination_follows_long_chain_with_shuffled_page_numbers(spark):
    path = [1, *random.Random(0).sample(range(2, 300), 298)]
    responses = [
        make_response(1, page_no, to=next_page)
        for page_no, next_page in zip(path, [*path[1:], path[100]])
    ]
    expected = [
        (hop, url(page_no), "loop" if hop == 299 else None)
        for hop, page_no in enumerate(path, 1)
    ]
    assert run_pagination(spark, responses, [1]) == {1: expected}


def test_pagination_respects_page_cap(spark):
    def make_chain(run_id, length):
        return [
            make_response(run_id, page_no, to=page_no + 1 if page_no < length else None)
            for page_no in range(1, length + 1)
        ]

    looping = [*make_chain(4, 4)[:3], make_response(4, 4, to=3)]
    responses = [
        *make_chain(1, 1),
        *make_chain(2, 11),
        *make_chain(3, 15)[:12],
        *looping,
        *make_chain(5, 15)[:10],
    ]
    runs = make_df(spark, "fetch_runs", [run(run_id) for run_id in range(1, 6)])
    fetched = chains.fetches(
        runs, make_df(spark, "api_responses", responses), page_cap=11
    )
    paths = {
        1: [1],
        2: range(1, 12),
        3: range(1, 12),
        4: [1, 2, 3, 4, 3, 4, 3, 4, 3, 4, 3],
        5: range(1, 12),
    }
    expected = {
        (run_id, fetch_no, url(page_no)): 1
        for run_id, path in paths.items()
        for fetch_no, page_no in enumerate(path, 1)
    }
    assert rows(fetched, "run_id", "fetch_no", "url") == expected
    assert rows(fetched.filter("is_failure"), "run_id", "fetch_no") == {(5, 11): 1}


def test_match_patterns_returns_each_matching_pair_once(spark):
    rng = random.Random(0)
    names = sorted(
        {"".join(rng.choices("aaaAbbbb🜂%", k=rng.randrange(16))) for _ in range(200)}
    )
    terms = sorted(
        {
            "".join(rng.choices("ab" * 8 + "🜂%_\\", k=rng.randrange(1, 13)))
            for _ in range(300)
        }
    )
    patterns = columns(spark, term=terms).withColumn("pattern", term_pattern("term"))
    expected = {
        (term, name): 1
        for term in terms
        for name in names
        if brute_force.matches_like(name, term)
    }
    assert (
        rows(
            match_patterns(patterns, columns(spark, name=[*names, None])),
            "term",
            "name",
        )
        == expected
    )


def test_rarest_token_is_chosen_as_join_key(spark):
    tokens = [f"{i:03d}x" for i in range(200)]
    search_terms = columns(
        spark, needle=tokens, keys=[["common", token] for token in tokens]
    )
    assert rows(with_rarest_key(search_terms)) == {
        (token, token): 1 for token in tokens
    }


@pytest.mark.parametrize("segments", [4, 9])
def test_fuzzy_join_finds_all_pairs_within_edit_distance_two(spark, segments):
    rng = random.Random(0)

    def apply_random_edit(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index] + rng.choice(["", "a", "🜂"]) + text[index + rng.randrange(2) :]
        )

    targets = sorted(
        {
            "".join(rng.choices("abcd🜂", k=size))
            for size in range(1, 20)
            for _ in range(4)
        }
    )
    probes = sorted(
        {
            apply_random_edit(apply_random_edit(target))
            for target in targets
            for _ in range(25)
        }
    )
    matches = join_within_two_edits(
        columns(spark, probe=probes),
        "probe",
        columns(spark, target=targets),
        "target",
        segments,
    )
    distances = {
        (probe, target, brute_force.edit_distance(probe, target, 2))
        for probe in probes
        for target in targets
    }
    assert set(rows(matches)) == {pair for pair in distances if pair[2] is not None}


def test_exact_jaccard_search_matches_brute_force(spark):
    rng = random.Random(1)
    sets = [set(rng.sample(range(14), rng.randint(1, 8))) for _ in range(120)]
    expected = Counter()
    for key, items in enumerate(sets):
        ranked = sorted(
            (-len(items & other_items) / len(items | other_items), other_key)
            for other_key, other_items in enumerate(sets)
            if other_key != key
        )
        expected.update(
            (key, other_key, rank)
            for rank, (neg_similarity, other_key) in enumerate(ranked[:5], 1)
            if neg_similarity <= -0.5
        )
    sets_df = columns(spark, key=list(range(len(sets))), items=list(map(sorted, sets)))
    assert (
        rows(find_most_similar(sets_df, 0.5, 5, exact=True), "key", "other", "hit_no")
        == expected
    )


def test_similarity_search_scales_partition_count_without_changing_results(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(2)
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 1
    sets = [sorted(rng.sample(range(14), rng.randint(1, 8))) for _ in range(120)]
    sets_df = columns(spark, key=list(range(len(sets))), items=sets)
    expected = rows(find_most_similar(sets_df, 0.5, 5))
    # Each of the 120 sets appears once in each of 14 sort orders.
    monkeypatch.setattr(neighbours, "TASK_PLACES", 120 * 14 / (num_partitions - 0.5))
    result = find_most_similar(sets_df, 0.5, 5)
    assert set(
        re.findall(r"Exchange hashpartitioning.* (\d+)\), ", get_physical_plan(result))
    ) == {str(num_partitions)}
    assert rows(result) == expected and expected.total() > 300
