import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from cardlake.llm import simhash
from tests.llm.support import documents, listed, make_edge_case_documents, generate_text
from tests.support import columns, rows, values


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def groups(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_connected_components_match_all_pairs_reference(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(value)
            value ^= (
                sum(
                    1 << bit
                    for bit in rng.sample([63, 63, 63, *range(63)], rng.randint(1, 4))
                )
                % 2**64
            )
    fingerprints = sorted(map(signed, fingerprints))
    edges = list(
        rows(
            simhash.build_fingerprint_edges(
                columns(spark, fingerprint=fingerprints), distance
            ),
            "high",
            "low",
        )
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_fingerprints_differing_in_any_two_bits_share_an_edge(spark):
    rng = random.Random(5)
    values_and_masks = [
        (rng.getrandbits(64), 1 << i | 1 << j) for i, j in combinations(range(64), 2)
    ]
    pairs = {
        tuple(sorted((signed(value), signed(value ^ mask))))
        for value, mask in values_and_masks
    }
    edges = simhash.build_fingerprint_edges(
        columns(spark, fingerprint=[value for pair in pairs for value in pair]), 2
    )
    assert set(rows(edges, "low", "high")) == pairs


def test_dense_component_has_linear_edge_count(spark):
    fingerprints = [
        0,
        *(1 << bit for bit in range(63)),
        *(1 << i | 1 << j for i, j in combinations(range(63), 2)),
    ]
    edges = rows(
        simhash.build_fingerprint_edges(columns(spark, fingerprint=fingerprints), 2),
        "high",
        "low",
    )
    assert (
        edges.total() <= 32 * len(fingerprints)
        and len(groups(fingerprints, edges)) == 1
    )


def test_near_duplicate_groups_match_reference(spark, as_if_large):
    sliding_windows = [
        generate_text(1, 1500).split()[start : start + 1200]
        for start in range(0, 120, 3)
    ]
    texts = (
        [" ".join(words) for words in sliding_windows]
        + [generate_text(2, 50)] * 20
        + [generate_text(n, n) for n in range(30)]
    )
    docs = list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    components = groups(
        set(fingerprints.values()), pairs_within_distance(set(fingerprints.values()), 2)
    )
    assert max(map(len, components)) > 3
    id_groups = [
        [doc_id for doc_id in fingerprints if fingerprints[doc_id] in component]
        for component in components
    ]
    expected = Counter(
        (doc_id, fingerprints[doc_id], min(doc_ids))
        for doc_ids in id_groups
        for doc_id in doc_ids
    )
    assert (
        rows(
            simhash.near_duplicate_groups(documents(spark, docs)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    result = (
        documents(spark, [(1, " Two\tWörds\n")])
        .select(simhash.fingerprint(), F.xxhash64(F.lit("two wörds")))
        .first()
    )
    assert result[0] == result[1]


def test_handles_edge_case_documents(spark):
    edge_cases = [*make_edge_case_documents(), (None, generate_text(6, 80).upper())]
    docs = documents(spark, edge_cases, clashing=True)
    result = listed(simhash.near_duplicate_groups(docs))
    assert Counter(row["fingerprint"] for row in result) == Counter(
        reference_simhash(row[1]) for row in edge_cases
    )
    assert Counter(row["component_id"] for row in result) == {
        1: 3,
        4: 1,
        5: 1,
        6: 3,
        7: 2,
        None: 1,
        8: 1,
        9: 1,
    }
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id"
    ) == [1, 4, 5, 6, 7, 7, 8, 9, None]
