import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from cardlake.llm.queries import shard_manifest
from cardlake.llm.sharding import (
    assign_shards,
    assign_shards_with_growth,
    jump_hash,
    rows_to_move,
    write_shards,
)
from tests.llm.support import documents, listed, make_edge_case_documents, write_corpus
from tests.support import get_physical_plan, rows


def reference_shard(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[dict]):
    shard_sizes = Counter(row["shard"] for row in assignments)
    assert sorted((row["shard"], row["slot"]) for row in assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(shards):
    keys = [
        0,
        1,
        2**63,
        2**64 - 1,
        *map(int, np.random.default_rng(1).integers(0, 2**63, 300)),
    ]
    assert jump_hash(np.array(keys, np.uint64), shards).tolist() == [
        reference_shard(key, shards) for key in keys
    ]


def test_shards_are_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(8000).toDF("doc_id")
    assignments = listed(assign_shards(docs, 8))
    assert_contiguous_slots(assignments)
    assert all(
        900 < size < 1100
        for size in Counter(row["shard"] for row in assignments).values()
    )
    assert rows(assign_shards(docs.repartition(3), 8)) == Counter(
        tuple(row.values()) for row in assignments
    )


def test_resharding_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = listed(rows_to_move(spark.range(9000).toDF("doc_id"), 8, 9))
    assert {row["new_shard"] for row in moved_rows} == {8} and 900 < len(
        moved_rows
    ) < 1100


def test_rows_with_same_key_share_a_shard(spark):
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"), F.least(F.col("id") % 9, F.lit(5)).alias("site")
    )
    assignments = listed(assign_shards(docs, 4, key="site"))
    assert_contiguous_slots(assignments)
    assert len({(row["site"], row["shard"]) for row in assignments}) == 6


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    files_by_shard = [sorted(shard_dir.glob("*.parquet")) for shard_dir in shard_dirs]
    shard_slots = [
        [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for files in files_by_shard
    ]
    assert (
        len(shard_slots) == 3
        and sum(map(len, shard_slots)) == 500
        and all(slots == list(range(len(slots))) for slots in shard_slots)
    )


def test_assigns_a_slot_to_every_edge_case_document(spark):
    assignments = listed(
        assign_shards(documents(spark, make_edge_case_documents(), clashing=True), 2)
    )
    assert_contiguous_slots(assignments)
    assert Counter(row["text"] for row in assignments) == Counter(
        row[1] for row in make_edge_case_documents()
    )
    assert {(row["row"], row["_block"], row["a.b"]) for row in assignments} == {
        ("extra",) * 3
    }


def test_manifest_matches_reference(spark, tmp_path):
    docs = [row for row in make_edge_case_documents() if row[0] is not None] + [
        (n, "é" * n) for n in range(10, 99)
    ]
    expected = Counter()
    for doc_id, text, *_ in docs:
        data = (text or "").encode()
        key = xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
        expected[
            doc_id,
            len(data) + 1,
            zlib.crc32(data),
            reference_shard(key, 8),
            reference_shard(key, 9),
        ] += 1
    manifest = shard_manifest(spark, write_corpus(tmp_path, documents=docs))
    assert (
        rows(manifest, "doc_id", "size", "text_crc32", "shard", "grown_shard")
        == expected
    )


def test_growth_manifest_matches_both_assignments_without_rehashing(spark):
    docs = documents(
        spark,
        [*make_edge_case_documents(), *((n, "text") for n in range(10, 200))],
        clashing=True,
    )
    manifest = assign_shards_with_growth(docs, 8, 9)
    assert rows(manifest, "doc_id", "shard", "slot") == rows(
        assign_shards(docs, 8), "doc_id", "shard", "slot"
    )
    assert rows(manifest, "doc_id", "grown_shard") == rows(
        assign_shards(docs, 9), "doc_id", "shard"
    )
    assert "EvalPython" not in get_physical_plan(manifest)
    assert assign_shards_with_growth(documents(spark, []), 8, 9).isEmpty()
