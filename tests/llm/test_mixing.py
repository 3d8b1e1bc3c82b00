from collections import Counter, defaultdict
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql import functions as F

from cardlake.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    select_mixed_documents,
    reading_order,
    build_source_schedule,
    join_document_rows,
)
from cardlake.llm.sharding import assign_shards
from tests.llm.support import documents, listed, make_edge_case_documents
from tests.support import rows

DOCS = [
    (
        n,
        "w " * (n % 97 * 30 + 1),
        None,
        "rare" if n < 8 else ["hot", "a", "hot", None][n % 4],
    )
    for n in range(300)
]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, DOCS), (5, 2, 1))


def test_capped_targets_redistribute_excess_to_other_sources():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    assert compute_capped_targets(sizes, {"a": 5, "b": 2, "c": 1, "d": 5}, 1.0, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert compute_capped_targets(sizes, {"a": 1}, 1.0, 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_every_schedule_prefix_approximates_weights(spark):
    shares = [0.625, 0.0, 0.25, 0.125]
    source_counts = Counter()
    for row in sorted(
        listed(build_source_schedule(spark, [5, 0, 2, 1], 5000)),
        key=lambda row: row["slot"],
    ):
        assert (
            row["rank"] == source_counts[row["source_number"]]
            and row["slot"] == source_counts.total()
        )
        source_counts[row["source_number"]] += 1
        assert all(
            abs(source_counts[source] - share * source_counts.total()) < 4
            for source, share in enumerate(shares)
        )
    assert source_counts.total() == 5000 and not source_counts[1]


def test_source_word_counts_match_targets(mix):
    docs = listed(mix.documents)
    word_counts = Counter()
    for row in docs:
        assert 0 <= row["taken"] <= 3 * row["size"]
        word_counts[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in docs}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in docs))
    assert (
        targets["a"]
        == pytest.approx(targets[None])
        == pytest.approx(2.5 * targets["hot"])
    )
    assert targets["rare"] == 3 * sum(
        row["size"] for row in docs if row["source"] == "rare"
    )
    assert all(
        word_counts[source] == round(target) for source, target in targets.items()
    )


def test_pieces_fill_slots_without_repeating_words_within_an_epoch(mix):
    slot_spans = defaultdict(list)
    doc_epoch_spans = defaultdict(list)
    for piece in listed(mix.pieces.drop("document")):
        slot_spans[piece["slot"], piece["source"]].append(
            (piece["position"], piece["n_words"])
        )
        doc_epoch_spans[piece["doc_id"], piece["epoch"]].append(
            (piece["first_word"], piece["n_words"])
        )
    for spans in map(sorted, [*slot_spans.values(), *doc_epoch_spans.values()]):
        assert [start for start, _ in spans] == [
            0,
            *(start + length for start, length in spans[:-1]),
        ]
    assert mix.block_words > 1 and len({slot for slot, _ in slot_spans}) == len(
        slot_spans
    )
    assert (
        sum(
            sum(length for _, length in spans) != mix.block_words
            for spans in slot_spans.values()
        )
        <= 4
    )


def test_schedule_matches_reference(mix):
    shuffle_keys = F.array(
        *(F.xxhash64(F.lit(0), F.lit(epoch), "document") for epoch in range(3))
    )
    docs = listed(mix.documents.withColumn("draws", shuffle_keys))
    streams = []
    for source in ("a", "hot", "rare", None):
        source_docs = [row for row in docs if row["source"] == source]
        order = sorted(
            (epoch, row["draws"][epoch], row["doc_id"], row["size"])
            for row in source_docs
            for epoch in range(3)
        )
        words = [
            (n, epoch, word) for epoch, _, n, size in order for word in range(size)
        ][: round(source_docs[0]["target"])]
        streams.append(
            [
                words[start : start + mix.block_words]
                for start in range(0, len(words), mix.block_words)
            ]
        )
    ends, blocks_by_slot = list(accumulate(map(len, streams))), {}
    for slot in range(ends[-1]):
        blocks = streams[
            sum(end <= (slot + 1) * (1 + 5**0.5) / 2 % 1 * ends[-1] for end in ends)
        ]
        blocks_by_slot[slot] = blocks.pop(0) if blocks else []
    blocks_by_slot |= zip(
        count(ends[-1]), (block for blocks in streams for block in blocks)
    )

    assert {
        (piece["slot"], piece["position"] + n): (
            piece["doc_id"],
            piece["epoch"],
            piece["first_word"] + n,
        )
        for piece in listed(mix.pieces.drop("document"))
        for n in range(piece["n_words"])
    } == {
        (slot, position): word
        for slot, block in blocks_by_slot.items()
        for position, word in enumerate(block)
    }


def test_sources_smaller_than_a_block_reach_their_targets(spark):
    is_small = F.col("id") < 30
    text = F.repeat(F.lit("w "), F.when(is_small, 50).otherwise(10_000))
    docs = (
        spark.range(2030)
        .select("id", text, F.when(is_small, F.col("id")))
        .toDF("doc_id", "text", "source")
    )
    by_source = (
        mix_sources(docs, (5, 2, 1))
        .documents.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
    )
    assert rows(by_source, "target", "taken") == {
        (150, 150): 30,
        (19_997_000, 19_997_000): 1,
    }


def test_shard_prefixes_preserve_weights_without_adjacent_duplicates(spark):
    docs = documents(spark, [(n, "w " * 20, None, "abc"[n % 3]) for n in range(3000)])
    mixed_df = select_mixed_documents(
        docs, mix_sources(docs, (5, 2, 1), block_words=20)
    ).checkpoint()
    result = listed(
        join_document_rows(
            assign_shards(
                reading_order(mixed_df, block_words=20), 2, order="mix_offset"
            ),
            mixed_df,
        )
    )
    assert Counter((row["doc_id"],) for row in result) == rows(mixed_df, "doc_id")
    for shard in range(2):
        shard_rows = sorted(
            (row for row in result if row["shard"] == shard),
            key=lambda row: row["slot"],
        )
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            sum(
                first["doc_id"] == second["doc_id"]
                for first, second in pairwise(shard_rows)
            )
            == 0
        )
        epochs = [row["epoch"] for row in shard_rows if row["source"] == "a"]
        assert epochs == sorted(epochs) and epochs[-1] == 1
        for length in range(300, len(shard_rows), 100):
            source_counts = Counter(row["source"] for row in shard_rows[:length])
            assert [
                source_counts[source] / length for source in "abc"
            ] == pytest.approx([0.625, 0.25, 0.125], abs=0.06)


def test_mix_is_deterministic_and_varies_with_seed(spark, mix, as_if_large):
    baseline = rows(mix.documents, "doc_id", "taken")
    docs = documents(spark, DOCS[::-1]).repartition(5)
    assert rows(mix_sources(docs, (5, 2, 1)).documents, "doc_id", "taken") == baseline
    assert (
        rows(mix_sources(docs, (5, 2, 1), seed=1).documents, "doc_id", "taken")
        != baseline
    )


def test_documents_are_repeated_in_proportion_to_sampled_words(spark, mix):
    expected_counts = {
        (row["doc_id"],): int(row["taken"] / row["size"] + 0.5)
        for row in listed(mix.documents)
    }
    assert rows(
        select_mixed_documents(documents(spark, DOCS), mix), "doc_id"
    ) == +Counter(expected_counts)
    assert {0, 1, 3} <= set(expected_counts.values())


def test_handles_edge_case_documents(spark):
    docs = documents(spark, make_edge_case_documents(), clashing=True)
    mix = mix_sources(docs, {"b": 1, None: 1}, max_epochs=2)
    expected = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 2),
        (5, 6),
        (6, 80),
        (7, 70),
        (7, 90),
        (None, 60),
        (8, 120_000),
        (9, 1),
    ]
    assert rows(mix.documents, "doc_id", "size") == Counter(expected)
    mixed_df = select_mixed_documents(docs, mix)
    assert mixed_df.columns == docs.columns and rows(mixed_df, "doc_id") == {
        (4,): 2,
        (6,): 2,
        (7,): 2,
        (9,): 2,
    }


def test_null_and_blank_texts_produce_empty_mix(spark):
    assert rows(
        mix_sources(documents(spark, [(1, None), (2, " ")]), [1]).documents,
        "target",
        "taken",
    ) == {(0, 0): 2}
