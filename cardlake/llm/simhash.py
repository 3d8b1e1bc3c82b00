"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and anchor points.

The anchors are the codewords of the length-63 Hamming code, which covers the low 63 bits of a fingerprint
with radius 1: every value is at most one bit from an anchor. Each fingerprint is replicated to all nearby
anchors, and only fingerprints that share an anchor are compared (Afrati et al., "Fuzzy Joins Using
MapReduce", 2012). Because both fingerprints in a pair are replicated, the replication radius is only the
covering radius plus half the threshold: the anchor nearest their midpoint is within that distance of both.

A 2-bit threshold gives a replication factor of 32. Each anchor then receives at most the 4,034 distinct
fingerprints within that radius, regardless of the corpus, so there are no hot keys.
"""

from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.expressions import document_key, apply_text_udf
from cardlake.llm.frames import join_selected_rows, stored
from cardlake.operators.components import connected_components
from cardlake.operators.joins import skew_join

HASH_SEED = 42
FINGERPRINT_BITS = 63
COVERING_RADIUS = 1

# Replication grows 20x per two bits of threshold. Above this limit, the replicas are far larger than the input text.
MAX_SUPPORTED_DISTANCE = 4

# Maximum number of elements in an intermediate array of bit counts or distances.
_MAX_MATRIX_CELLS = 1 << 21


def fingerprint(shingle: int = 3) -> Column:
    """Compute the SimHash of ``text``: a bit is set if it is set in the XXH64 hash of more than half the shingles.

    Shingles are ASCII-lowercased n-grams of ``shingle`` words. A shorter text forms a single shingle.
    A null text or one without words has fingerprint 0.
    """
    return apply_text_udf(
        lambda: lambda texts: [_simhash(text, shingle) for text in texts], "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``document``, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance`` of each other.
    ``is_first`` marks the document with the smallest ID in its group, and that ID is the ``component_id``.

    Null and empty texts all belong to one group. Duplicate rows get the same result, while rows that share
    only an ID are separate documents. Null IDs sort last. Long texts are hashed in full, using about
    15 times their size in memory. Empty input returns no rows.
    """
    fingerprints = docs.select(
        document_key().alias("document"), fingerprint(shingle).alias("fingerprint")
    )
    fingerprints = stored(fingerprints, "fingerprints")
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = with_roots.groupBy("root").agg(
        F.min("first")["document"].alias("first")
    )
    component_labels = skew_join(
        with_roots.select("fingerprint", "root"), representatives, "root"
    ).drop("root")
    return skew_join(fingerprints, component_labels, "fingerprint").select(
        "document",
        F.col("document.doc_id").alias("doc_id"),
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("document") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ID in each of the `near_duplicate_groups`."""
    representatives = (
        near_duplicate_groups(docs, shingle, max_distance)
        .filter("is_first")
        .select("document")
        .distinct()
    )
    return join_selected_rows(docs, document_key(), representatives).select("row.*")


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Build ``(high, low)`` edges with the same connected components as all pairs within ``max_distance``.

    Each anchor emits at most one edge per ``fingerprint`` rather than one per pair.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {MAX_SUPPORTED_DISTANCE} bits."
        )

    def find_component_minimums(groups: pa.Array) -> pa.Array:
        minimums = [
            _min_connected_fingerprints(group.values.to_numpy(), max_distance)
            for group in groups
        ]
        return pa.array(minimums, pa.list_(pa.int64()))

    radius = COVERING_RADIUS + (max_distance + 1) // 2
    replicas = distinct_fingerprints.select(
        "fingerprint", F.explode(_anchor_masks(radius)).alias("path")
    )
    anchor = (
        F.col("fingerprint")
        .bitwiseXOR(F.col("path"))
        .bitwiseAND((1 << FINGERPRINT_BITS) - 1)
    )
    # Repartition first: nearly all anchors have one fingerprint, so map-side aggregation would only add shuffle overhead.
    by_anchor = (
        replicas.select(anchor.alias("anchor"), "fingerprint")
        .repartition("anchor")
        .groupBy("anchor")
    )
    groups = by_anchor.agg(
        F.sort_array(F.collect_list("fingerprint")).alias("high")
    ).filter(F.size("high") > 1)
    with_minimums = groups.withColumn(
        "low", F.arrow_udf(find_component_minimums, "array<bigint>")("high")
    )
    return with_minimums.select(F.inline(F.arrays_zip("high", "low"))).filter(
        F.col("high") != F.col("low")
    )


def _anchor_masks(radius: int) -> Column:
    """Return the XOR masks with at most ``radius`` set bits that map ``fingerprint`` to an anchor.

    A value's syndrome is the XOR of the one-based positions of its set bits. Anchors have syndrome 0,
    so the required masks are those with the same syndrome as the fingerprint.
    """
    positions = range(1, FINGERPRINT_BITS + 1)
    masks_by_syndrome = [[] for _ in range(FINGERPRINT_BITS + 1)]
    for weight in range(radius + 1):
        for flipped_positions in combinations(positions, weight):
            masks_by_syndrome[reduce(xor, flipped_positions, 0)].append(
                _bit_mask(flipped_positions)
            )
    syndrome = F.lit(0)
    for parity_bit in range(FINGERPRINT_BITS.bit_length()):
        covered_bits = F.col("fingerprint").bitwiseAND(
            _bit_mask(pos for pos in positions if pos >> parity_bit & 1)
        )
        syndrome += F.shiftleft(F.bit_count(covered_bits) % 2, parity_bit)
    return F.from_json(F.lit(str(masks_by_syndrome)), "array<array<bigint>>")[syndrome]


def _bit_mask(positions) -> int:
    return sum(1 << (pos - 1) for pos in positions)


def _min_connected_fingerprints(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Map each of an anchor's fingerprints (sorted ascending) to the minimum of its local connected component."""
    bits = fingerprints.view(np.uint64)
    minimums = fingerprints.copy()
    unvisited = np.arange(len(fingerprints))
    while len(unvisited) > 1:
        root = unvisited[0]
        queue = unvisited[:1]
        unvisited = unvisited[1:]
        while len(queue) and len(unvisited):
            batch, queue = np.split(
                queue, [max(1, _MAX_MATRIX_CELLS // len(unvisited))]
            )
            is_neighbour = (
                np.bitwise_count(bits[batch, None] ^ bits[unvisited]) <= max_distance
            ).any(axis=0)
            minimums[unvisited[is_neighbour]] = fingerprints[root]
            queue = np.concatenate([queue, unvisited[is_neighbour]])
            unvisited = unvisited[~is_neighbour]
    return minimums


def _simhash(text: str, shingle: int) -> int:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.encode().lower().split()
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_MATRIX_CELLS // 64):
        bits = np.unpackbits(
            hashes[start : start + _MAX_MATRIX_CELLS // 64].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)
