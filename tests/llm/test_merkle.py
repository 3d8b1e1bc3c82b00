import hashlib
import string
import zlib
from collections import Counter
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from cardlake.llm.merkle import (
    audit,
    build_manifest,
    compute_root_from_proof,
    find_missing_subtrees,
)
from cardlake.llm.queries import LEAF_COLUMNS, tamper_check
from tests.llm.support import (
    documents,
    listed,
    make_edge_case_documents,
    table,
    write_corpus,
)
from tests.support import get_physical_plan, read_rows, rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    return sha256_hex(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in LEAF_COLUMNS
        )
    )


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof, given as its left and right siblings at each level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = list(batched(nodes, fanout))
    root, parent_proofs = tree(
        [sha256_hex(*siblings) for siblings in sibling_groups], fanout
    )
    return root, [
        [("".join(siblings[:index]), "".join(siblings[index + 1 :])), *parent_proof]
        for siblings, parent_proof in zip(sibling_groups, parent_proofs)
        for index in range(len(siblings))
    ]


def reference_manifest(docs: list[dict], fanout: int = 8) -> list[dict]:
    def nulls_first(value):
        return (value is not None, value)

    sorted_docs = sorted(
        docs,
        key=lambda row: (
            nulls_first(row["lang"]),
            nulls_first(row["doc_id"]),
            leaf_of(row),
        ),
    )
    groups = [
        list(members) for _, members in groupby(sorted_docs, lambda row: row["lang"])
    ]
    subtrees = [tree(list(map(leaf_of, members)), fanout) for members in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        row
        | dict(
            leaf=leaf_of(row),
            position=position,
            subroot=subroot,
            root=root,
            proof=proofs[position] + subroot_proof,
        )
        for members, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for position, row in enumerate(members)
    ]


def assert_matches_reference(manifest, docs: list[tuple], fanout: int = 8):
    def to_entry(row, proof):
        return (
            *(
                row[name]
                for name in ("doc_id", "lang", "leaf", "position", "subroot", "root")
            ),
            tuple(proof),
        )

    actual = Counter(
        to_entry(row, (tuple(step.values()) for step in row["proof"]))
        for row in listed(manifest)
    )
    assert actual == Counter(
        to_entry(row, row["proof"])
        for row in reference_manifest(table("documents", docs).to_pylist(), fanout)
    )


@pytest.mark.parametrize("fanout", [3, 8])
def test_manifest_matches_reference_across_tree_shapes(spark, fanout):
    sizes = {
        None: 2,
        "": 1,
        "Z": 7,
        "a": 8,
        "b": 9,
        "c": 64,
        "d": 65,
        "é": 73,
        "\uffee": 1,
        "😀": 600,
    }
    docs = [
        (n * 37 % 1000 - 500, f"Text {n}", lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    manifest = build_manifest(documents(spark, docs), LEAF_COLUMNS, fanout=fanout)
    assert_matches_reference(manifest, docs, fanout)
    assert "Python" not in get_physical_plan(
        manifest
    ) and "SinglePartition" not in get_physical_plan(manifest)


def test_handles_edge_cases_and_duplicates_without_broadcast(spark, as_if_large):
    docs = make_edge_case_documents() + [(None, None)] + [(6, "copy", "en")] * 100
    assert_matches_reference(
        build_manifest(documents(spark, docs, clashing=True), LEAF_COLUMNS), docs
    )


def test_single_leaf_is_the_root(spark):
    [entry] = listed(
        build_manifest(
            documents(spark, [(1, "a")], clashing=True),
            LEAF_COLUMNS,
            carry=["index", "leaf"],
        )
    )
    assert entry["leaf"] == entry["subroot"] == entry["root"] == sha256_hex("1:1---1:a")
    assert (entry["proof"], entry["index"]) == ([], "extra")


def test_audit_reports_status_per_key(spark):
    docs = [(n, f"text {n}", "ab"[n % 2]) for n in range(20)] + [
        (3, "text 3", "b"),
        (None, "no id"),
    ]
    manifest = build_manifest(documents(spark, docs), LEAF_COLUMNS)
    [(root,)] = rows(
        manifest.select(compute_root_from_proof(F.col("leaf"), F.col("proof")))
    )
    tampered_docs = [row for row in dict.fromkeys(docs) if row[0] not in (1, 2, 4)]
    tampered_docs += [(2, "Text 2", "a"), (4, "other", "a"), (50, "new")]
    forged_leaf = leaf_of(table("documents", tampered_docs[-2:]).to_pylist()[0])
    forged_manifest = manifest.withColumn(
        "leaf", F.when(F.col("doc_id") == 4, forged_leaf).otherwise(F.col("leaf"))
    )

    statuses = dict(
        rows(
            audit(documents(spark, tampered_docs), forged_manifest, root, LEAF_COLUMNS)
        ).elements()
    )
    expected_failures = {
        1: "missing",
        2: "changed",
        3: "missing",
        4: "forged",
        50: "added",
    }
    assert statuses == dict.fromkeys([*range(20), None], "intact") | expected_failures


def test_audit_detects_tampering_applied_to_both_data_and_manifest(spark):
    docs = documents(
        spark, [(n, f"text {n}", "a" if n < 20 else "b") for n in range(22)]
    )
    manifest = build_manifest(docs, LEAF_COLUMNS)
    [(root,)] = rows(manifest, "root")

    def get_audit_failures(transform):
        return rows(
            audit(transform(docs), transform(manifest), root, LEAF_COLUMNS).filter(
                "status != 'intact'"
            )
        )

    assert get_audit_failures(lambda df: df.filter("doc_id != 3")) == {
        (None, "unlisted"): 1
    }
    assert get_audit_failures(lambda df: df.limit(0)) == {(None, "unlisted"): 1}
    assert get_audit_failures(lambda df: df.union(df.filter("doc_id = 3"))) == {
        (3, "added"): 1
    }
    assert not get_audit_failures(lambda df: df)
    partial_manifest = manifest.filter(
        "doc_id != 3 AND doc_id NOT BETWEEN 8 AND 15 AND lang != 'b'"
    )
    assert sorted(
        row["path"] for row in listed(find_missing_subtrees(partial_manifest))
    ) == [[0, 0, 3], [0, 1], [1]]


def test_tamper_check_flags_exactly_the_modified_texts(spark, sample_dir, tmp_path):
    docs = read_rows(sample_dir, "documents")
    docs += table(
        "documents", [(-n, [None, "", "é É", "É A"][n % 4]) for n in range(1, 40)]
    ).to_pylist()
    expected = Counter()
    for row in reference_manifest(docs):
        is_tampered = (
            zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"] is not None
        )
        text = (
            row["text"].translate(ASCII_LOWERCASE_TABLE) if is_tampered else row["text"]
        )
        node_hash = leaf_of(row | {"text": text})
        for left, right in row["proof"]:
            node_hash = sha256_hex(left, node_hash, right)
        digests = (
            row["leaf"],
            row["subroot"],
            row["root"],
            sha256_hex(*map("".join, row["proof"])),
            node_hash,
        )
        expected[row["doc_id"], *digests, text == row["text"]] += 1
    assert (
        rows(
            tamper_check(
                spark,
                write_corpus(tmp_path, documents=[tuple(row.values()) for row in docs]),
            )
        )
        == expected
    )
