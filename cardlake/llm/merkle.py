"""Merkle manifests: a root digest that commits to a whole dataset, and a short inclusion proof for each row.

Each group of rows, such as a language, has its own subtree, and a top-level tree over the subroots gives the root.
Nodes are numbered within each level, and every ``fanout`` consecutive nodes form a *run* of siblings with one parent.
One window per level fetches each node's neighbors with ``lag`` and ``lead`` at fixed offsets. Non-siblings are masked
using the node's slot in the run and the run length, and the first node of each run computes the parent digest.

Each window partition covers a few runs and each join key one run, so even a heavily skewed group is spread over all
tasks. Texts are read once and never shuffled. Digests are lowercase hex SHA-256, and parents hash those hex strings.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.frames import add_group_row_number, pack_rows, stored

FANOUT = 8

_RUNS_PER_WINDOW = 8
_DIGEST_HEX_LENGTH = 64
_RESULT_COLUMNS = ("leaf", "position", "subroot", "root", "proof")
_PROOF_TYPE = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column | str) -> Column:
    """Return the digest of a row, encoding each value as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = [
        (F.col(value) if isinstance(value, str) else value).cast("string")
        for value in values
    ]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return _hash_concat(*encoded)


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str],
    group: str = "lang",
    key: str = "doc_id",
    fanout: int = FANOUT,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build a manifest with one entry per row of ``docs``, whose ``leaf`` is the `leaf_digest` of its ``columns``.

    Each entry has the row's ``key``, ``group`` and ``carry`` columns, its zero-based ``position`` among the leaves
    of its group, the group's ``subroot``, the ``root``, and the ``proof``. The proof has one step per level from
    leaf to root, holding the concatenated digests of the siblings ``before`` and ``after`` the node.

    Groups and keys are sorted ascending with nulls first, and ties are broken by leaf digest. Each duplicate row gets
    its own leaf. A single leaf is its own subroot and a single subroot is the root, but a trailing run of one node is
    hashed like any other run. Null and the empty string hash differently, texts are never truncated, and other
    columns are ignored. Empty input returns no entries.
    """
    if fanout < 2:
        raise ValueError("A parent must have at least two children.")
    passthrough = F.struct(*dict.fromkeys([key, group, *carry]))
    hashed = docs.select(
        passthrough.alias("row"), leaf_digest(*columns).alias("digest")
    )
    leaves = stored(hashed, "leaves").withColumn(
        "group", F.struct(F.col("row")[group].alias("value"))
    )
    lower_levels = _build_levels(
        _index_leaves(leaves, [F.col("row")[key], "digest"]), fanout
    )

    roots_by_level = [
        _subtree_roots(level, height) for height, level in enumerate(lower_levels)
    ]
    subroots = pack_rows(
        reduce(DataFrame.union, roots_by_level), group=F.lit(0), digest=F.col("subroot")
    )
    upper_levels = _build_levels(_index_leaves(subroots, ["row.tree"]), fanout)

    root_df = _subtree_roots(upper_levels[-1], len(upper_levels) - 1).withColumn(
        "proof", F.array().cast(_PROOF_TYPE)
    )
    root = next((row.subroot for row in root_df.collect()), None)
    subroot_proofs = stored(
        _with_proofs(upper_levels, root_df).select("row.*", "proof"), "subroots"
    )
    entries = _with_proofs(lower_levels, subroot_proofs)
    source_cols = [
        F.col("row")[name].alias(name)
        for name in entries.schema["row"].dataType.names
        if name not in _RESULT_COLUMNS
    ]
    result_cols = [
        F.col("digest"),
        F.col("index"),
        F.col("subroot"),
        F.lit(root).cast("string"),
        F.col("proof"),
    ]
    return entries.select(
        *source_cols,
        *(column.alias(name) for column, name in zip(result_cols, _RESULT_COLUMNS)),
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from ``leaf`` and the siblings in ``proof``. Only the original leaf reproduces the root."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _hash_concat(step["before"], node, step["after"]),
    )


def audit(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    columns: Sequence[str],
    key: str = "doc_id",
) -> DataFrame:
    """Verify a copy of a dataset against its manifest, trusting only ``root``, and return a ``status`` per ``key``.

    The status is 'forged' if an entry's proof does not reproduce the root, 'missing' if entries have no matching row,
    'added' if rows have no entry, 'changed' if both apply, and 'intact' otherwise. Duplicate rows are counted, null
    is a valid key, and only keys and digests are shuffled.

    Tampering is detected even if the manifest is modified along with the data. Duplicate entries count once. The keys
    of deleted entries cannot be recovered, so they are reported as one extra 'unlisted' row with a null key.
    """
    is_forged = ~compute_root_from_proof(F.col("leaf"), F.col("proof")).eqNullSafe(root)
    entries = manifest.select(
        F.col(key).alias("key"), "leaf", _path(), is_forged.alias("forged")
    ).distinct()
    expected = entries.select("key", "leaf", F.lit(-1).alias("surplus"), "forged")
    actual = docs.select(key, leaf_digest(*columns), F.lit(1), F.lit(False))
    by_leaf = expected.union(actual).groupBy("key", "leaf")
    count_diffs = by_leaf.agg(
        F.sum("surplus").alias("surplus"), F.max("forged").alias("forged")
    )
    has_added = F.max("surplus") > 0
    has_missing = F.min("surplus") < 0
    status = (
        F.when(F.max("forged"), "forged")
        .when(has_added & has_missing, "changed")
        .when(has_added, "added")
        .when(has_missing, "missing")
        .otherwise("intact")
    )
    statuses = count_diffs.groupBy(F.col("key").alias(key)).agg(status.alias("status"))
    all_entries_missing = root is not None and manifest.isEmpty()
    missing_subtrees = (
        docs.sparkSession.range(1)
        if all_entries_missing
        else find_missing_subtrees(manifest)
    )
    return statuses.union(
        missing_subtrees.limit(1).select(F.lit(None), F.lit("unlisted"))
    )


def find_missing_subtrees(manifest: DataFrame) -> DataFrame:
    """Return the nodes that proofs reference as siblings but that have no descendant entry in ``manifest``.

    A node's ``path`` lists the slots from the root down to that node. A complete manifest returns no rows.
    """
    steps = manifest.select(
        _path(), F.posexplode(F.reverse("proof")).alias("depth", "step")
    )
    runs = steps.groupBy(F.slice("path", 1, F.col("depth")).alias("parent")).agg(
        F.max(_count_digests(F.concat("step.before", "step.after"))).alias("last_slot"),
        F.collect_set(F.col("path")[F.col("depth")]).alias("listed"),
    )
    missing_slots = runs.withColumn(
        "slot", F.explode(F.array_except(F.sequence(F.lit(0), "last_slot"), "listed"))
    )
    return missing_slots.select(F.array_append("parent", F.col("slot")).alias("path"))


def _path() -> Column:
    return F.transform(
        F.reverse("proof"), lambda step: _count_digests(step["before"])
    ).alias("path")


def _count_digests(digests: Column) -> Column:
    return (F.length(digests) / _DIGEST_HEX_LENGTH).cast("int")


def _hash_concat(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _index_leaves(leaves: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each leaf's ``index``, its ``tree`` id (ascending with ``group``), and that tree's ``width``."""
    # Tied leaves are identical, so their order is irrelevant. A unique tiebreaker lets them span several partitions.
    with_tiebreaker = leaves.withColumn("copy", F.monotonically_increasing_id())
    numbered = add_group_row_number(
        with_tiebreaker, "group", [*order_by, "copy"], "index"
    )
    renamed = numbered.withColumnsRenamed(
        {"group_start": "tree", "group_size": "width"}
    )
    return renamed.select("tree", "index", "width", "digest", "row")


def _build_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build and materialize the levels of all trees, bottom-up. Each tree ends at the level where its width is 1."""
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    levels = [stored(_with_siblings(nodes, fanout), "merkle-level")]
    while max_width > 1:
        parents = (
            levels[-1]
            .filter(F.col("parent").isNotNull())
            .select(
                "tree",
                F.col("run").alias("index"),
                F.expr(f"(width + {fanout - 1}) div {fanout}").alias("width"),
                F.col("parent").alias("digest"),
            )
        )
        levels.append(stored(_with_siblings(parents, fanout), "merkle-level"))
        max_width = (max_width + fanout - 1) // fanout
    return levels


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add each node's ``run``, its siblings ``before`` and ``after``, and the ``parent`` digest for first children."""
    window = Window.partitionBy(
        "tree", F.expr(f"index div {fanout * _RUNS_PER_WINDOW}")
    ).orderBy("index")
    slot = F.col("index") % fanout
    run_length = F.least(F.lit(fanout), F.col("width") - (F.col("index") - slot))
    before = [
        F.when(offset <= slot, F.lag("digest", offset).over(window))
        for offset in range(fanout - 1, 0, -1)
    ]
    after = [
        F.when(slot + offset < run_length, F.lead("digest", offset).over(window))
        for offset in range(1, fanout)
    ]
    with_siblings = nodes.withColumns(
        {"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)}
    )
    parent = F.when((slot == 0) & (F.col("width") > 1), _hash_concat("digest", "after"))
    return with_siblings.withColumns(
        {"run": F.expr(f"index div {fanout}"), "parent": parent}
    )


def _subtree_roots(level: DataFrame, height: int) -> DataFrame:
    roots = level.filter(F.col("width") == 1)
    return roots.select(
        "tree", F.lit(height).alias("height"), F.col("digest").alias("subroot")
    )


def _with_proofs(levels: list[DataFrame], root_proofs: DataFrame) -> DataFrame:
    """Return the leaves with their ``subroot`` and ``proof``, starting from each tree's root in ``root_proofs``.

    Proofs are propagated top-down from parents to children, so the leaf proofs, which are longest, are never shuffled.
    """
    step = F.array(F.struct("before", "after"))
    extended_proof = F.when(F.col("width") > 1, F.concat(step, "proof")).otherwise(
        F.col("proof")
    )
    level_proofs = None
    for height, level in reversed(list(enumerate(levels))):
        parents = root_proofs.filter(F.col("height") == height).select(
            "tree", F.lit(0).alias("run"), "subroot", "proof"
        )
        if level_proofs is not None:
            parents = parents.union(
                level_proofs.select("tree", "index", "subroot", "proof")
            )
        # Force a sort-merge join: a level is much smaller on disk than in memory, so Spark could wrongly broadcast it.
        level_proofs = level.join(parents.hint("merge"), ["tree", "run"]).withColumn(
            "proof", extended_proof
        )
    return level_proofs
