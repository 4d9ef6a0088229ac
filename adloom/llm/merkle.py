"""Build a Merkle manifest of a dataset: one tree per source, a tree over their roots, and a proof per row.

Digests are lowercase hex SHA-256. Each group of ``fanout`` consecutive nodes (the last group may be smaller)
is concatenated and hashed into a parent node. This repeats until only the root remains.

Each tree is split into superblocks, which are complete subtrees a few levels deep. The bottom-up pass emits
only each superblock's root, and those roots form the next tier. The top-down pass cogroups a superblock's
leaves with the siblings along its path to the tree root. A single call then hashes the superblock, joins the
inner and outer parts of each proof, and recomputes the root. No step loads a whole source, or all sources.

A null source is treated as a separate source and sorts first, as does a null id. Rows with the same source and id
are ordered by leaf digest, and each duplicate row is its own leaf. Extra columns are ignored. Empty input gives no rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    octet_length,
    sha2,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType

from adloom.llm.corpus import in_fold, read_table, stored
from adloom.llm.skew import with_group_position
from adloom.schemas import BIGINT, STRING, build_schema

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A tier holds one level of every tree. ``width`` is the tree's node count at that level.
_TIER_SCHEMA = build_schema(tree=BIGINT, position=BIGINT, width=BIGINT, node=STRING)
_PROOF_PATH_SCHEMA = build_schema(
    subroot=STRING, root=STRING, left=ArrayType(STRING), right=ArrayType(STRING)
)


@dataclass(frozen=True)
class TreeShape:
    """Tree layout. ``fanout`` affects the digests; ``superblock_levels`` only affects how much one call loads."""

    fanout: int = 16
    superblock_levels: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.superblock_levels < 1:
            raise ValueError(
                "a run needs two nodes at least, and a superblock one level"
            )

    @property
    def superblock_size(self) -> int:
        return self.fanout**self.superblock_levels


def leaf_digest(fields: Iterable[Column | str] = LEAF_FIELDS) -> Column:
    """Return a row's digest. Each field is serialized as '<byte length>:<text>', or as '-' if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    prefixes = [
        coalesce(concat(octet_length(text), lit(":")), lit("-")) for text in texts
    ]
    return sha2(
        concat_ws("", *[part for pair in zip(prefixes, texts) for part in pair]), 256
    )


def build_merkle_manifest(
    docs: DataFrame,
    leaf: Column | None = None,
    claimed: Column | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root`` for each row.

    ``leaf`` defaults to ``leaf_digest()``. A proof lists the ``left`` and ``right`` siblings at each level,
    from the leaf through the source's subroot to the root. ``folded_root`` is the root recomputed from that
    proof and ``claimed``, the row digest submitted for verification, falling back to the leaf if it is null.
    Texts are read once, and only digests are shuffled.
    """
    source_tiers, dataset_tiers, root_df = _build_dataset_tree(
        docs, leaf, claimed, shape
    )
    empty_path = array().cast("array<string>")
    root_cols = {
        "subroot": col("node"),
        "root": col("node"),
        "left": empty_path,
        "right": empty_path,
    }
    subroot_cols = {
        "tree": col("source_tree"),
        "position": lit(0),
        "subroot": col("node"),
    }
    subroot_paths = _propagate_proof_paths(
        dataset_tiers, root_df.withColumns(root_cols), shape
    ).withColumns(subroot_cols)
    return _propagate_proof_paths(source_tiers, subroot_paths, shape).select(
        col("doc_id").cast(docs.schema["doc_id"].dataType),
        col("source").cast("string"),
        col("node").alias("leaf"),
        "subroot",
        "root",
        arrays_zip("left", "right").alias("proof"),
        "folded_root",
    )


def compute_root_from_proof(leaf: Column, proof: Column | str = "proof") -> Column:
    """Recompute the root from ``leaf`` and its proof. Use this to verify rows against a stored manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def compute_dataset_root(
    docs: DataFrame, leaf: Column | None = None, shape: TreeShape = TreeShape()
) -> str | None:
    """Return the same root as ``build_merkle_manifest`` without building proofs, or None for an empty table."""
    root_row = _build_dataset_tree(docs, leaf, None, shape)[-1].first()
    return root_row and root_row["node"]


def audit_dataset(
    docs: DataFrame,
    manifest: DataFrame,
    root: str | None,
    leaf: Column | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each ``source`` and ``doc_id`` whose rows differ from those released under ``root``.

    Proofs cannot detect deleted or duplicated rows, so this compares all leaves. The manifest is also untrusted
    and is rejected unless its leaves hash to ``root``. ``missing_rows`` and ``added_rows`` include duplicates,
    and ``change`` is 'missing', 'added', or 'altered' if both apply. Comparisons are null-safe.
    Digests are pre-aggregated before the shuffle, so any number of rows may share a source or an id.
    """
    if compute_dataset_root(manifest, col("leaf"), shape) != root:
        raise ValueError(f"the leaves of the manifest do not give the root {root}")

    def select_leaves(df: DataFrame, digest: Column, sign: int) -> DataFrame:
        source = col("source").cast("string")
        return df.select(
            source, "doc_id", unhex(digest).alias("leaf"), lit(sign).alias("sign")
        )

    actual_df = select_leaves(docs, leaf_digest() if leaf is None else leaf, 1)
    by_leaf = actual_df.unionByName(select_leaves(manifest, col("leaf"), -1)).groupBy(
        "source", "doc_id", "leaf"
    )
    surplus = col("surplus")
    mismatched_df = by_leaf.agg(F.sum("sign").alias("surplus")).where(surplus != 0)
    diff_df = mismatched_df.groupBy("source", "doc_id").agg(
        F.sum(greatest(-surplus, lit(0))).alias("missing_rows"),
        F.sum(greatest(surplus, lit(0))).alias("added_rows"),
    )
    change = when(col("added_rows") == 0, "missing").when(
        col("missing_rows") == 0, "added"
    )
    return diff_df.withColumn("change", change.otherwise("altered"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and verify the manifest of all documents, simulating tampering by lowercasing one in five texts."""
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    tampered_digest = when(
        in_fold(5, 0), leaf_digest([*LEAF_FIELDS[:-1], lowercase_text])
    )
    manifest = build_merkle_manifest(
        read_table(spark, data_dir, "documents"), claimed=tampered_digest
    )
    siblings = concat_ws(
        "", transform("proof", lambda step: concat(step["left"], step["right"]))
    )
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (col("folded_root") == col("root")).alias("verified"),
    )


def _build_dataset_tree(
    docs: DataFrame, leaf: Column | None, claimed: Column | None, shape: TreeShape
) -> tuple[list[DataFrame], list[DataFrame], DataFrame]:
    """Return the tiers of the per-source trees, the tiers of the tree over their roots, and the dataset root."""
    digests = docs.select(
        col("source").cast("string").cast("binary"),
        "doc_id",
        unhex(leaf_digest() if leaf is None else leaf).alias("node"),
        unhex(lit(claimed)).alias("claimed"),
    )
    # Cast ids to strings: if any id is null, pandas converts them to floats and large ids lose precision.
    string_cols = {
        "doc_id": col("doc_id").cast("string"),
        "node": _to_hex("node"),
        "claimed": _to_hex("claimed"),
    }
    *source_tiers, subroots = _build_tiers(
        _build_leaf_tier(digests, "source", "doc_id", "node").withColumns(string_cols),
        shape,
    )
    dataset_leaves = subroots.select(
        lit(0).alias("dataset"), col("tree").alias("source_tree"), "node"
    )
    *dataset_tiers, root_df = _build_tiers(
        _build_leaf_tier(dataset_leaves, "dataset", "source_tree"), shape
    )
    return source_tiers, dataset_tiers, root_df


def _build_leaf_tier(nodes: DataFrame, tree_col: str, *order_cols: str) -> DataFrame:
    """Build the leaf tier, with one tree per distinct value of ``tree_col``."""
    indexed_df = with_group_position(stored(nodes), tree_col, *order_cols)
    return indexed_df.withColumnsRenamed({"group_id": "tree", "group_size": "width"})


def _group_by_superblock(tier: DataFrame, shape: TreeShape) -> GroupedData:
    superblock = call_function("div", col("position"), lit(shape.superblock_size))
    return tier.withColumn("superblock", superblock).groupBy("tree", "superblock")


def _build_tiers(leaf_tier: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build tiers bottom-up from ``leaf_tier`` until every tree is reduced to its root."""

    def reduce_superblock(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        (node,) = _build_superblock_levels(nodes, shape)[-1]
        first = nodes.iloc[0]
        row = (
            first["tree"],
            first["superblock"],
            -(-first["width"] // shape.superblock_size),
            node,
        )
        return pd.DataFrame([row], columns=_TIER_SCHEMA.names)

    tiers = [leaf_tier]
    while len(tiers) == 1 or not tiers[-1].where(col("width") > 1).isEmpty():
        tiers.append(
            stored(
                _group_by_superblock(
                    tiers[-1].select(*_TIER_SCHEMA.names), shape
                ).applyInPandas(reduce_superblock, _TIER_SCHEMA)
            )
        )
    return tiers


def _propagate_proof_paths(
    tiers: list[DataFrame], paths_df: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return the lowest tier with its ``_PROOF_PATH_SCHEMA`` columns, given the paths of the tier above ``tiers``."""

    def build_proofs(nodes: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        return _build_superblock_proofs(
            nodes.sort_values("position"), parent.iloc[0], shape
        )

    for tier in reversed(tiers):
        keys = col("tree").alias("outer_tree"), col("position").cast(BIGINT).alias(
            "outer_superblock"
        )
        parents = paths_df.select(*keys, *_PROOF_PATH_SCHEMA.names).groupBy(
            "outer_tree", "outer_superblock"
        )
        schema = build_schema(tier.schema, _PROOF_PATH_SCHEMA, folded_root=STRING)
        paths_df = (
            _group_by_superblock(tier, shape)
            .cogroup(parents)
            .applyInPandas(build_proofs, schema)
        )
    return paths_df


def _build_superblock_proofs(
    nodes: pd.DataFrame, parent: pd.Series, shape: TreeShape
) -> pd.DataFrame:
    """Build each node's proof (its siblings followed by its parent's proof) and recompute the root from it."""
    lefts, rights = [list(parent["left"])], [list(parent["right"])]
    for level in reversed(_build_superblock_levels(nodes, shape)[:-1]):
        groups = _runs(level, shape.fanout)
        lefts = [
            ["".join(group[:i]), *path]
            for group, path in zip(groups, lefts)
            for i in range(len(group))
        ]
        rights = [
            ["".join(group[i + 1 :]), *path]
            for group, path in zip(groups, rights)
            for i in range(len(group))
        ]
    claimed_digests = (
        nodes["claimed"].fillna(nodes["node"]) if "claimed" in nodes else nodes["node"]
    )
    folded_roots = list(map(_fold_proof_path, claimed_digests, lefts, rights))
    return nodes.drop(columns="superblock").assign(
        subroot=parent["subroot"],
        root=parent["root"],
        left=lefts,
        right=rights,
        folded_root=folded_roots,
    )


def _build_superblock_levels(nodes: pd.DataFrame, shape: TreeShape) -> list[list[str]]:
    """Return a superblock's digests by level, bottom-up. A single node is still hashed unless it is the tree root."""
    levels = [nodes["node"].tolist()]
    width = nodes["width"].iloc[0]
    while width > 1 and len(levels) <= shape.superblock_levels:
        levels.append(
            [_sha256_hex("".join(group)) for group in _runs(levels[-1], shape.fanout)]
        )
        width = -(-width // shape.fanout)
    return levels


def _runs(level: list[str], fanout: int) -> list[list[str]]:
    return [level[start : start + fanout] for start in range(0, len(level), fanout)]


def _fold_proof_path(node: str, lefts: list[str], rights: list[str]) -> str:
    for left, right in zip(lefts, rights):
        node = _sha256_hex(left + node + right)
    return node


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _to_hex(digest_col: str) -> Column:
    return lower(F.hex(digest_col))
