"""Test the Merkle manifest against full reference trees built in pure Python."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql.functions import col

from adloom.llm import merkle
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows, read_input_records, collect_tuples

DOCUMENTS_SCHEMA = """doc_id long, source string, lang string, n_chars long, text string,
    node string, position string, root string, `a.b` string"""


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple]]]:
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 16):
    """Yield each row with its source's subroot, the Merkle root and its inclusion proof."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    source_groups = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, group)), fanout)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )


def make_documents_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra", None, "extra") for row in rows], DOCUMENTS_SCHEMA
    )


def make_rows_by_source_size(*sizes: int) -> list[tuple]:
    row_keys = [(source, n) for source, size in enumerate(sizes) for n in range(size)]
    return [
        (7 * n - 50, f"source {source}", "en", 1, f"Text {n}") for source, n in row_keys
    ]


def assert_manifest_matches_reference(spark, rows, shape):
    actual = [
        (*row[:5], tuple((step["left"], step["right"]) for step in row[5]), row[6])
        for row in collect_tuples(
            merkle.build_merkle_manifest(make_documents_df(spark, rows), shape=shape)
        )
    ]
    expected = [
        (*row[:2], leaf_of(row), subroot, root, tuple(proof), root)
        for row, subroot, root, proof in reference_manifest(rows, shape.fanout)
    ]
    assert_same_rows(actual, expected)


def test_source_sizes_at_and_just_past_superblock_boundaries(spark):
    assert_manifest_matches_reference(
        spark,
        make_rows_by_source_size(1, 2, 3, 4, 9, 10, 27, 28, 81, 82),
        merkle.TreeShape(3, 2),
    )


def test_large_source_is_sorted_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_manifest_matches_reference(
            spark, make_rows_by_source_size(4097, 16, 17), merkle.TreeShape()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_manifest_matches_reference_on_edge_case_rows(spark):
    sources = [None, "", "Z", "a", "￿", "\U0001f600"]
    rows = [
        (n, sources[n % 6], None if n % 2 else "de", -n, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None,) * 5,
        (None, None, "-", None, "1:-"),
        (2**63 - 1, None, "", 0, generate_text(1, 30_000)),
    ]
    rows += [rows[3]] * 20 + [(3, "a", "en", 5, "other")]
    assert_manifest_matches_reference(spark, rows, merkle.TreeShape(16, 1))


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    assert_manifest_matches_reference(
        spark, make_rows_by_source_size(1), merkle.TreeShape()
    )
    assert merkle.build_merkle_manifest(make_documents_df(spark, [])).count() == 0


def test_stored_manifest_detects_modified_row(spark, root):
    docs_df = make_documents_df(spark, make_rows_by_source_size(40, 3))
    merkle.build_merkle_manifest(docs_df).write.parquet(root)
    modified_df = docs_df.select(*merkle.LEAF_FIELDS).replace("Text 20", "Text 2O")
    joined_df = modified_df.join(spark.read.parquet(root), ["source", "doc_id"])
    mismatched_df = joined_df.filter(
        merkle.compute_root_from_proof(merkle.leaf_digest()) != col("root")
    )
    assert joined_df.count() == 43 and collect_tuples(mismatched_df.select("text")) == [
        ("Text 2O",)
    ]


def test_audit_reports_missing_added_and_altered_rows(spark, root):
    rows = [*make_rows_by_source_size(17, 2), (None,) * 5, (None,) * 5]
    trusted_root = next(reference_manifest(rows))[2]
    merkle.build_merkle_manifest(make_documents_df(spark, rows)).write.parquet(root)
    current_rows = [(*rows[1][:4], None), *rows[2:-1], rows[2], (5, "new", None, 0, "")]
    expected = [
        ("source 0", rows[0][0], 1, 0, "missing"),
        ("source 0", rows[1][0], 1, 1, "altered"),
        ("source 0", rows[2][0], 0, 1, "added"),
        (None, None, 1, 0, "missing"),
        ("new", 5, 0, 1, "added"),
    ]
    manifest_df = spark.read.parquet(root)
    assert_same_rows(
        merkle.audit_dataset(
            make_documents_df(spark, current_rows), manifest_df, trusted_root
        ),
        expected,
    )

    tampered_manifest_df = manifest_df.filter(col("leaf") != leaf_of(rows[0]))
    with pytest.raises(ValueError, match="do not give the root"):
        merkle.audit_dataset(
            make_documents_df(spark, rows[1:]), tampered_manifest_df, trusted_root
        )


def test_audit_against_empty_manifest_reports_all_rows_as_added(spark):
    empty_manifest_df = spark.createDataFrame(
        [], "source string, doc_id long, leaf string"
    )
    audit_df = merkle.audit_dataset(
        make_documents_df(spark, make_rows_by_source_size(1)), empty_manifest_df, None
    )
    assert_same_rows(audit_df, [("source 0", -50, 0, 1, "added")])


def test_detects_simulated_tampering_on_sample_data(spark, sample_dir):
    rows = [
        tuple(map(doc.get, merkle.LEAF_FIELDS))
        for doc in read_input_records(sample_dir, "documents")
    ]
    expected = []
    for row, subroot, root, proof in reference_manifest(rows):
        lowercase_text = row[4] and re.sub(
            "[A-Z]", lambda match: match[0].lower(), row[4]
        )
        node = leaf_of(
            row if zlib.crc32(str(row[0]).encode()) % 5 else (*row[:4], lowercase_text)
        )
        for left, right in proof:
            node = digest(left, node, right)
        expected.append(
            (
                row[0],
                leaf_of(row),
                subroot,
                root,
                digest(*sum(proof, ())),
                node,
                node == root,
            )
        )
    assert 0.1 < sum(not row[-1] for row in expected) / len(expected) < 0.3
    assert_same_rows(merkle.document_manifest(spark, sample_dir), expected)
