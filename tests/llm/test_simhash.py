"""Test SimHash fingerprints, near-duplicate pairs and clusters against brute-force references."""

import random
from itertools import combinations, takewhile

import pytest
import xxhash

from adloom.llm import simhash
from adloom.llm.components import connected_components
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_tuples


def reference_simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(values, distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    "distance, block_size", [(1, 256), (2, 256), (2, 5), (3, 16), (6, 64)]
)
def test_near_duplicate_pairs_match_brute_force(spark, distance, block_size):
    rng, values = random.Random(distance), set()
    for base_hash in (0, -1, rng.getrandbits(63)):
        bit_masks = [
            1 << bit if bit < 63 else -(1 << 63)
            for bit in rng.sample(range(64), 11) + [63]
        ]
        values |= {
            base_hash ^ sum(set(rng.sample(bit_masks, rng.randint(0, 5))))
            for _ in range(120)
        }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values] * 2, "bits long"
    )
    assert_same_rows(
        simhash.find_near_duplicate_pairs(fingerprints_df, distance, block_size),
        find_near_pairs(values, distance),
    )


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_handles_long_chain_and_large_star(spark, links_per_task):
    nodes = random.Random(0).sample(range(-5000, 5000), 1500)
    edges = [
        *zip(nodes[:600], nodes[1:601]),
        *[(nodes[700], leaf) for leaf in nodes[701:1400]],
        (9999, 9999),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(13)
    components_df = connected_components(edges_df, links_per_task)
    roots = reference_connected_components([*nodes, 9999], edges)
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    original = generate_text(7, 900)
    texts = [
        original.upper(),
        *[f"{original} {generate_text(seed, 1 + seed % 5)}" for seed in range(40)],
    ]
    rows = make_edge_case_rows() + [
        make_document(200 + i, text)
        for i, text in enumerate([*texts, *[generate_text(8)] * 50])
    ]
    fingerprints = {text: reference_simhash(text) for text in {row[1] for row in rows}}
    roots = reference_connected_components(
        fingerprints.values(), find_near_pairs(set(fingerprints.values()), 2)
    )
    groups = {
        root: [row for row in rows if roots[fingerprints[row[1]]] == root]
        for root in roots.values()
    }
    canonical_rows = {
        root: min(group, key=lambda row: (row[0] is None, row[0] or 0))
        for root, group in groups.items()
    }
    assert len(groups) < len(set(fingerprints.values()))

    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    expected = [
        (
            row[0],
            f"{fingerprints[row[1]]:016x}",
            canonical_rows[roots[fingerprints[row[1]]]][0],
        )
        for row in rows
    ]
    assert_same_rows(simhash.group_near_duplicates(docs_df), expected)
    assert_same_rows(simhash.drop_near_duplicates(docs_df), canonical_rows.values())


def test_repeated_rows_are_deduplicated_map_side_before_text_shuffle(spark):
    rows = [make_document(1, generate_text(1))] * 300 + [
        make_document(2, generate_text(2))
    ]
    deduped_df = simhash.drop_near_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    plan_lines = deduped_df._jdf.queryExecution().executedPlan().toString().splitlines()
    partial_limit_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "WindowGroupLimit" in line and "Partial" in line
    )
    upstream_lines = takewhile(
        lambda line: "Scan" not in line, plan_lines[partial_limit_index:]
    )
    assert not [line for line in upstream_lines if "Exchange" in line or "Join" in line]
    assert_same_rows(deduped_df, rows[-2:])


def test_empty_input_returns_no_rows(no_docs):
    assert collect_tuples(simhash.group_near_duplicates(no_docs)) == []
    assert collect_tuples(simhash.drop_near_duplicates(no_docs)) == []
