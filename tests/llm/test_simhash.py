"""Check SimHash fingerprints, the pivot join and connected components against a brute-force pairwise reference."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows
from tracelake.llm.components import connected_components
from tracelake.llm.pivot_tables import find_spanning_edges
from tracelake.llm.queries import near_duplicates
from tracelake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((i, f"{generate_text(1, 900)} edit{i % 9}", "a") for i in range(30)),
]


def simhash(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def group_by_hamming_distance(values: set[int], max_distance: int) -> dict:
    return reference_components(
        values,
        [
            (a, b)
            for a, b in combinations(values, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def expected_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    groups = group_by_hamming_distance({value for _, value in fingerprints}, 2)
    members = {
        group: [doc_id for doc_id, value in fingerprints if value in group]
        for group in set(groups.values())
    }
    min_ids = {
        group: min((i for i in ids if i is not None), default=None)
        for group, ids in members.items()
    }
    return [
        (doc_id, value, min_ids[groups[value]], len(members[groups[value]]))
        for doc_id, value in fingerprints
    ]


def test_sample_corpus_groups_match_brute_force(spark, corpus_dir, corpus):
    expected = expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in corpus["documents"]]
    )
    assert_same_rows(
        near_duplicates(spark, corpus_dir),
        [(doc_id, f"{bits:016x}", *rest) for doc_id, bits, *rest in expected],
    )


def test_edge_case_groups_match_brute_force(session):
    rows = find_near_duplicate_groups(documents(session, ROWS)).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, *rest) for doc_id, value, *rest in rows],
        expected_groups(ROWS),
    )


def test_deduplication_keeps_one_row_per_group(session):
    deduped_rows = drop_near_duplicates(documents(session, ROWS)).collect()
    groups = group_by_hamming_distance({simhash(text) for _, text, _ in ROWS}, 2)
    min_ids = {groups[value]: min_id for _, value, min_id, _ in expected_groups(ROWS)}
    assert Counter(
        (groups[simhash(row.text)], row.doc_id) for row in deduped_rows
    ) == Counter(min_ids.items())
    assert_extra_columns_kept(deduped_rows)


@pytest.mark.parametrize(
    "max_distance, agreeing_groups, slice_rows",
    [(2, 3, 1024), (2, 3, 8), (3, 1, 40), (0, 2, 8)],
)
def test_pivot_join_preserves_connectivity_in_skewed_buckets(
    at_scale, max_distance, agreeing_groups, slice_rows
):
    rng, values = Random(0), set()
    for variable_bits in (range(64), range(9), range(0, 64, 5), range(50, 64)):
        centre = rng.getrandbits(64)
        masks = (
            sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 5)))
            for _ in range(150)
        )
        values |= {(centre ^ mask) - 2**63 for mask in masks}
    fingerprints = at_scale.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_spanning_edges(
        fingerprints, max_distance, agreeing_groups, slice_rows
    ).collect()
    assert reference_components(values, edges) == group_by_hamming_distance(
        values, max_distance
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(-1, -i) for i in range(1, 300)]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert sorted(Counter(labels.values()).values()) == [299, 301]
    assert all((node < 0) == (label < 0) for node, label in labels.items())


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
