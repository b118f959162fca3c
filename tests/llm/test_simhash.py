"""Test SimHash connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from shelfrank.llm import queries, simhash
from shelfrank.llm.components import find_connected_components
from shelfrank.llm.kernels.hamming import find_spanning_edges
from shelfrank.llm.simhash import SimHash
from shelfrank.operators.frames import create_local_df
from shelfrank.sources.scratch import stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_prose,
    load_sample_rows,
    split_words,
)
from tests.support import get_data_dir, get_final_plan, rows_of, session_settings


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def group_by_hamming_distance(values, max_distance: int = 4) -> list[set[int]]:
    unvisited, groups = set(values), []
    while unvisited:
        group = [unvisited.pop()]
        for value in group:
            neighbors = {
                other
                for other in unvisited
                if ((value ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        groups.append(set(group))
    return groups


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints, min_doc_ids = [
        (doc_id, fingerprint(text)) for doc_id, text in rows
    ], {}
    for group in group_by_hamming_distance(value for _, value in fingerprints):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    return [(doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints]


def generate_clustered_fingerprints(count: int, bits: range) -> list[int]:
    """Generate signed fingerprints, most by flipping a few of `bits` in an earlier one."""
    rng, values = random.Random(1), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.97
            else rng.getrandbits(64)
        )
    return sorted({value - (value >> 63 << 64) for value in values})


def compute_cluster_roots(values: list[int], max_distance: int = 4) -> dict[int, int]:
    return {
        v: min(group)
        for group in group_by_hamming_distance(values, max_distance)
        for v in group
        if v > min(group)
    }


@pytest.mark.parametrize("bits", [range(64), range(50, 64), range(12)])
@pytest.mark.parametrize("distance", [0, 2, 4])
def test_single_trie_matches_brute_force(bits, distance):
    values = generate_clustered_fingerprints(600, bits)
    edges = find_spanning_edges(
        np.zeros(len(values), np.int64), np.array(values), distance
    )
    assert dict(zip(*edges, strict=True)) == compute_cluster_roots(values, distance)


@pytest.mark.parametrize("trie_size", [512, 0])
def test_preserves_connectivity_across_tries_and_slices(spark, monkeypatch, trie_size):
    monkeypatch.setattr(simhash, "_SMALLEST_SLICE", 1)
    monkeypatch.setattr(simhash, "_TASK_ROWS", 150 if trie_size else 10**6)
    values = generate_clustered_fingerprints(700, range(38, 64))
    # Pad with unrelated fingerprints so the row count triggers more and longer blocking keys.
    unrelated = (
        np.random.default_rng(1).integers(2**62, size=0 if trie_size else 9000).tolist()
    )
    fingerprints_df = stage(
        create_local_df(spark, zip(values + unrelated), "fingerprint bigint")
    )
    roots_df = find_connected_components(
        SimHash(trie_size=trie_size).links(fingerprints_df)
    )
    assert dict(roots_df.collect()) == compute_cluster_roots(values)


def test_long_shuffled_path_forms_single_component(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [(900, 800)] * 2
    roots_df = find_connected_components(
        create_local_df(spark, edges, "node bigint, parent bigint")
    )
    assert rows_of(roots_df) == [*((node, 0) for node in range(1, 200)), (900, 800)]


def test_clusters_and_deduplicates_edge_case_rows(spark):
    text = generate_prose(1500, 1)
    rows = [
        (9, text),
        (3, text.upper()),
        (None, text),
        (4, f"{text} more"),
        (5, "A b"),
        (6, "a\nB"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    actual = [
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in SimHash().components(docs_df).collect()
    ]
    assert Counter(actual) == Counter(brute_force_clusters(rows))

    deduplicated_df = SimHash().drop_near_duplicates(docs_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = re.findall(
            r"Exchange hashpartitioning\(\S*_key", get_final_plan(deduplicated_df)
        )
    assert len(shuffles) == 2, "the documents and the keepers are shuffled once each"
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in rows_of(deduplicated_df)] == [
        -5,
        3,
        5,
        1003,
        1004,
        1005,
        1005,
        2**62,
        None,
    ]


def test_handles_empty_input(spark):
    assert SimHash().components(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark):
    expected = brute_force_clusters(load_sample_rows("documents", "doc_id", "text"))
    actual = rows_of(queries.near_duplicate_components(spark, get_data_dir("sf0.001")))
    assert actual == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
