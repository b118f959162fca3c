"""Test repeated-span removal and suffix array construction against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.kernels import fragments, spill
from shelfrank.llm.kernels.suffixes import build_suffix_array
from shelfrank.llm.kernels.text import TextBatch
from shelfrank.llm.repeats import RepeatedSpanRemover
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    keeps_extras,
    generate_prose,
    load_sample_rows,
)
from tests.support import get_data_dir, rows_of


def assert_suffixes_sorted(text: bytes, depth: int, budget: int) -> None:
    suffix_array, lcp = build_suffix_array(np.frombuffer(text, np.uint8), depth, budget)
    prefixes = [text[start : start + depth] for start in suffix_array.tolist()]
    assert sorted(suffix_array.tolist()) == list(
        range(len(text))
    ) and prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=30).map(bytes)
    | st.binary(max_size=30),
    st.integers(1, 4),
    st.sampled_from([1, 3, 8, 50]),
    st.sampled_from([64, 1 << 20]),
)
def test_suffix_array_is_sorted_with_correct_lcp(pattern, repetitions, depth, budget):
    assert_suffixes_sorted(pattern * repetitions, depth, budget)


def test_sort_spills_to_disk_when_shard_exceeds_memory_budget(monkeypatch):
    spill_files = []
    open_spill_file = spill._spill_file
    monkeypatch.setattr(
        spill,
        "_spill_file",
        lambda: spill_files.append(open_spill_file()) or spill_files[-1],
    )
    assert_suffixes_sorted((generate_prose(4000, 1) * 3).encode(), 50, budget=1 << 16)
    assert len(spill_files) > 10 and all(file.closed for file in spill_files)


def brute_force_remove_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return (doc_id, size in bytes, removed spans, kept bytes) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_by_window.setdefault(data[start : start + min_bytes], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(data), spans, kept_bytes))
    return results


@pytest.mark.parametrize(
    "remover",
    [
        RepeatedSpanRemover(hot_uses=3),
        RepeatedSpanRemover(
            11, 20_000, fragments_per_shard=9_000, memory_budget=1 << 15
        ),
    ],
)
def test_removes_exactly_the_spans_duplicated_from_earlier_documents(spark, remover):
    rng = random.Random(3)
    source = generate_prose(400, 2).replace("ba", "bä")
    excerpts = [
        source[start:][: rng.randint(40, 70)]
        for start in rng.choices(range(2000), k=120)
    ]
    rows = [
        (n, f"{excerpts[n]}{generate_prose(n % 5, n)}{excerpts[-n]}") for n in range(60)
    ]
    rows += [
        (70, source),
        (71, source),
        (72, "a" * 70_000),
        (73, "ab" * 90),
        (74, "ba" * 25),
    ]
    # The two halves of a window appear in separate documents, then together in a third.
    rows += [
        (80, "<" * 30),
        (81, ">" * 30),
        (82, "<" * 25 + ">" * 25),
        (None, source),
        *EDGE_CASE_ROWS,
    ]

    result = remover.remove(documents(spark, rows)).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed_spans)), r.kept_bytes)
        for r in result
    ]
    assert Counter(actual) == Counter(
        brute_force_remove_repeats(rows, remover.min_bytes)
    )
    assert all(
        keeps_extras(r) and r.n_removed == r.n_bytes - len(r.kept_bytes) for r in result
    )


def test_hot_fragments_do_not_skew_shards():
    phrase = "all rights are reserved by the owner"
    texts = TextBatch.of(
        pa.array(
            [
                f"{generate_prose(9, n)} {phrase} {generate_prose(9, -n)}"
                for n in range(2000)
            ]
        )
    )
    batch = fragments.split_into_fragments(texts, 50)
    [(hot_anchor, anchor_count)] = Counter(batch.anchor.tolist()).most_common(1)
    batch = fragments.FragmentBatch(
        *(column[batch.anchor == hot_anchor] for column in batch)
    )
    columns = {
        "hot": True,
        "windows": batch.windows,
        "content": fragments.get_fragment_bytes(texts, batch, 50),
    }
    hot_records = fragments.build_records(
        fragments.fragment_dtype(50), anchor_count, **columns
    )

    split_records = np.concatenate(
        list(fragments.split_hot_fragments(hot_records, 50, shards=100))
    )
    shard_sizes = np.bincount(split_records["shard"][~split_records["settled"]])
    assert anchor_count > 1000 and shard_sizes.max() < anchor_count / 4


def test_empty_input(spark):
    assert RepeatedSpanRemover().remove(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark):
    rows = load_sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(rows, 50)
    ]
    assert rows_of(
        queries.repeated_span_removal(spark, get_data_dir("sf0.001"))
    ) == sorted(expected)
