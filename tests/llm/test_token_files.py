"""Test token files against the reference tokenizer."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfrank.llm import queries
from shelfrank.llm.kernels import byte_pairs
from shelfrank.llm.token_files import TokenFileLayout, write_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    load_sample_rows,
)
from tests.support import get_data_dir, get_final_plan, rows_of


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.get_tokenizer_path(queries.BYTE_BPE_FILE)


def encode_with_reference_tokenizer(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_WORDS", 300)
    tokenizer_path = queries.get_tokenizer_path(name)
    rng = random.Random(1)
    fragments = [*"   \n\tab1.,!#'é中😀\0\x1c\x85\xa0 　", "'s", "ll", "<|endoftext|>"]
    encoder = byte_pairs.CachingEncoder(Path(tokenizer_path).read_text())
    for batch_size in (1500, 1, 1500):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        assert encoder.encode(
            pa.array(texts)
        ).to_pylist() == encode_with_reference_tokenizer(tokenizer_path, texts)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_sort_order_parquet_layout_and_partial_reads(
    spark, tmp_path, tokenizer_file, encoding, stored_as
):
    rows = [(n, generate_prose(100, n)) for n in range(600)] + [
        (700, generate_prose(40_000, 1)),
        *EDGE_CASE_ROWS,
    ]
    layout = TokenFileLayout(
        encoding, row_group_bytes=60_000, page_bytes=4_000, page_rows=16
    )
    token_files = write_tokens(
        documents(spark, rows), str(tmp_path), tokenizer_file, 2, layout
    )

    actual = token_files.documents().orderBy("start").collect()
    expected = encode_with_reference_tokenizer(
        tokenizer_file, [text for _, text in rows]
    )
    assert sorted(repr((row.doc_id, row.token_ids)) for row in actual) == sorted(
        repr((row[0], [*ids, 2])) for row, ids in zip(rows, expected, strict=True)
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    largest_file = max(
        tmp_path.glob("documents/*.parquet"), key=lambda file: file.stat().st_size
    )
    footer = pq.read_metadata(largest_file)
    ids_column = footer.row_group(0).column(footer.num_columns - 1)
    assert (
        footer.num_row_groups > 1
        and ids_column.has_offset_index
        and stored_as in str(ids_column.encodings)
    )
    assert footer.row_group(0).column(0).has_column_index

    all_tokens = [token for row in actual for token in row.token_ids]
    for start, end in [
        (0, 1),
        (1234, 5678),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (50, 50),
    ]:
        segments = token_files.token_range(start, end).orderBy("start").collect()
        assert [
            token for segment in segments for token in segment.token_ids
        ] == all_tokens[start:end]
    plan = get_final_plan(
        token_files.documents().filter("doc_id = 7").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_handles_empty_input(spark, tmp_path, tokenizer_file):
    token_files = write_tokens(documents(spark, []), str(tmp_path), tokenizer_file, 2)
    assert (
        token_files.documents().collect()
        == token_files.token_range(0, 9).collect()
        == []
    )


def test_query_matches_reference_on_sample_corpus(spark, tokenizer_file):
    doc_ids, texts = zip(
        *sorted(load_sample_rows("documents", "doc_id", "text")), strict=True
    )
    token_arrays = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(tokenizer_file, texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_arrays), initial=0),
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert rows_of(queries.token_file_contents(spark, get_data_dir("sf0.001"))) == list(
        expected
    )
