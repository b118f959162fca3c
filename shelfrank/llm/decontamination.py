"""Detect copied or paraphrased benchmark items in documents using latent semantic retrieval.

All texts are chunked into overlapping passages and weighted by TF-IDF, using frequencies from the
whole corpus. A randomised SVD (Halko, Martinsson and Tropp, 2011), with matrix products summed over
Spark partitions, produces a latent space. Every document passage is projected into that space and
compared with the benchmark passages by cosine similarity. The words around each candidate are then
verified against the item itself, so a false candidate costs time but does not flag the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import (
    ROW_KEY_TYPE,
    map_batches,
    row_key,
    tree_sum,
    unique_column_name,
    sanitized_text,
)
from shelfrank.llm.kernels.characters import get_case_folding_table
from shelfrank.llm.kernels.passages import (
    NUM_BUCKETS,
    Passages,
    LatentSpace,
    lcs_length,
    update_passage_frequencies,
    terms_of,
    compute_tfidf_norms,
    matched_weight_fraction,
)
from shelfrank.llm.kernels.text import TextBatch, limit_batch_bytes, lengths_to_offsets
from shelfrank.operators.frames import create_local_df, union_all
from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import stage

_CONTAMINATION_SCHEMA = (
    f"key {ROW_KEY_TYPE}, item_id long, subsequence_share double, answer_found boolean"
)
_OVERSAMPLING = 16
# Tokenise about this many bytes at a time so that the per-character arrays fit in the CPU cache.
_CHUNKING_BATCH_BYTES = 64 << 10


class BenchmarkItem(NamedTuple):
    """A benchmark item's terms, with IDF weights for its text and for its answer."""

    item_id: int | None
    terms: list[int]
    weights: dict[int, float]
    answer: dict[int, float]


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for confirming that the words around a candidate match a benchmark item.

    The words must cover `min_weight_share` of the item's IDF weight, which rules out matches on
    common words alone. A copy must also contain `copy_share` of the item's words as a common
    subsequence. A paraphrase needs only `paraphrase_share`, but must also cover `answer_share` of
    the answer's weight, in any order.
    """

    min_weight_share: float = 0.5
    copy_share: float = 0.7
    paraphrase_share: float = 0.4
    answer_share: float = 0.7

    def check(
        self, item: BenchmarkItem, window: list[int]
    ) -> tuple[float, bool] | None:
        """Return the subsequence share and whether the answer was found, or None if no match."""
        window_terms = set(window)
        if matched_weight_fraction(item.weights, window_terms) < self.min_weight_share:
            return None
        lcs_share = lcs_length(item.terms, window) / len(item.terms)
        answer_found = (
            matched_weight_fraction(item.answer, window_terms) >= self.answer_share
        )
        is_match = lcs_share >= (
            self.paraphrase_share if answer_found else self.copy_share
        )
        return (lcs_share, answer_found) if is_match else None


@dataclass(frozen=True)
class Decontaminator:
    """Flag or drop documents that contain benchmark items.

    A passage is a candidate if its cosine similarity reaches `cosine_share` of an exact copy's.
    The latent space has `rank` dimensions and is fitted on the benchmark passages and all corpus
    passages, with the corpus weighted `corpus_weight` times as much as the benchmark. Each of the
    `power_iterations` takes one pass over the corpus. The benchmark is split into blocks of about
    `block_bytes`, each with its own space, so recall does not depend on benchmark size. Each corpus
    pass handles `blocks_per_pass` blocks, which bounds the task size without affecting the result.
    Items shorter than `min_item_words` words are ignored because they can match by chance.
    """

    passage_words: int = 32
    rank: int = 192
    power_iterations: int = 1
    corpus_weight: float = 0.25
    cosine_share: float = 0.35
    block_bytes: int = 128 << 10
    blocks_per_pass: int = 8
    min_item_words: int = 6
    evidence: MatchCriteria = MatchCriteria()
    seed: int = 42

    def __post_init__(self) -> None:
        if self.block_bytes < 1 or self.blocks_per_pass < 1:
            raise ValueError("block_bytes and blocks_per_pass must be positive")

    def flag(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Add ``contaminated``, the sorted ``item_ids``, and the highest ``subsequence_share``.

        `benchmark_df` has ``item_id``, ``text`` and optionally ``answer``, which defaults to the
        last quarter of the item. Null and empty texts never match, on either side. An item with a
        null id flags documents but is omitted from ``item_ids``, and duplicate items are listed
        once. Rows are keyed by both id and text, so null and duplicate ids are safe.
        """
        key_col = unique_column_name(docs_df, "_key")
        matches_col = unique_column_name(docs_df, "_found")
        item_ids = F.sort_array(F.collect_set("item_id")).alias("items")
        summary = F.struct(item_ids, F.max("subsequence_share").alias("share"))
        summary_df = (
            self._leaks(docs_df, benchmark_df)
            .groupBy("key")
            .agg(summary)
            .toDF(key_col, matches_col)
        )
        columns = {
            "contaminated": F.col(matches_col).isNotNull(),
            "item_ids": F.coalesce(F.col(matches_col)["items"], F.array()),
            "subsequence_share": F.coalesce(F.col(matches_col)["share"], F.lit(0.0)),
        }
        joined_df = lookup_join(
            docs_df.withColumn(key_col, row_key()), summary_df, key_col, "left"
        )
        return joined_df.withColumns(columns).drop(key_col, matches_col)

    def drop_contaminated(
        self, docs_df: DataFrame, benchmark_df: DataFrame
    ) -> DataFrame:
        """Drop the rows that `flag` would mark as contaminated, leaving the rest unchanged."""
        key_col = unique_column_name(docs_df, "_key")
        contaminated_df = self._leaks(docs_df, benchmark_df).select(
            F.col("key").alias(key_col)
        )
        return lookup_join(
            docs_df.withColumn(key_col, row_key()),
            contaminated_df,
            key_col,
            "left_anti",
        ).drop(key_col)

    def _leaks(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        texts = docs_df.select(row_key().alias("key"), sanitized_text())
        answer = F.col("answer") if "answer" in benchmark_df.columns else F.lit(None)
        columns = (
            F.col("item_id").cast("long"),
            sanitized_text(),
            answer.cast("string").alias("answer"),
        )
        staged_items = stage(
            benchmark_df.select(*columns).distinct(), size=F.sum(F.octet_length("text"))
        )
        num_blocks = -(-(staged_items.measured["size"] or 0) // self.block_bytes)
        chunker = _PassageChunker(get_case_folding_table(), self.passage_words)
        corpus_stats = _compute_corpus_stats(texts, chunker)

        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        tables = (
            staged_items.rows.where(block_id == i).toArrow() for i in range(num_blocks)
        )
        item_blocks = (
            self._items(table.sort_by("text"), chunker, corpus_stats.idf)
            for table in tables
        )

        match_dfs = [create_local_df(docs_df.sparkSession, [], _CONTAMINATION_SCHEMA)]
        pending_blocks = filter(None, item_blocks)
        while blocks := list(islice(pending_blocks, self.blocks_per_pass)):
            fitted = zip(
                blocks, self._fit(blocks, texts, chunker, corpus_stats), strict=True
            )
            indexes = [
                self._index(block, space, chunker, corpus_stats)
                for block, space in fitted
            ]
            match_dfs.append(
                stage(_search(texts, indexes, chunker, self.evidence)).rows
            )
        staged_items.discard()
        return union_all(match_dfs)

    def _items(
        self, block: pa.Table, cutter: _PassageChunker, idf: np.ndarray
    ) -> list[BenchmarkItem]:
        def tokenize_column(name: str) -> list[list[int]]:
            terms, offsets = cutter.terms(block[name].combine_chunks())
            return [terms[start:end].tolist() for start, end in pairwise(offsets)]

        def get_idf_weights(terms: list[int]) -> dict[int, float]:
            return {term: float(idf[term & NUM_BUCKETS - 1]) for term in terms}

        rows = zip(
            block["item_id"].to_pylist(),
            tokenize_column("text"),
            tokenize_column("answer"),
            strict=True,
        )
        return [
            BenchmarkItem(
                item_id,
                terms,
                get_idf_weights(terms),
                get_idf_weights(answer or terms[-max(4, len(terms) // 4) :]),
            )
            for item_id, terms, answer in rows
            if len(terms) >= max(self.min_item_words, 1)
        ]

    def _fit(
        self,
        blocks: list[list[BenchmarkItem]],
        texts: DataFrame,
        cutter: _PassageChunker,
        corpus_stats: _CorpusStats,
    ) -> list[LatentSpace]:
        """Compute the passage matrix's top right singular vectors over each block's vocabulary.

        Power iteration starts from the block's own passages, which carry most of the weight.
        """
        block_passages = [cutter.of_items(items) for items in blocks]
        spaces = [self._random_space(items, corpus_stats) for items in blocks]
        products = [
            space.gram_product(passages)
            for space, passages in zip(spaces, block_passages, strict=True)
        ]
        for iteration in range(1 + max(self.power_iterations, 1)):
            for i, passages in enumerate(block_passages):
                spaces[i] = spaces[i]._replace(
                    basis=np.float32(np.linalg.qr(products[i])[0])
                )
                products[i] = spaces[i].gram_product(passages)
            for i, product in enumerate(
                _compute_gram_products(texts, spaces, cutter) if iteration else []
            ):
                num_passages = len(block_passages[i].first)
                products[i] += (
                    self.corpus_weight
                    * num_passages
                    / max(corpus_stats.passages, num_passages)
                    * product
                )
        return list(map(self._leading_axes, spaces, products))

    def _random_space(
        self, items: list[BenchmarkItem], corpus_stats: _CorpusStats
    ) -> LatentSpace:
        vocabulary = pd.Index(
            sorted({term for item in items for term in item.terms}), np.int64
        )
        shape = len(vocabulary), min(self.rank + _OVERSAMPLING, len(vocabulary))
        return LatentSpace(
            vocabulary,
            corpus_stats.idf,
            np.random.default_rng(self.seed).normal(size=shape),
        )

    def _leading_axes(self, space: LatentSpace, product: np.ndarray) -> LatentSpace:
        """Extract the top components from `product` by the Nystrom method, avoiding another pass."""
        eigenvalues, eigenvectors = np.linalg.eigh(space.basis.T @ product)
        is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
        factor = product @ (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        )
        components = np.linalg.svd(factor, full_matrices=False)[0]
        return space._replace(
            basis=components[:, : self.rank].astype(np.float32, order="C")
        )

    def _index(
        self,
        items: list[BenchmarkItem],
        space: LatentSpace,
        cutter: _PassageChunker,
        corpus_stats: _CorpusStats,
    ) -> _BenchmarkIndex:
        query_passages = cutter.of_items(items)
        queries = space.project(query_passages.rows())
        query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1e-6)
        # Lower the threshold for short or low-IDF passages, as surrounding words dilute their copies.
        norm_ratios = np.minimum(
            1,
            compute_tfidf_norms(query_passages.rows(), space.idf)
            / corpus_stats.usual_length,
        )
        thresholds = self.cosine_share * query_norms * norm_ratios
        return _BenchmarkIndex(
            items, query_passages, space, queries / query_norms[:, None], thresholds
        )


def _compute_gram_products(
    texts: DataFrame, spaces: list[LatentSpace], cutter: _PassageChunker
) -> list[np.ndarray]:
    """Compute each space's `gram_product` over all passages in one pass, chunking each text once."""
    end_offsets = np.cumsum([space.basis.size for space in spaces])

    def sum_gram_products(batches):
        total = np.zeros(end_offsets[-1])
        for batch in limit_batch_bytes(batches):
            passages = cutter.passages(batch["text"])
            for space, product in zip(
                spaces, np.split(total, end_offsets[:-1]), strict=True
            ):
                product += space.gram_product(passages).ravel()
        return total

    totals = np.split(
        tree_sum(texts.select("text"), sum_gram_products, end_offsets[-1]),
        end_offsets[:-1],
    )
    return [
        total.reshape(space.basis.shape)
        for total, space in zip(totals, spaces, strict=True)
    ]


class _BenchmarkIndex(NamedTuple):
    """Search index for one benchmark block: its passages, their unit vectors in the latent space,
    and each passage's cosine similarity threshold for candidates."""

    items: list[BenchmarkItem]
    wanted: Passages
    space: LatentSpace
    queries: np.ndarray
    floors: np.ndarray

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated term offset of the item within the text)."""
        for passage_idx, query_idx in self.space.search(
            passages, self.queries, self.floors
        ):
            start = passages.start[passage_idx] - self.wanted.start[query_idx]
            yield int(passages.owner[passage_idx]), int(
                self.wanted.owner[query_idx]
            ), int(start)


def _search(
    texts: DataFrame,
    indexes: list[_BenchmarkIndex],
    cutter: _PassageChunker,
    evidence: MatchCriteria,
) -> DataFrame:
    """Find matches against all `indexes` in one pass, reading and chunking each text once."""

    def verify_candidates(index, passages, terms, offsets):
        best_matches = {}
        for row, item_idx, start in index.candidates(passages):
            item = index.items[item_idx]
            doc_terms = terms[offsets[row] : offsets[row + 1]]
            padding = cutter.size + len(item.terms) // 2
            window = doc_terms[
                max(0, start - padding) : max(0, start + len(item.terms) + padding)
            ]
            if result := evidence.check(item, window.tolist()):
                best_matches[row, item_idx] = max(
                    result, best_matches.get((row, item_idx), result)
                )
        return best_matches

    def search_partition(batches):
        for batch in limit_batch_bytes(batches):
            terms, offsets = cutter.terms(batch["text"])
            passages = Passages.of(terms, offsets, cutter.size)
            for index in indexes:
                matches = verify_candidates(index, passages, terms, offsets)
                yield {
                    "key": batch["key"].take(
                        pa.array([row for row, _ in matches], pa.int64())
                    ),
                    "item_id": [
                        index.items[item_idx].item_id for _, item_idx in matches
                    ],
                    "subsequence_share": [
                        lcs_share for lcs_share, _ in matches.values()
                    ],
                    "answer_found": [
                        answer_found for _, answer_found in matches.values()
                    ],
                }

    return map_batches(texts, search_partition, _CONTAMINATION_SCHEMA)


class _PassageChunker(NamedTuple):
    """Tokenise and chunk documents and benchmark items with the same settings."""

    folding: np.ndarray
    size: int

    def terms(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = [
            batch["text"]
            for batch in limit_batch_bytes(
                [pa.record_batch({"text": column})], _CHUNKING_BATCH_BYTES
            )
        ]
        tokenized = [
            terms_of(TextBatch.of(batch), self.folding) for batch in batches or [column]
        ]
        lengths = np.concatenate([np.diff(offsets) for _, offsets in tokenized])
        return np.concatenate([terms for terms, _ in tokenized]), lengths_to_offsets(
            lengths
        )

    def passages(self, column: pa.Array) -> Passages:
        return Passages.of(*self.terms(column), self.size)

    def of_items(self, items: list[BenchmarkItem]) -> Passages:
        offsets = np.cumsum([0, *(len(item.terms) for item in items)])
        return Passages.of(
            np.concatenate([item.terms for item in items]), offsets, self.size
        )


class _CorpusStats(NamedTuple):
    """Passage count, IDF per term hash bucket, and the typical norm of a passage's TF-IDF vector."""

    passages: int
    idf: np.ndarray
    usual_length: float


def _compute_corpus_stats(texts: DataFrame, cutter: _PassageChunker) -> _CorpusStats:
    def count_frequencies(batches):
        counts = np.zeros(NUM_BUCKETS + 1, np.int64)
        for batch in limit_batch_bytes(batches):
            update_passage_frequencies(cutter.passages(batch["text"]).rows(), counts)
        return counts

    counts = tree_sum(texts.select("text"), count_frequencies, NUM_BUCKETS + 1)
    frequencies = counts[:-1]
    num_passages = counts[-1]
    idf = np.log((1 + num_passages) / (1 + frequencies)) + 1
    typical_norm = np.sqrt(frequencies @ idf**2 / max(num_passages, 1))
    return _CorpusStats(
        int(num_passages), idf.astype(np.float32), max(1.0, float(typical_norm))
    )
