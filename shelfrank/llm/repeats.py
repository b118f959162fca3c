"""Remove substrings that already occur in an earlier document, using suffix arrays.

A single suffix array over the corpus would have to be built on one machine. Instead, texts are
split into overlapping fragments that are sharded by content, so that identical windows land in the
same shard, and each shard is sorted independently; see `kernels.fragments` and `kernels.suffixes`.

1. Shuffle only the fragment anchors to find those that occur in at least two documents. No other
   fragment can contain a duplicate, so this filters out most of the corpus.
2. Shuffle the remaining fragments, sort each shard's suffixes, and extract the duplicate spans.
3. Group the spans by document and remove them.

Before both shuffles, a map-side combine resolves local matches and partitions them by document.
A passage shared by a third of the corpus thus reaches its shard once per chunk, not once per copy.
To limit skew, the windows around an anchor that step 1 flags as hot are spread over all shards.
Hashes are only used to partition fragments; matching compares the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import (
    with_kernel_columns,
    map_batches,
    unique_column_name,
    sanitized_text,
)
from shelfrank.llm.kernels import fragments
from shelfrank.llm.kernels.fragments import hash_partition
from shelfrank.llm.kernels.suffixes import MAX_DEPTH
from shelfrank.llm.kernels.text import (
    TextBatch,
    limit_batch_bytes,
    unpack_list_array,
    offsets_to_segment_ids,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import StagedTable, releasing_shuffles, stage

# Cap on the hot anchors sent to tasks. Any anchor past it has under a millionth of all fragments.
_MAX_HOT_ANCHORS = 1 << 20

_RESULT_SCHEMA = """n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>,
    kept_bytes binary"""


@dataclass(frozen=True)
class RepeatedSpanRemover:
    """Removes every window of `min_bytes` bytes that also occurs in a document with a smaller id.

    The other settings control task sizing and never affect the result: `text_per_task` is the bytes
    of text whose anchors one task compares, `fragments_per_shard` is the target shard size,
    `memory_budget` is the size in bytes above which each array or queue of a shard's sort spills
    to disk, and `hot_uses` is the occurrence count at which an anchor is treated as a hot key.
    """

    min_bytes: int = 50
    text_per_task: int = 12 << 20
    fragments_per_shard: int = 100_000
    memory_budget: int = 32 << 20
    hot_uses: int = 10_000

    def __post_init__(self) -> None:
        if not 8 <= self.min_bytes <= MAX_DEPTH:
            raise ValueError(f"min_bytes must be from 8 to {MAX_DEPTH}")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Add ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and the ``kept_bytes``.

        Duplicates are detected on the UTF-8 bytes of the original input, so a span boundary may
        split a character. Text repeated within one id is kept, even across rows sharing that id.
        Rows with a null id cannot be ordered, so they are left intact and do not affect other rows.
        """
        texts = docs.select(F.col("doc_id").cast("long"), sanitized_text()).dropna(
            subset="doc_id"
        )
        with releasing_shuffles(docs.sparkSession):
            candidates = self._shared_fragments(texts)
            spans = stage(self._repeated_spans(texts, candidates))
        candidates.discard()

        def remove_batch_spans(batch):
            return fragments.remove_spans(
                TextBatch.of(batch["text"]), *unpack_list_array(batch["spans"])
            )

        digest_col = unique_column_name(docs, "_digest")
        spans_col = unique_column_name(docs, "_spans")
        keyed = docs.withColumn(digest_col, F.hash(sanitized_text()))
        joined = lookup_join(
            keyed,
            spans.rows.toDF("doc_id", digest_col, spans_col),
            ["doc_id", digest_col],
            "left",
        )
        cleaned = with_kernel_columns(
            joined,
            remove_batch_spans,
            _RESULT_SCHEMA,
            sanitized_text(),
            F.col(spans_col).alias("spans"),
        )
        return cleaned.drop(digest_col, spans_col)

    def _shared_fragments(self, texts: DataFrame) -> StagedTable:
        """Return, per ``doc_id``, the ``numbers`` of fragments whose anchor is in another document.

        Rows flagged ``is_hot`` instead hold a hot anchor in ``doc_id`` and its occurrence count in
        ``numbers``.
        """
        window_size = self.min_bytes
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
        num_tasks = _compute_num_tasks(texts, total_bytes, self.text_per_task)
        hot_threshold = self.hot_uses

        def extract_anchors(batch):
            fragment_batch = fragments.split_into_fragments(
                TextBatch.of(batch["text"]), window_size
            )
            doc_ids = batch["doc_id"].to_numpy()[fragment_batch.owner]
            columns = {
                "anchor": fragment_batch.anchor,
                "doc_id": doc_ids,
                "number": fragment_batch.number,
            }
            return fragments.build_records(
                fragments.ANCHOR_DTYPE, len(doc_ids), **columns, uses=1
            ).tobytes()

        def partition_anchors(batches):
            for chunk in fragments.iter_record_chunks(
                map(extract_anchors, limit_batch_bytes(batches)), fragments.ANCHOR_DTYPE
            ):
                fragments.mark_shared_anchors(chunk)
                route_by_anchor = (chunk["uses"] > 0) | ~chunk["shared"]
                partition_key = np.where(
                    route_by_anchor, chunk["anchor"], chunk["doc_id"].view(np.uint64)
                )
                yield fragments.pack_by_partition(
                    chunk, hash_partition(partition_key, num_tasks)
                )

        def find_shared_anchors(batches):
            anchors = np.frombuffer(
                bytearray().join(fragments.unpack_records(batches)),
                fragments.ANCHOR_DTYPE,
            )
            fragments.mark_shared_anchors(anchors)
            shared = anchors.compress(anchors["shared"])
            columns = {"doc_id": shared["doc_id"], "value": shared["number"]}
            yield fragments.build_records(
                fragments.FINDING_DTYPE, len(shared), **columns
            ).tobytes()
            hot = shared.compress(shared["uses"] >= hot_threshold)
            columns = {"doc_id": hot["anchor"].view(np.int64), "value": hot["uses"]}
            yield fragments.build_records(
                fragments.FINDING_DTYPE, len(hot), **columns, digest=1
            ).tobytes()

        matches = _shuffle_and_process(
            texts, partition_anchors, find_shared_anchors, num_tasks
        )
        candidates = matches.selectExpr(
            "doc_id", "values AS numbers", "digest = 1 AS is_hot"
        )
        return stage(candidates, fragments=F.sum(F.size("numbers")))

    def _repeated_spans(self, texts: DataFrame, candidates: StagedTable) -> DataFrame:
        """Return the packed spans to remove for each ``doc_id`` and text ``digest``."""
        window_size = self.min_bytes
        memory_budget = self.memory_budget
        num_shards = _compute_num_tasks(
            texts, candidates.measured["fragments"], self.fragments_per_shard
        )
        record_dtype = fragments.fragment_dtype(window_size)
        top_anchors = (
            candidates.rows.where("is_hot")
            .orderBy(F.desc("numbers"))
            .limit(_MAX_HOT_ANCHORS)
        )
        hot_anchors = pd.Index(
            top_anchors.select("doc_id").toArrow()["doc_id"].to_numpy().view(np.uint64)
        )

        def extract_fragments(batch):
            text_batch, (numbers, offsets) = TextBatch.of(
                batch["text"]
            ), unpack_list_array(batch["numbers"])
            fragment_batch = fragments.split_into_fragments(text_batch, window_size)
            is_candidate = np.isin(
                fragment_batch.owner << 32 | fragment_batch.number,
                offsets_to_segment_ids(offsets) << 32 | numbers,
            )
            fragment_batch = fragments.FragmentBatch(
                *(column[is_candidate] for column in fragment_batch)
            )
            return fragments.build_records(
                record_dtype,
                len(fragment_batch.owner),
                doc_id=batch["doc_id"].to_numpy()[fragment_batch.owner],
                digest=batch["digest"].to_numpy()[fragment_batch.owner],
                start=fragment_batch.position
                - text_batch.offsets[fragment_batch.owner],
                windows=fragment_batch.windows,
                hot=hot_anchors.get_indexer(fragment_batch.anchor) >= 0,
                shard=hash_partition(fragment_batch.anchor, num_shards),
                content=fragments.get_fragment_bytes(
                    text_batch, fragment_batch, window_size
                ),
            ).tobytes()

        def partition_fragments(batches):
            for chunk in fragments.iter_record_chunks(
                map(extract_fragments, limit_batch_bytes(batches)), record_dtype
            ):
                fragments.combine_duplicate_fragments(chunk)
                for part in fragments.split_hot_fragments(
                    chunk, window_size, num_shards
                ):
                    doc_shard = hash_partition(part["doc_id"], num_shards)
                    yield fragments.pack_by_partition(
                        part, np.where(part["settled"], doc_shard, part["shard"])
                    )

        def find_shard_duplicates(batches):
            chunks = fragments.iter_record_chunks(
                fragments.unpack_records(batches), record_dtype
            )
            return fragments.find_duplicate_spans(chunks, window_size, memory_budget)

        candidate_docs = lookup_join(
            texts, candidates.rows.where("NOT is_hot"), "doc_id"
        )
        return _shuffle_and_process(
            candidate_docs.withColumn("digest", F.hash("text")),
            partition_fragments,
            find_shard_duplicates,
            num_shards,
        )


def _shuffle_and_process(
    df: DataFrame, map_fn: Callable, reduce_fn: Callable, num_tasks: int
) -> DataFrame:
    """Shuffle the packed records from `map_fn` to `reduce_fn`, then group the results by document.

    A record's target partition depends on the other records in its chunk. Sorting first keeps the
    partitioning deterministic if a task is retried after some reducers have read its first attempt.
    """

    def reduce_and_partition(batches):
        for chunk in fragments.iter_record_chunks(
            reduce_fn(batches), fragments.FINDING_DTYPE
        ):
            yield fragments.pack_by_partition(
                chunk, hash_partition(chunk["doc_id"], num_tasks)
            )

    df = df.sortWithinPartitions("doc_id", F.hash("text"))
    for kernel in (map_fn, reduce_and_partition):
        df = map_batches(df, kernel, "task int, records binary").repartitionById(
            num_tasks, "task"
        )
    return map_batches(
        df, fragments.per_document, "doc_id long, digest int, values array<long>"
    )


def _compute_num_tasks(
    df: DataFrame, total_size: int | None, size_per_task: int
) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-(total_size or 0) // size_per_task),
    )
