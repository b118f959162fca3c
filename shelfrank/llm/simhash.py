"""Near-duplicate detection with SimHash, using binary tries for the similarity join.

Fingerprints are deduplicated first, then bucketed into tries so that any two within the maximum
Hamming distance share at least one trie: when split into b blocks, they match on at least
b - distance of them. Tasks self-join each trie and emit spanning edges rather than all pairs, and
Spark computes the connected components of those edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.components import find_connected_components
from shelfrank.llm.frames import (
    with_kernel_columns,
    map_batches,
    row_key,
    get_shuffle_partitions,
    unique_column_name,
)
from shelfrank.llm.kernels.hamming import fingerprints, find_spanning_edges
from shelfrank.llm.kernels.text import TextBatch
from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import StagedTable, stage

_TASK_ROWS = 250_000
_SMALLEST_SLICE = 256


@dataclass(frozen=True)
class SimHash:
    """Links documents whose fingerprints differ in at most `max_distance` bits.

    A fingerprint is the bitwise majority of the XXH64 hashes of all shingles of `shingle_words`
    words, with A-Z lowercased. A shorter text is a single shingle. A null or blank text has
    fingerprint 0 and is matched like any other. `trie_size`, the target number of fingerprints per
    trie, trades shuffle volume against trie traversal cost and never affects the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    trie_size: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "shingle_words must be positive and max_distance from 0 to 63"
            )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add ``fingerprint``, the SimHash as a signed 64-bit integer."""
        shingle_words = self.shingle_words
        seed = self.seed

        def compute_fingerprints(batch):
            return {
                "fingerprint": fingerprints(
                    TextBatch.of(batch["text"]), shingle_words, seed
                )
            }

        return with_kernel_columns(docs, compute_fingerprints, "fingerprint long")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row. The component
        id is the smallest id in the connected component, and is null only if all its ids are.
        """
        fingerprint_df = self._stored_fingerprints(docs)
        component_id = F.when(~F.col("first.unnumbered"), F.col("first.id")).alias(
            "component_id"
        )
        return lookup_join(
            fingerprint_df, self._firsts(fingerprint_df), "fingerprint"
        ).select("doc_id", "fingerprint", component_id)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, ordering null ids last.

        Rows with the same id and text are deduplicated to a single row.
        """
        key_col = unique_column_name(docs, "_key")
        row_number_col = unique_column_name(docs, "_copy")
        representatives = self._firsts(self._stored_fingerprints(docs)).filter(
            "is_first"
        )
        dedup_window = Window.partitionBy(key_col).orderBy(
            F.xxhash64(F.struct(docs["*"]).cast("string"))
        )
        return (
            docs.withColumn(key_col, row_key())
            .withColumn(row_number_col, F.row_number().over(dedup_window))
            .filter(F.col(row_number_col) == 1)
            .join(
                representatives.select(F.col("first").alias(key_col)),
                key_col,
                "left_semi",
            )
            .drop(key_col, row_number_col)
        )

    def links(self, distinct_fingerprints: StagedTable) -> DataFrame:
        """Return edges (``node``, ``parent``) spanning the components of distinct fingerprints."""
        masks = self._masks(distinct_fingerprints.count)
        trie_keys = [
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
            for mask in masks
        ]
        entries = distinct_fingerprints.rows.select(
            "fingerprint", F.explode(F.array(*trie_keys)).alias("trie")
        )
        num_rows = distinct_fingerprints.count * len(masks)
        num_tasks = max(
            get_shuffle_partitions(entries.sparkSession), -(-num_rows // _TASK_ROWS)
        )
        max_distance = self.max_distance

        def self_join_tries(batches):
            table = pa.Table.from_batches(batches)
            node, parent = find_spanning_edges(
                table["trie"].to_numpy(), table["fingerprint"].to_numpy(), max_distance
            )
            yield {"node": node, "parent": parent}

        split_entries = _split_large_tries(
            entries, max(_SMALLEST_SLICE, num_rows // num_tasks)
        )
        return map_batches(
            split_entries.repartition(num_tasks, "trie"),
            self_join_tries,
            "node long, parent long",
        )

    def _stored_fingerprints(self, docs: DataFrame) -> DataFrame:
        fingerprint_df = self.fingerprint(docs.select("doc_id", "text"))
        return stage(
            fingerprint_df.select("doc_id", "fingerprint", row_key().alias("key"))
        ).rows

    def _firsts(self, fingerprint_df: DataFrame) -> DataFrame:
        """Return, per distinct ``fingerprint``, the smallest row key in its component (``first``)
        and whether that row has this fingerprint (``is_first``)."""
        distinct_fingerprints = stage(
            fingerprint_df.groupBy("fingerprint").agg(F.min("key").alias("own"))
        )
        roots = find_connected_components(
            self.links(distinct_fingerprints)
        ).withColumnRenamed("node", "fingerprint")
        with_roots = distinct_fingerprints.rows.join(
            roots, "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
        min_keys = with_roots.groupBy("root").agg(F.min("own").alias("first"))
        return lookup_join(with_roots, min_keys, "root").select(
            "fingerprint", "first", (F.col("own") == F.col("first")).alias("is_first")
        )

    def _masks(self, count: int) -> list[int]:
        """Return bit masks such that any two near-duplicate fingerprints match under at least one."""
        num_blocks = self.max_distance + 1
        while (
            num_blocks < 64
            and count >> 64 * (num_blocks - self.max_distance) // num_blocks
            > self.trie_size
        ):
            num_blocks += 1
        block_masks = [
            (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
            for i in range(num_blocks)
        ]
        unsigned_masks = map(
            sum, combinations(block_masks, num_blocks - self.max_distance)
        )
        return [mask - (mask >> 63 << 64) for mask in unsigned_masks]


def _split_large_tries(entries: DataFrame, slice_size: int) -> DataFrame:
    """Split each oversized trie into slices and replace it with one trie per pair of slices."""
    slice_counts = entries.groupBy("trie").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    with_slice_counts = lookup_join(
        entries, stage(slice_counts.filter("slices > 2")).rows, "trie", "left"
    )
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    other_slice_ids = F.array_remove(
        F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), slice_id
    )
    slice_pairs = with_slice_counts.select(
        "*", slice_id.alias("own"), F.explode_outer(other_slice_ids).alias("other")
    )
    pair_key = F.xxhash64("trie", F.least("own", "other"), F.greatest("own", "other"))
    return slice_pairs.select("fingerprint", pair_key.alias("trie"))
