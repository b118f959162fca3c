"""Store token ids in Parquet files, laid out so that a trainer can read only the range it needs.

A token folder contains two tables. ``documents`` has one file per shard and one row per document,
sorted by id, with the token ids in a list column. ``shards`` holds each shard's start offset in the
global token stream; it is written last, so its presence marks the folder as complete. Row group
and page sizes are bounded, and because rows are sorted, the page indexes prune a filter on ids or
token positions down to a few pages.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.frames import with_kernel_columns, map_batches, sanitized_text
from shelfrank.llm.kernels.byte_pairs import CachingEncoder
from shelfrank.llm.kernels.text import (
    limit_batch_bytes,
    to_list_array,
    unpack_list_array,
)

_DOCUMENT_SCHEMA = (
    "doc_id long, shard int, offset long, end_offset long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long, shard_tokens long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, row group and page settings. A document is never split across pages."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; use 'dictionary' or 'delta'"
            )

    def options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. Writer v2 delta-encodes non-dictionary integers."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2" if self.encoding == "delta" else "v1",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a token folder written by `write_tokens`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` skip pages, and ``token_ids`` is only read if the query uses it.
        """
        return self._placed(self._stored())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens at positions [`start`, `end`), with one row per overlapping document:
        ``doc_id``, the ``start`` of the overlapping slice, and its ``token_ids``."""
        shard_start = F.col("shard_start")
        bounds = F.struct("shard", "shard_start")
        shards = self._shards().filter(
            (shard_start < end) & (shard_start + F.col("shard_tokens") > start)
        )
        first, last = shards.agg(F.min(bounds), F.max(bounds)).first()
        if first is None or start >= end:
            return self.documents().drop("n_tokens").limit(0)
        shard, offset = F.col("shard"), F.col("offset")
        overlapping_docs = self._stored().filter(
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (F.col("end_offset") > start - first.shard_start)
            )
            & ((shard < last.shard) | (offset < end - last.shard_start))
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        )
        token_slice = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return self._placed(overlapping_docs).select(
            "doc_id", slice_start.alias("start"), token_slice.alias("token_ids")
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            f"{self.folder}/documents"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _placed(self, df: DataFrame) -> DataFrame:
        # The shard index is safe to broadcast: it has one narrow row per write task.
        return df.join(F.broadcast(self._shards()), "shard").select(
            "doc_id",
            (F.col("shard_start") + F.col("offset")).alias("start"),
            (F.col("end_offset") - F.col("offset")).alias("n_tokens"),
            "token_ids",
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Tokenize each text, append `end_id`, and write the tokens to a new `folder`, sorted by id.

    `tokenizer_file` is a JSON file from the `tokenizers` library; it only needs to exist on the
    driver. A null or empty text produces only `end_id`. Every row is written: null ids sort last,
    and rows with the same id are ordered by a hash of their text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_shard(batches):
        encoder = CachingEncoder(tokenizer_json)
        tokens_written = 0
        for batch in limit_batch_bytes(batches):
            ids, offsets = unpack_list_array(encoder.encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "end_offset": tokens_written + offsets[1:],
                "token_ids": to_list_array(ids, offsets),
            }
            tokens_written += len(ids)
        pa.default_memory_pool().release_unused()

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("digest")]
    sharded_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitized_text())
        .withColumn("digest", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
    )
    encoded = map_batches(sharded_docs, encode_shard, _DOCUMENT_SCHEMA)
    encoded.write.options(**layout.options()).parquet(f"{folder}/documents")

    written_docs = docs.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(
        f"{folder}/documents"
    )
    shard_sizes = written_docs.groupBy("shard").agg(
        F.max("end_offset").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_index = shard_sizes.select(
        "shard", shard_start.alias("shard_start"), "shard_tokens"
    )
    shard_index.write.parquet(f"{folder}/shards")
    return TokenFiles(docs.sparkSession, folder)


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``: the CRC-32 of ``token_ids`` as little-endian 32-bit integers."""

    def compute_checksums(batch):
        ids, offsets = unpack_list_array(batch["token_ids"])
        ids = ids.astype("<u4")
        return {
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)
            ]
        }

    return with_kernel_columns(
        tokens, compute_checksums, "ids_crc32 long", F.col("token_ids")
    )
