"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfrank.llm.frames import with_kernel_columns, sanitized_text
from shelfrank.llm.kernels.merges import Vocabulary
from shelfrank.llm.kernels.text import TextBatch, to_list_array, unpack_list_array

# Detects unsupported models: unigram models and models that normalise input encode it differently.
_PROBE_TEXT = " Unbelievably,  the ﬁrst\tinternationalisation 2024 ①\n"


class SentencePieceCodec:
    """Encodes and decodes with a BPE model that has byte fallback and doesn't normalise text.

    `model_file` is only needed on the driver. Other model types are rejected because they are
    lossy or have no merges to drop.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            model.id_to_piece(piece_id): (piece_id, model.get_score(piece_id))
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._vocabulary = Vocabulary(pieces, byte_ids, len(model))
        ids, _ = self._vocabulary.encode(
            TextBatch.of(pa.array([_PROBE_TEXT])), np.zeros(1, np.int64), 0
        )
        if not all(map(model.is_byte, byte_ids)) or ids.tolist() != model.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{model_file} is not a lossless BPE model with byte fallback"
            )

    def encode(
        self, docs: DataFrame, dropout: float = 0.1, seed: int = 42
    ) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the text).

        Candidate merges are processed by highest score, then leftmost position. Each is skipped
        with probability `dropout`, based on a hash of `seed`, ``doc_id``, its position and its two
        pieces. Task retries and duplicate rows therefore produce the same ids, while a different
        seed produces a different segmentation. A null id is hashed like any other key; null or
        empty text produces no ids.

        With a dropout of 0 the ids match SentencePiece's, except that a literal U+2581 is encoded
        as bytes to distinguish it from a space.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be between 0 and 1")
        vocabulary = self._vocabulary

        def encode_batch(batch):
            ids, offsets = vocabulary.encode(
                TextBatch.of(batch["text"]), batch["key"].to_numpy(), dropout
            )
            original = batch["text"].cast(pa.large_binary())
            return {
                "token_ids": to_list_array(ids, offsets),
                "n_tokens": np.diff(offsets),
                "lossless": pc.equal(vocabulary.decode(ids, offsets), original),
            }

        dropout_key = F.xxhash64(
            F.lit(seed).cast("long"), F.col("doc_id").cast("long")
        ).alias("key")
        schema = "token_ids array<int>, n_tokens long, lossless boolean"
        return with_kernel_columns(
            docs, encode_batch, schema, sanitized_text(), dropout_key
        )

    def decode(self, tokens: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``text`` column.

        Null arrays, null ids and control ids decode to an empty string. Invalid UTF-8 bytes become
        U+FFFD, and an out-of-vocabulary id raises an error.
        """
        vocabulary = self._vocabulary

        def decode_batch(batch):
            return {"text": vocabulary.decode(*unpack_list_array(batch["ids"]))}

        decoded = with_kernel_columns(
            tokens,
            decode_batch,
            "text binary",
            F.array_compact("token_ids").alias("ids"),
        )
        return decoded.withColumn("text", sanitized_text())
