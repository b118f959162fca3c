"""Document quality classifier: a linear SVM on Naive Bayes features (Wang and Manning, 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import (
    with_kernel_columns,
    broadcast_if_small,
    tree_sum,
    sanitized_text,
)
from shelfrank.llm.kernels.characters import get_char_class_table
from shelfrank.llm.kernels.ngrams import (
    NUM_FEATURES,
    dual_coordinate_descent,
    extract_binary_features,
    scale_features,
    to_sparse_rows,
)
from shelfrank.llm.kernels.text import (
    TextBatch,
    limit_batch_bytes,
    offsets_to_segment_ids,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import stage

# Chosen so that a document on the SVM's margin scores 0.95 or 0.05.
_SIGMOID_SCALE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and SVM weights. The last weight is the intercept."""

    ratios: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score in [0, 1] based only on the text. Scores of 0.5 or more predict label 1.

        Null or empty text is scored from the intercept alone.
        """
        ratios = self.ratios
        weights = self.weights
        char_class_table = get_char_class_table()

        def score_batch(batch):
            features, offsets = extract_binary_features(
                TextBatch.of(batch["text"]), char_class_table
            )
            terms = weights[features] * scale_features(features, offsets, ratios)
            margin = (
                np.bincount(offsets_to_segment_ids(offsets), terms, len(batch))
                + weights[-1]
            )
            return {output_col: (1 + np.tanh(_SIGMOID_SCALE * margin / 2)) / 2}

        return with_kernel_columns(docs, score_batch, f"{output_col} double")


@dataclass(frozen=True)
class QualityClassifier:
    """Trains an NBSVM quality model.

    Log-count ratios are computed over all labelled documents. Features that occur in fewer than
    `min_documents` of them are ignored, since they would only overfit the labels. The SVM also uses
    all labelled documents: they are hash-partitioned into shards of at most roughly `max_fit_rows`
    documents and `max_fit_bytes` of text, and the per-shard solutions are averaged, weighted by
    document count.
    """

    smoothing: float = 1.0
    min_documents: int = 3
    cost: float = 1.0
    max_epochs: int = 50
    max_fit_rows: int = 20_000
    max_fit_bytes: int = 32 << 20
    seed: int = 42

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> QualityModel:
        """Train on the documents whose ``doc_id`` has a `label_col` value of 0 or 1 in `labels`.

        Null ids, other label values and ids with conflicting labels are excluded. With no training
        examples, every text scores 0.5; with a single class, every text is predicted as that class.
        """
        valid_labels = (
            labels.filter(F.col(label_col).isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg(label_col).alias("label"))
            .filter(F.col("label").isin(0, 1))
        )
        staged_labels = stage(
            valid_labels.withColumn("label", F.col("label").cast("int"))
        )
        texts = docs.select("doc_id", sanitized_text())
        examples = lookup_join(
            texts, broadcast_if_small(staged_labels.rows, staged_labels.count), "doc_id"
        ).select(
            F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("draw"),
            "label",
            "text",
        )
        char_class_table = get_char_class_table()
        ratios = self._log_count_ratios(examples, char_class_table)
        solver_args = self.cost, self.max_epochs, self.seed

        def fit_shard(batches):
            rows, targets = [], []
            for batch in limit_batch_bytes(batches):
                rows += to_sparse_rows(
                    *extract_binary_features(
                        TextBatch.of(batch["text"]), char_class_table
                    ),
                    ratios,
                )
                targets += batch["label"].to_pylist()
            weights = dual_coordinate_descent(
                rows, 2 * np.array(targets) - 1, *solver_args
            )
            return len(rows) * np.append(weights, 1.0)

        weighted_sum = tree_sum(self._shards(examples), fit_shard, NUM_FEATURES + 2)
        staged_labels.discard()
        return QualityModel(
            ratios, (weighted_sum[:-1] / max(weighted_sum[-1], 1)).astype(np.float32)
        )

    def _log_count_ratios(
        self, examples: DataFrame, char_class_table: np.ndarray
    ) -> np.ndarray:
        def count_partition(batches):
            counts = np.zeros(2 * NUM_FEATURES)
            for batch in limit_batch_bytes(batches):
                features, offsets = extract_binary_features(
                    TextBatch.of(batch["text"]), char_class_table
                )
                targets = batch["label"].to_numpy()[offsets_to_segment_ids(offsets)]
                np.add.at(counts, targets * NUM_FEATURES + features, 1.0)
            return counts

        counts = tree_sum(examples, count_partition, 2, NUM_FEATURES)
        is_frequent = counts.sum(axis=0) >= self.min_documents
        ratios = np.zeros(NUM_FEATURES, np.float32)
        if counts[:, is_frequent].any(axis=1).all():
            neg_counts, pos_counts = counts[:, is_frequent] + self.smoothing
            ratios[is_frequent] = np.log(pos_counts / pos_counts.sum()) - np.log(
                neg_counts / neg_counts.sum()
            )
        return ratios

    def _shards(self, examples: DataFrame) -> DataFrame:
        """Deduplicate the examples and split them into deterministic, sorted partitions."""
        sizes = examples.select("draw", F.octet_length("text").alias("size")).distinct()
        num_rows, total_bytes = sizes.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        num_shards = math.ceil(
            max(1, num_rows / self.max_fit_rows, total_bytes / self.max_fit_bytes)
        )
        sharded = examples.withColumn(
            "shard", F.pmod("draw", F.lit(num_shards)).cast("int")
        )
        return (
            sharded.repartitionById(num_shards, "shard")
            .distinct()
            .sortWithinPartitions("draw")
        )
