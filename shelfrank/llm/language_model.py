"""Score texts with a log-bilinear language model and a smoothed unigram baseline.

The network predicts word classes ("units"): each frequent word has a dedicated unit, and rarer
words share units by suffix. A word's probability is its unit's probability times its share of the
unit's counts. Every word in the corpus therefore has a probability, and these sum to 1 when one
unseen word per shared unit is included.

The full word counts stay in a distributed table. Tasks receive a bounded lexicon of the most
frequent words, which removes the hot keys from the join that looks up the remaining words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import (
    with_kernel_columns,
    map_batches,
    tree_sum,
    sanitized_text,
)
from shelfrank.llm.kernels.bilinear import (
    START_UNIT,
    Lexicon,
    LogBilinearNetwork,
    ending_units,
    tokenize_texts,
    windows,
)
from shelfrank.llm.kernels.text import (
    TextBatch,
    limit_batch_bytes,
    combine_counts,
    to_list_array,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import StagedTable, stage

_SMOOTHING = 0.1

# Each epoch trains on these slices of 16 hash buckets in order, averaging parameters across tasks
# after each. Early slices are small so that the replicas settle in the same basin before diverging.
_SLICES = (0, 1, 4, 16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `unit_mass` holds the total smoothed word count of each unit."""

    vocabulary: StagedTable
    lexicon: Lexicon
    unit_mass: np.ndarray
    network: LogBilinearNetwork
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each input row, regardless of its id. Null or empty text is a single end token.

        Output columns: ``doc_id``; ``n_tokens``; ``n_known`` (tokens seen in training);
        ``train_tokens``; and the text's log10 probability under the unigram baseline
        (``base_score``) and under the network (``score``).
        """
        lexicon = self.lexicon
        network = self.network
        parameters = self.parameters
        log_mass = np.log10(self.unit_mass)

        def score_batch(batch):
            tokens, offsets = tokenize_texts(TextBatch.of(batch["text"]))
            units, counts = lexicon.look_up(tokens)
            contexts = windows(units, offsets, network.context)
            log_probs = network.log_probabilities(parameters, contexts) / math.log(10)
            log_counts = np.log10(counts + _SMOOTHING) * (counts > 0)
            miss_indices = np.flatnonzero(counts == 0)
            return {
                "n_tokens": np.diff(offsets),
                "of_units": np.add.reduceat(log_probs - log_mass[units], offsets[:-1]),
                "of_listed": np.add.reduceat(log_counts, offsets[:-1]),
                "unlisted": to_list_array(
                    tokens.take(miss_indices), np.searchsorted(miss_indices, offsets)
                ),
            }

        schema = (
            "n_tokens long, of_units double, of_listed double, unlisted array<binary>"
        )
        partial_scores = with_kernel_columns(
            docs.select("doc_id", "text"), score_batch, schema
        ).drop("text")
        helper_cols = {
            "row": F.monotonically_increasing_id(),
            "n_unlisted": F.size("unlisted"),
        }
        partial_scores = stage(partial_scores.withColumns(helper_cols)).rows

        lexicon_misses = partial_scores.select(
            "row", F.explode("unlisted").alias("word")
        )
        rare_counts = lookup_join(
            lexicon_misses, self.vocabulary.rows.select("word", "count"), "word"
        )
        rare_scores = rare_counts.groupBy("row").agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + _SMOOTHING)).alias("of_rare"),
        )
        n_unseen = F.col("n_unlisted") - F.col("n_rare")
        log_count_sum = (
            F.col("of_listed") + F.col("of_rare") + n_unseen * math.log10(_SMOOTHING)
        )
        train_tokens = self.vocabulary.measured["tokens"] or 0
        total_mass = train_tokens + _SMOOTHING * (self.vocabulary.count + 1)
        return (
            partial_scores.join(rare_scores, "row", "left")
            .fillna(0, ["n_rare", "of_rare"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - n_unseen).alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (log_count_sum - F.col("n_tokens") * math.log10(total_mass)).alias(
                    "base_score"
                ),
                (log_count_sum + F.col("of_units")).alias("score"),
            )
        )


@dataclass(frozen=True)
class LogBilinearTrainer:
    """Trains a log-bilinear language model.

    The `own_units` most frequent words each get a dedicated unit, and the rest share
    `ending_units` suffix units; scoring time grows with their sum. `listed_words` caps the size of
    the lexicon sent to every task and does not affect scores.
    """

    own_units: int = 383
    ending_units: int = 128
    context: int = 3
    dimensions: int = 32
    noise_samples: int = 16
    learning_rate: float = 0.02
    epochs: int = 1
    listed_words: int = 400_000
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.own_units + self.ending_units >= 1 << 16
            or self.listed_words < self.own_units
        ):
            raise ValueError(
                "There can be 65,535 units, and listed_words must cover own_units"
            )

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Build the vocabulary from all rows, then train on every token once per epoch.

        Tokens are whitespace-separated words with A-Z lowercased, plus one end token per text. On
        empty input, every word is unseen and all shared units are equally likely.
        """
        texts = docs.select(sanitized_text())
        vocabulary = self._count(texts)
        lexicon = self._most_frequent(vocabulary.rows)
        head_lexicon = Lexicon(
            pa.concat_arrays([lexicon.words[: self.own_units]]),
            lexicon.counts[: self.own_units],
            lexicon.units[: self.own_units],
            self.ending_units,
        )
        mass = self._unit_mass(vocabulary.rows, head_lexicon)
        network = LogBilinearNetwork(len(mass), self.context, self.dimensions)
        noise_probs = mass / mass.sum()
        parameters = network.initial(noise_probs, self.seed)
        for epoch in range(self.epochs):
            bucket = F.pmod(
                F.xxhash64(F.lit(self.seed + epoch), "text"), F.lit(_SLICES[-1])
            )
            for start, end in pairwise(_SLICES):
                step = epoch * _SLICES[-1] + end
                slice_df = texts.filter(bucket.between(start, end - 1))
                parameters = self._train(
                    slice_df, head_lexicon, network, parameters, noise_probs, step
                )
        return LanguageModel(vocabulary, lexicon, mass, network, parameters)

    def _count(self, texts: DataFrame) -> StagedTable:
        num_suffix_units = self.ending_units

        def count_batch(batch):
            tokens, _ = tokenize_texts(TextBatch.of(batch["text"]))
            return pa.table(tokens.value_counts().flatten(), ["word", "count"])

        def count_partition(batches):
            for counts in combine_counts(map(count_batch, limit_batch_bytes(batches))):
                suffix_units = pa.array(ending_units(counts["word"], num_suffix_units))
                yield counts.append_column("ending", suffix_units)

        partial_counts = map_batches(
            texts, count_partition, "word binary, ending int, count long"
        )
        word_counts = partial_counts.groupBy("word", "ending").agg(
            F.sum("count").alias("count")
        )
        return stage(word_counts, tokens=F.sum("count"))

    def _most_frequent(self, vocabulary: DataFrame) -> Lexicon:
        # N tokens yield fewer than sqrt(2 N) distinct word counts. Deriving a count threshold from
        # their histogram first saves every task from sending a full local top-k list.
        histogram = vocabulary.groupBy("count").agg(F.count("*").alias("words"))
        histogram = (
            histogram.orderBy(F.desc("count")).limit(self.listed_words).toArrow()
        )
        start_ranks = (
            np.cumsum(histogram["words"].to_numpy()) - histogram["words"].to_numpy()
        )
        min_count = int(
            histogram["count"]
            .to_numpy()[start_ranks < self.listed_words]
            .min(initial=1 << 62)
        )
        candidates = vocabulary.filter(F.col("count") >= min_count).orderBy(
            F.desc("count"), "word"
        )
        top_words = candidates.limit(self.listed_words).toArrow()
        units = top_words["ending"].to_numpy().copy()
        units[: self.own_units] = (1 + self.ending_units + np.arange(len(units)))[
            : self.own_units
        ]
        words = top_words["word"].cast(pa.large_binary()).combine_chunks()
        return Lexicon(words, top_words["count"].to_numpy(), units, self.ending_units)

    def _unit_mass(self, vocabulary: DataFrame, head_lexicon: Lexicon) -> np.ndarray:
        mass = np.full(1 + self.ending_units + len(head_lexicon.words), _SMOOTHING)
        # No token maps to the start unit; it only needs a nonzero mass to avoid log(0).
        mass[START_UNIT] = 1e-9
        suffix_totals = vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*"))
        for suffix_unit, n_tokens, n_words in suffix_totals.collect():
            mass[suffix_unit] += n_tokens + _SMOOTHING * n_words
        np.subtract.at(
            mass,
            ending_units(head_lexicon.words, self.ending_units),
            head_lexicon.counts + _SMOOTHING,
        )
        mass[head_lexicon.units] = head_lexicon.counts + _SMOOTHING
        return mass

    def _train(
        self, texts: DataFrame, lexicon, network, parameters, noise_probs, step: int
    ) -> np.ndarray:
        """Train one replica per partition and average the parameters, weighted by token count."""
        num_samples = self.noise_samples
        learning_rate = self.learning_rate * step**-0.25
        seed = self.seed

        def build_windows(batch):
            tokens, offsets = tokenize_texts(TextBatch.of(batch["text"]))
            return windows(lexicon.look_up(tokens)[0], offsets, network.context)

        def train_partition(batches):
            task_seed = (seed, step, TaskContext.get().partitionId())
            contexts = map(build_windows, limit_batch_bytes(batches))
            trained, n_tokens = network.train(
                parameters, contexts, noise_probs, num_samples, learning_rate, task_seed
            )
            return np.append(trained, 1.0) * n_tokens

        weighted_sum = tree_sum(texts, train_partition, network.size + 1)
        return (
            (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
            if weighted_sum[-1]
            else parameters
        )
