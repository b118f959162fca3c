"""Tokenization, unit (vocabulary ID) lookup and a log-bilinear language model over units."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels.text import (
    TextBatch,
    to_binary_array,
    block_slices,
    mix64,
    factorize_strings,
    expand_ranges,
    rows_to_binary,
    run_start_mask,
)

# Padding unit for context positions before the first token of a text.
START_UNIT = 0

_TOKENS_PER_STEP = 4096
_TOKENS_PER_NOISE_SAMPLE = 64
_SCORING_BATCH_CELLS = 1 << 17


def tokenize_texts(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Return ASCII-lowercased word tokens and per-text offsets. An empty token ends each text."""
    words = texts.lower().words()
    word_batch = TextBatch.of(words.values)
    boundaries = np.insert(
        word_batch.offsets, words.offsets[1:], word_batch.offsets[words.offsets[1:]]
    )
    return to_binary_array(word_batch.data, boundaries), words.offsets + np.arange(
        texts.size + 1
    )


def ending_units(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash each word's last two bytes to a unit from 1 to `num_buckets`."""
    word_batch = TextBatch.of(words)
    data = np.append(word_batch.bytes, [0, 0])
    ends = word_batch.offsets[1:]
    lengths = np.diff(word_batch.offsets)
    suffixes = data[ends - 1] * (lengths > 0) + 256 * data[ends - 2] * (lengths > 1)
    return (1 + mix64(suffixes) % np.uint64(num_buckets)).astype(np.int32)


class Lexicon(NamedTuple):
    """The most frequent words with their counts and units. Other words are hashed by suffix."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray
    endings: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and count. Out-of-vocabulary tokens have a count of 0."""
        codes, uniques = factorize_strings(tokens)
        units = ending_units(uniques, self.endings)
        counts = np.zeros(len(uniques), np.int64)
        indices = pc.index_in(self.words, uniques).fill_null(-1).to_numpy()
        matched = np.flatnonzero(indices >= 0)
        units[indices[matched]], counts[indices[matched]] = (
            self.units[matched],
            self.counts[matched],
        )
        return units[codes], counts[codes]


def windows(units: np.ndarray, offsets: np.ndarray, context_size: int) -> np.ndarray:
    """Return one row per token: its unit, then the preceding tokens' units, nearest first."""
    positions = expand_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    columns = [
        np.where(positions >= lag, np.roll(units, lag), START_UNIT)
        for lag in range(context_size + 1)
    ]
    return np.stack(columns, axis=1).astype(np.uint16)


def _sum_by_unit(units: np.ndarray, rows: np.ndarray, num_units: int) -> np.ndarray:
    order = np.argsort(units, kind="stable")
    starts = np.flatnonzero(run_start_mask(units[order]))
    sums = np.zeros((num_units, rows.shape[1]), np.float32)
    sums[units[order[starts]]] = np.add.reduceat(rows.take(order, axis=0), starts)
    return sums


@dataclass(frozen=True)
class LogBilinearNetwork:
    """Log-bilinear language model that predicts a unit from the preceding units.

    score(u | context) = (sum_j inputs[context[j]] @ mixing[j]) @ outputs[u] + bias[u]
    """

    units: int
    context: int
    dimensions: int

    @property
    def size(self) -> int:
        """The length of the flat parameter vector."""
        return (
            self.units * (2 * self.dimensions + 1) + self.context * self.dimensions**2
        )

    def parts(self, params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split `params` into views of the input and output embeddings, bias and mixing matrices."""
        table_size = self.units * self.dimensions
        dim = self.dimensions
        inputs, outputs, bias, mixing = np.split(
            params, [table_size, 2 * table_size, 2 * table_size + self.units]
        )
        inputs = inputs.reshape(-1, dim)
        outputs = outputs.reshape(-1, dim)
        return inputs, outputs, bias, mixing.reshape(-1, dim, dim)

    def initial(self, noise: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the `noise` distribution for every context."""
        params = np.random.default_rng(seed).normal(0, self.dimensions**-0.5, self.size)
        _, outputs, bias, _ = self.parts(params)
        outputs[:], bias[:] = 0, np.log(noise)
        return params.astype(np.float32)

    def log_probabilities(self, params: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each window's target, normalised over all units."""
        inputs, outputs, bias, mixing = self.parts(params)
        tables = inputs @ mixing
        exp_bias = np.exp(bias)
        scores = bias[rows[:, 0]].astype(np.float64)
        for block in block_slices(len(rows), _TOKENS_PER_STEP):
            target_vectors = outputs.take(rows[block, 0], axis=0)
            scores[block] += np.einsum(
                "ij,ij->i", _predict(tables, rows[block]), target_vectors
            )
        context_ids = factorize_strings(rows_to_binary(rows[:, 1:]))[0]
        context_rows = rows.compress(
            run_start_mask(np.maximum.accumulate(context_ids)), axis=0
        )
        log_normalizers = [
            _log_normalizer(outputs, exp_bias, _predict(tables, context_rows[block]))
            for block in block_slices(
                len(context_rows), 1 + _SCORING_BATCH_CELLS // self.units
            )
        ]
        return scores - np.concatenate(log_normalizers)[context_ids]

    def gradient(
        self, params, rows: np.ndarray, noise_ids: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean noise-contrastive estimation loss (Mnih and Teh, 2012).

        The windows are split into equal-sized groups. Each group shares one row of `noise_ids`,
        the sampled noise units.
        """
        inputs, outputs, bias, mixing = self.parts(params)
        logit_offset = bias - np.log(noise_ids.shape[1] * noise).astype(np.float32)
        target_ids = rows[:, 0]
        predicted = _predict(inputs @ mixing, rows)
        grouped = predicted.reshape(len(noise_ids), -1, self.dimensions)
        target_vectors = outputs.take(target_ids, axis=0)
        noise_vectors = outputs[noise_ids]

        target_error = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors)
                + logit_offset[target_ids]
            )
            - 1
        )
        noise_error = _sigmoid(
            noise_vectors @ grouped.mT + logit_offset[noise_ids][:, :, None]
        )
        hidden_grad = (noise_error.mT @ noise_vectors).reshape(
            target_vectors.shape
        ) + target_error[:, None] * target_vectors
        output_ids = np.concatenate([target_ids, noise_ids.ravel()])
        output_grads = np.vstack(
            [
                target_error[:, None] * predicted,
                (noise_error @ grouped).reshape(noise_ids.size, -1),
            ]
        )
        table_grads = np.stack(
            [_sum_by_unit(units, hidden_grad, self.units) for units in rows.T[1:]]
        )
        grads = (
            (table_grads @ mixing.mT).sum(axis=0),
            _sum_by_unit(output_ids, output_grads, self.units),
            np.bincount(
                output_ids, np.append(target_error, noise_error.sum(axis=2)), self.units
            ),
            inputs.T @ table_grads,
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=np.float32) / len(
            rows
        )

    def train(
        self,
        params: np.ndarray,
        batches: Iterable[np.ndarray],
        noise: np.ndarray,
        num_noise_samples: int,
        rate: float,
        seed: tuple[int, ...],
    ) -> tuple[np.ndarray, int]:
        """Run one epoch of Adam over batches of windows. Return the parameters and token count."""
        params = params.copy()
        rng = np.random.default_rng(seed)
        noise_cdf = np.cumsum(noise)[:-1]
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        step = 0
        num_tokens = 0
        for rows in batches:
            rows, num_tokens = rows.take(
                rng.permutation(len(rows)), axis=0
            ), num_tokens + len(rows)
            for start in range(0, len(rows), _TOKENS_PER_STEP):
                minibatch = rows[start : start + _TOKENS_PER_STEP]
                step = step + 1
                num_groups = np.gcd(
                    len(minibatch), _TOKENS_PER_STEP // _TOKENS_PER_NOISE_SAMPLE
                )
                noise_ids = np.searchsorted(
                    noise_cdf, rng.random((num_groups, num_noise_samples))
                )
                gradient = self.gradient(
                    params, minibatch, noise_ids.astype(np.uint16), noise
                )
                # Weight a partial final minibatch in proportion to its token count.
                gradient *= len(minibatch) / _TOKENS_PER_STEP
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                params -= (
                    rate
                    * bias_correction
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-6)
                )
        return params, num_tokens


def _predict(tables: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return sum(
        table.take(units, axis=0)
        for table, units in zip(tables, rows.T[1:], strict=True)
    )


def _log_normalizer(
    outputs: np.ndarray, exp_bias: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    """Return ln(sum(exp_bias * exp(outputs @ p))) for each row p of `predicted`.

    Noise-contrastive training keeps the sum near 1, so the slower, numerically stable
    log-sum-exp is only a fallback for overflow or underflow.
    """
    scores = outputs @ predicted.T
    with np.errstate(over="ignore", divide="ignore"):
        log_sums = np.log(exp_bias @ np.exp(scores, out=scores))
    if np.isfinite(log_sums).all():
        return log_sums
    return np.logaddexp.reduce(predicted @ outputs.T + np.log(exp_bias), axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
