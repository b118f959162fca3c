"""Per-shard stochastic gradient descent (SGD) for the two biased matrix factorization models.

Each vector holds the latent factors followed by the bias.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import columns, split_into_batches, sort_table
from shelfrank.kernels.replicas import Shard

_BATCH_ROWS = 1024


class SGDConfig(NamedTuple):
    """SGD hyperparameters passed to each shard."""

    factors: int
    learning_rate: float
    regularization: float
    initial_spread: float
    seed: int


def _with_unit_bias(vectors: np.ndarray) -> np.ndarray:
    """Return a copy with the bias set to 1: the prediction's gradient w.r.t. the paired vector."""
    gradient = vectors.copy()
    gradient[:, -1] = 1
    return gradient


def fit_ratings(
    rows: pa.Table, epochs: range, descent: SGDConfig
) -> Iterator[pa.Table]:
    """Minimize the regularized squared error between the predictions and ``residual``."""
    shard = Shard(rows, descent.seed)
    users = shard.embeddings("user", descent.factors, descent.initial_spread, biases=1)
    items = shard.embeddings("item", descent.factors, descent.initial_spread, biases=1)
    user, item, target = columns(shard.examples, "user_id", "item_id", "residual")
    user = users.rows_of(user)
    item = items.rows_of(item)
    target = target.astype(np.float32)

    lr = descent.learning_rate
    decay = descent.learning_rate * descent.regularization
    for epoch in epochs:
        for batch in split_into_batches(
            shard.generator(epoch).permutation(len(target)), _BATCH_ROWS
        ):
            p = users.vectors[user[batch]]
            q = items.vectors[item[batch]]
            grad_p = _with_unit_bias(q)
            grad_q = _with_unit_bias(p)
            scaled_error = (
                lr * (target[batch] - np.vecdot(p, grad_p) - q[:, -1])[:, None]
            )
            effort = np.full(len(batch), lr + decay)
            users.move(user[batch], scaled_error * grad_p - decay * p, effort)
            items.move(item[batch], scaled_error * grad_q - decay * q, effort)
    yield users.changes()
    yield items.changes()


def fit_preferences(
    rows: pa.Table, epochs: range, descent: SGDConfig
) -> Iterator[pa.Table]:
    """Maximize the BPR objective, ``ln sigmoid(positive score - negative score)``.

    Negatives are resampled each epoch from the replicas of kind ``pool``. When a user's history is
    split, each split samples from its own range of ``spot``, where it knows all the user's
    positives. If the pool has no items in that range, it samples from the whole pool.
    """
    shard = Shard(rows, descent.seed)
    users = shard.embeddings("user", descent.factors, descent.initial_spread, biases=1)
    items = shard.embeddings(
        "item", descent.factors, descent.initial_spread, biases=1, guests="pool"
    )
    user, item, position, num_splits = columns(
        shard.examples, "user_id", "item_id", "spot", "pieces"
    )
    pool_item, pool_position = columns(
        sort_table(shard.addressed("pool"), "spot"), "id", "spot"
    )
    user = users.rows_of(user)
    item = items.rows_of(item)
    pool_item = items.rows_of(pool_item)
    seen_keys = np.sort((user << 32) | item)
    split = np.floor(position * num_splits)
    start, end = np.searchsorted(
        pool_position, [split / num_splits, (split + 1) / num_splits]
    )
    start, end = np.where(start < end, [start, end], [[0], [len(pool_item)]])

    lr = descent.learning_rate
    decay = descent.learning_rate * descent.regularization
    for epoch in epochs:
        rng = shard.generator(epoch)
        negatives = pool_item[rng.integers(start, end)]
        keys = (user << 32) | negatives
        unseen = np.flatnonzero(
            seen_keys.take(np.searchsorted(seen_keys, keys), mode="clip") != keys
        )
        for batch in split_into_batches(rng.permutation(unseen), _BATCH_ROWS):
            user_idx = user[batch]
            pos_idx = item[batch]
            neg_idx = negatives[batch]
            p = users.vectors[user_idx]
            q_pos = items.vectors[pos_idx]
            q_neg = items.vectors[neg_idx]
            grad_q, grad_p = _with_unit_bias(p), q_pos - q_neg
            error = 0.5 - 0.5 * np.tanh(0.5 * np.vecdot(grad_q, grad_p))
            grad_p[:, -1] = 0
            scaled_error = lr * error[:, None]
            effort = lr * error * (1 - error) + decay
            users.move(user_idx, scaled_error * grad_p - decay * p, effort)
            item_step = scaled_error * grad_q
            items.move(pos_idx, item_step - decay * q_pos, effort)
            items.move(neg_idx, -decay * q_neg - item_step, effort)
    yield users.changes()
    yield items.changes()
