"""Per-shard training for the neural scorer, and its forward pass for ranking.

The tower's weights are packed into fixed-width rows, so that they are shuffled and merged
like any embedding and no task ever holds the full tower from every shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import columns, split_into_batches, sort_table, to_matrix
from shelfrank.kernels.replicas import LocalReplicas, Shard
from shelfrank.kernels.scoring import top_k_per_row

_TOWER_ROW = 128
_EMBEDDING_INIT_SCALE = 0.01
_DECAY = 0.999
# An effort value large enough that merging replicas averages them.
_AVERAGED = 50
_FORWARD_ROWS = 512


class NetworkConfig(NamedTuple):
    """Network architecture and training hyperparameters passed to each shard."""

    embedding_dim: int
    hidden_dims: Sequence[int]
    learning_rate: float
    batch_size: int
    negatives: int
    seed: int

    def shapes(self) -> list[tuple[int, int]]:
        """Return each layer's shape as ``(fan_in + 1, fan_out)``, including the bias row."""
        widths = [2 * self.embedding_dim, *self.hidden_dims, 1]
        return [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(widths)]

    def layers(self, tower: np.ndarray) -> list[np.ndarray]:
        """Return views of the packed tower as one matrix per layer, with the bias as last row."""
        ends = np.cumsum([rows * cols for rows, cols in self.shapes()])
        chunks = np.split(tower.reshape(-1), ends)[:-1]
        return [
            chunk.reshape(shape)
            for chunk, shape in zip(chunks, self.shapes(), strict=True)
        ]

    def initial_tower(self) -> np.ndarray:
        """Return the initial packed tower weights, which are identical on every shard.

        With plain random initialization, a tower learns popularity and overfits before it learns
        to compare its inputs. The signs are therefore chosen so that it starts as a similarity
        function: even units respond to user + item and raise the logit, while odd units respond to
        user - item and lower it.
        """
        size = sum(rows * cols for rows, cols in self.shapes())
        tower = np.zeros((-(-size // _TOWER_ROW), _TOWER_ROW), dtype=np.float32)
        rng = np.random.default_rng(self.seed)
        for depth, layer in enumerate(self.layers(tower)):
            weights = rng.normal(0, np.sqrt(2 / len(layer)), layer[:-1].shape)
            in_signs, out_signs = ((-1) ** np.arange(units) for units in weights.shape)
            if depth == 0:
                weights[self.embedding_dim :] = (
                    weights[: self.embedding_dim] * out_signs
                )
            layer[:-1] = (
                np.abs(weights) * np.outer(in_signs, out_signs) if depth else weights
            )
        # Set the output bias to the prior log-odds, or every shard would shift the embeddings to fit it.
        self.layers(tower)[-1][-1] = -np.log(self.negatives)
        return tower


def forward(layers: Sequence[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return each layer's input, followed by the logits as one column."""
    activations = [inputs]
    for layer in layers:
        output = activations[-1] @ layer[:-1]
        output += layer[-1]
        activations.append(
            output if layer is layers[-1] else output.clip(0, np.inf, out=output)
        )
    return activations


def backward(
    layers: Sequence[np.ndarray],
    activations: Sequence[np.ndarray],
    errors: np.ndarray,
    into: Sequence[np.ndarray],
) -> np.ndarray:
    """Write the mean loss's layer gradients to `into` and return each logit's input gradient.

    `activations` are the layers' inputs, and `errors` the predicted probabilities minus the labels.
    """
    logit_grad = np.ones_like(errors)
    scaled_errors = errors / len(errors)
    for layer, layer_grad, activation in reversed(
        list(zip(layers, into, activations, strict=True))
    ):
        np.matmul(activation.T, logit_grad * scaled_errors, out=layer_grad[:-1])
        layer_grad[-1] = scaled_errors[:, 0] @ logit_grad
        logit_grad = np.dot(logit_grad, layer[:-1].T)
        if layer is not layers[0]:
            logit_grad *= (activation > 0).astype(logit_grad.dtype)
    return logit_grad


class _Adam:
    """Adam optimizer for one weight table. Its moments persist across epochs as replicas."""

    def __init__(
        self, shard: Shard, weights: LocalReplicas, rate: float, width: int
    ) -> None:
        kind = f"{weights.kind} moments"
        initial = shard.received(weights.ids, kind)
        initial = (
            np.zeros((len(weights.ids), width), np.float32)
            if initial is None
            else initial
        )
        self.weights = weights
        self.moments = LocalReplicas(shard.number, kind, weights.ids, initial)
        self.moments.effort += _AVERAGED
        self._rate = rate
        self._touched_at = np.zeros(len(initial))
        self._halves: list[np.ndarray] = []

    def descend(self, gradient: np.ndarray, step: int) -> None:
        """Apply a dense update to all weights."""
        # Arithmetic on separate arrays is twice as fast as on views of half of each row.
        self._halves = self._halves or [
            half.copy() for half in np.hsplit(self.moments.vectors, 2)
        ]
        first_moment, second_moment = self._halves
        # Keep the moments of dead units from decaying into subnormal numbers, which are very slow.
        gradient += 1e-15
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += (1 - _DECAY) * (gradient * gradient - second_moment)
        step_size = self._rate * (1 - _DECAY**step) ** 0.5 / (1 - 0.9**step)
        self.weights.vectors -= (
            step_size * first_moment / (np.sqrt(np.abs(second_moment)) + 1e-8)
        )
        self.weights.effort += 1

    def descend_rows(
        self, rows, logit_grads, errors, curvature, elapsed: float, step: float
    ) -> None:
        """Apply a sparse update to the embeddings in a batch, `elapsed` steps into the epoch.

        Each row has a single second moment, which is decayed lazily when the row is next updated.
        The update that momentum would spread over the following steps is applied at once.
        """
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        sq_norms = np.vecdot(logit_grads, logit_grads)
        mean_sq_grad = (
            np.bincount(inverse, sq_norms * (errors / len(rows)) ** 2)
            / logit_grads.shape[1]
        )
        second_moment = (
            self.catch_up(elapsed, unique_rows) + (1 - _DECAY) * mean_sq_grad
        )
        self.moments.vectors[unique_rows, 0] = second_moment
        step_size = (
            self._rate
            / len(rows)
            / (np.sqrt(second_moment / (1 - _DECAY**step)) + 1e-8)[inverse]
        )
        updates = logit_grads * (-step_size * errors).astype(np.float32)[:, None]
        self.weights.move(rows, updates, step_size * curvature * sq_norms)

    def catch_up(
        self, elapsed: float, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Decay the rows' second moments for the steps since their last update and return them."""
        self.moments.vectors[rows, 0] *= _DECAY ** (elapsed - self._touched_at[rows])
        self._touched_at[rows] = elapsed
        return np.abs(self.moments.vectors[rows, 0])

    def changes(self) -> Iterator[pa.Table]:
        """Yield this shard's updates for the weights and for their moments."""
        if self._halves:
            self.moments.vectors = np.hstack(self._halves)
        yield from (self.weights.changes(), self.moments.changes())


def train_epoch(
    rows: pa.Table,
    epoch: int,
    network: NetworkConfig,
    shards: int,
    measure_only: bool = False,
) -> Iterator[pa.Table]:
    """Evaluate the merged model from the previous epoch, then train for one epoch.

    The metrics are emitted as an extra vector of kind ``loss``, with the shard number as its id.
    It holds the total loss and example count of the training set, then those of the holdout set.
    """
    shard = Shard(rows, network.seed)
    width = network.embedding_dim
    users = shard.embeddings("user", width, _EMBEDDING_INIT_SCALE)
    items = shard.embeddings("item", width, _EMBEDDING_INIT_SCALE)
    initial = network.initial_tower()
    ids = np.arange(len(initial))
    tower = LocalReplicas(
        shard.number,
        "tower",
        ids,
        initial if epoch == 1 else shard.received(ids, "tower"),
    )
    layers = network.layers(tower.vectors)

    user, item, label, held_out = columns(
        shard.examples, "user_id", "item_id", "label", "held_out"
    )
    user, item, label = (
        users.rows_of(user),
        items.rows_of(item),
        label.astype(np.float32),
    )

    def forward_batch(batch: np.ndarray) -> list[np.ndarray]:
        inputs = users.vectors.take(user[batch], axis=0), items.vectors.take(
            item[batch], axis=0
        )
        return forward(layers, np.concatenate(inputs, axis=1))

    loss = np.empty(len(label))
    for batch in split_into_batches(np.arange(len(label)), _FORWARD_ROWS):
        logits = forward_batch(batch)[-1][:, 0]
        loss[batch] = np.logaddexp(0, logits) - label[batch] * logits
    totals = LocalReplicas(
        shard.number, "loss", np.array([shard.number]), np.zeros((1, 4))
    )
    totals.vectors.flat = [
        (loss[mask].sum(), mask.sum()) for mask in (~held_out, held_out)
    ]
    yield totals.changes()
    if measure_only:
        return

    user_opt, item_opt = (
        _Adam(shard, side, network.learning_rate, 1) for side in (users, items)
    )
    tower_opt = _Adam(shard, tower, network.learning_rate, 2 * _TOWER_ROW)
    gradient = np.zeros_like(initial)
    layer_gradients = network.layers(gradient)
    batches = split_into_batches(
        shard.generator(epoch).permutation(np.flatnonzero(~held_out)),
        network.batch_size,
    )
    for batch_num, batch in enumerate(batches, start=1):
        *activations, logits = forward_batch(batch)
        probs = 0.5 + 0.5 * np.tanh(0.5 * logits[:, 0])
        step = (epoch - 1) * len(batches) + batch_num
        errors = probs - label[batch]
        logit_grads = backward(
            layers, activations, errors[:, None], into=layer_gradients
        )
        tower_opt.descend(gradient, step)
        # Count steps across all shards, so that embedding moments decay as on a single shard.
        step_args = errors, probs * (1 - probs), shards * batch_num, shards * step
        user_opt.descend_rows(user[batch], logit_grads[:, :width], *step_args)
        item_opt.descend_rows(item[batch], logit_grads[:, width:], *step_args)
    for optimizer in (user_opt, item_opt):
        optimizer.catch_up(shards * len(batches))
    for optimizer in (user_opt, item_opt, tower_opt):
        yield from optimizer.changes()


def mean_losses(loss_vectors: Sequence[bytes]) -> tuple[float, float]:
    """Return the mean training and holdout loss. An empty set falls back to the other's loss."""
    totals = np.frombuffer(b"".join(sorted(loss_vectors)), "<f4").reshape(-1, 2, 2)
    means = [
        loss / count
        for loss, count in totals.sum(axis=0, dtype=np.float64).tolist()
        if count
    ]
    return means[0], means[-1]


def tile_best_candidates(
    tile: pa.Table, network: NetworkConfig, tower: np.ndarray, k: int
) -> Iterator[pa.Table]:
    """Yield each user's top `k` candidate pairs by logit, with the logit as ``score``.

    Besides the pairs, a tile holds one ``factors`` row for each of their users and items.
    """
    pairs = tile.select(["user_id", "item_id", "candidate_rank"]).drop_null()
    ids = columns(pairs, "user_id", "item_id")
    lookups = []
    for id_col, pair_ids in zip(("user_id", "item_id"), ids, strict=True):
        factor_rows = sort_table(tile.select([id_col, "factors"]).drop_null(), id_col)
        if not len(factor_rows):
            return
        known_ids = factor_rows[id_col].to_numpy()
        idx = np.searchsorted(known_ids, pair_ids).clip(max=len(known_ids) - 1)
        lookups.append(
            (to_matrix(factor_rows["factors"]), idx, known_ids[idx] == pair_ids)
        )

    matched = np.flatnonzero(lookups[0][2] & lookups[1][2])
    layers = network.layers(tower)
    scores = np.empty(len(pairs))
    for batch in split_into_batches(matched, _FORWARD_ROWS):
        inputs = np.hstack(
            [vectors[idx[batch]] for vectors, idx, _ in lookups], dtype=np.float64
        )
        scores[batch] = forward(layers, inputs)[-1][:, 0]
    top_idx = matched[
        top_k_per_row(ids[0][matched], ids[1][matched], scores[matched], k)[0]
    ]
    yield pairs.take(top_idx).append_column("score", pa.array(scores[top_idx]))


def _compute_user_terms(
    users: np.ndarray, layers: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the per-user logit term and, for each hidden layer, the negated per-user term."""
    first_layer, *later_layers = layers
    user_terms = users @ first_layer[: users.shape[1]] + first_layer[-1]
    thresholds = []
    for layer in later_layers:
        thresholds.append(-user_terms)
        user_terms = user_terms @ layer[:-1] + layer[-1]
    return user_terms, thresholds


def pair_logits(
    users: np.ndarray, items: np.ndarray, network: NetworkConfig, tower: np.ndarray
) -> np.ndarray:
    """Compute the logit of every user-item pair, for use as a `Scorer`.

    Each layer's output is split into a per-pair and a per-user term. Because
    ``relu(a + b) = max(a, -b) + b``, the user term needn't be added to every pair at each layer.
    """
    first_layer, *later_layers = layers = network.layers(tower)
    user_terms, thresholds = _compute_user_terms(users, layers)

    logits = np.empty((len(users), len(items)), dtype=user_terms.dtype)
    for start in range(0, len(items), _FORWARD_ROWS):
        chunk = slice(start, start + _FORWARD_ROWS)
        item_terms = items[chunk] @ first_layer[network.embedding_dim : -1]
        for row in range(len(users)):
            pair_terms = item_terms
            for layer, threshold in zip(later_layers, thresholds, strict=True):
                pair_terms = np.maximum(pair_terms, threshold[row]) @ layer[:-1]
            logits[row, chunk] = pair_terms[:, 0]
    return logits + user_terms


def compute_masked_logits(
    users: np.ndarray,
    items: np.ndarray,
    mask: np.ndarray,
    network: NetworkConfig,
    tower: np.ndarray,
) -> np.ndarray:
    """Compute `pair_logits` where `mask` is true, and fill the other cells with -inf."""
    first_layer, *later_layers = layers = network.layers(tower)
    user_terms, thresholds = _compute_user_terms(users, layers)
    item_mask = mask.any(axis=0)
    item_terms = items[item_mask] @ first_layer[network.embedding_dim : -1]
    item_idx = item_mask.cumsum() - 1

    logits = np.full(mask.shape, -np.inf, dtype=user_terms.dtype)
    for flat_idx in split_into_batches(np.flatnonzero(mask), _FORWARD_ROWS):
        row, column = np.divmod(flat_idx, len(items))
        pair_terms = item_terms.take(item_idx[column], axis=0)
        for layer, threshold in zip(later_layers, thresholds, strict=True):
            np.maximum(pair_terms, threshold.take(row, axis=0), out=pair_terms)
            pair_terms = pair_terms @ layer[:-1]
        logits[row, column] = pair_terms[:, 0] + user_terms[row, 0]
    return logits
