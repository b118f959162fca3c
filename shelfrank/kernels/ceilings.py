"""Upper bounds on a tower's logits, used to prune pairs that can't be in a user's top k.

Items are grouped into bands, and each user takes one forward pass per band, paired with the band's
mean item. Any other item in the band shifts a unit's pre-activation `z` by some `d`, whose
magnitude has a per-item bound that holds for all users. If `r` is the band's largest such bound
and `t` is ``z / r`` clipped to [-1, 1], then ``relu(z + d) - relu(z)`` lies

- above the tangent, ``(z > 0) * d``, and
- below the chords to ``z - r`` and ``z + r``, ``(1 + t) / 2 * d + (1 - |t|) / 2 * |d|``.

Using chords for the units that raise the logit and tangents for the others gives an upper bound
that is linear in the item's vector and shift bounds. Checking a pair therefore costs one dot
product, or none if the item is too close to the mean to reach the threshold. The bounds hold for
any weights; only the amount of pruning depends on them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from shelfrank.kernels.network import NetworkConfig, compute_masked_logits, pair_logits
from shelfrank.kernels.scoring import (
    ScoredBlock,
    norm_upper_bounds,
    batch_by_descending_norm,
)

# This many top-ranked items are scored for every user without pruning. Bands then double in size.
_FIRST_BAND_ITEMS = 64
_MAX_BAND_ITEMS = 16_384
_ITEMS_PER_STEP = 512


class ItemBand:
    """A band of items as feature vectors, whose dot product with user weights bounds the logit."""

    def __init__(self, items: np.ndarray, layers: Sequence[np.ndarray]) -> None:
        self._layers, self._width = layers, items.shape[1]
        item_weights = layers[0][self._width : -1]
        mean = items.mean(axis=0)
        shifts = (items - mean) @ item_weights
        up = np.maximum(shifts, 0)
        down = np.maximum(-shifts, 0)
        shift_bounds = [np.abs(shifts)]
        for layer in layers[1:-1]:
            w_pos = np.maximum(layer[:-1], 0)
            w_neg = np.maximum(-layer[:-1], 0)
            up, down = up @ w_pos + down @ w_neg, down @ w_pos + up @ w_neg
            shift_bounds.append(np.maximum(up, down))

        self._centre = mean @ item_weights + layers[0][-1]
        self._radii = [np.maximum(bound.max(axis=0), 1e-20) for bound in shift_bounds]
        features = np.hstack([*reversed(shift_bounds), items - mean])
        self._usual = features.mean(axis=0)
        features -= self._usual
        self.steps = batch_by_descending_norm(features, _ITEMS_PER_STEP)

        # Rounding error is a small fraction of what the logit would be if no terms cancelled.
        gain, constant = np.ones(1, np.float32), 0
        for layer in reversed(layers):
            gain, constant = (
                np.abs(layer[:-1]) @ gain,
                constant + np.abs(layer[-1]) @ gain,
            )
        rtol = 4 * np.finfo(np.float32).eps * sum(map(len, layers))
        self._user_slack = rtol * gain[: self._width]
        self._slack = rtol * (
            constant + np.abs(items).max(axis=0) @ gain[self._width :]
        )

    def weigh(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-user offsets and weights with ``logit <= offset + weights @ features``."""
        first_layer, *later_layers = self._layers
        preactivations = [users @ first_layer[: self._width] + self._centre]
        for layer in later_layers:
            preactivations.append(
                np.maximum(preactivations[-1], 0) @ layer[:-1] + layer[-1]
            )
        logits = preactivations.pop()

        slope, bound_weights = np.ones_like(logits), []
        for layer, z, radius in reversed(
            list(zip(later_layers, preactivations, self._radii, strict=True))
        ):
            slope = np.dot(slope, layer[:-1].T)
            half_pos_slope = np.maximum(slope, 0) / 2
            t = (z / radius).clip(-1, 1)
            bound_weights.append(half_pos_slope * (1 - np.abs(t)))
            slope = half_pos_slope * (1 + t) + np.minimum(slope, 0) * (z > 0)
        weights = np.hstack([*bound_weights, slope @ first_layer[self._width : -1].T])
        tolerance = np.abs(users) @ self._user_slack + self._slack
        return logits[:, 0] + weights @ self._usual + tolerance, weights


class LogitPruner:
    """A `Pruner` for a tower. It starts with the top-scoring items for the mean of `users`."""

    def __init__(
        self,
        users: np.ndarray,
        items: np.ndarray,
        network: NetworkConfig,
        tower: np.ndarray,
    ) -> None:
        self._items = items
        self._model = (network, tower.astype(np.float64))
        (logits,) = pair_logits(
            users.mean(axis=0, keepdims=True), items, network, tower
        )
        ends = [_FIRST_BAND_ITEMS]
        while ends[-1] < len(items):
            ends.append(ends[-1] + min(ends[-1], _MAX_BAND_ITEMS))
        self._first, *later_bands = map(
            np.sort, np.split(np.argsort(-logits, kind="stable"), ends[:-1])
        )
        self._bands = [
            (item_idx, ItemBand(items[item_idx], network.layers(tower)))
            for item_idx in later_bands
        ]

    def __call__(
        self, users: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[ScoredBlock]:
        yield np.arange(len(users)), self._first, self._logits(users, self._first)
        for item_idx, band in self._bands:
            offsets, weights = band.weigh(users)
            norms = norm_upper_bounds(weights)
            for batch in band.steps:
                gaps = (thresholds - offsets).astype(weights.dtype)
                # Negate the comparison so that a NaN bound prunes nothing.
                active = np.flatnonzero(~(norms * batch.longest < gaps))
                if not len(active):
                    break
                pruned = weights[active] @ batch.vectors.T < gaps[active, None]
                if len(rows := np.flatnonzero(~pruned.all(axis=1))):
                    active = active[rows]
                    columns = item_idx[batch.columns]
                    yield active, columns, self._logits(
                        users[active], columns, ~pruned[rows]
                    )

    def _logits(
        self, users: np.ndarray, columns: np.ndarray, mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute logits in float64 and round to float32, so that they don't depend on batching.

        Masking has its own overhead, so all pairs are scored when `mask` selects most of them.
        """
        embeddings = users.astype(np.float64), self._items[columns].astype(np.float64)
        if mask is None or 2 * np.count_nonzero(mask) > mask.size:
            return pair_logits(*embeddings, *self._model).astype(np.float32)
        return compute_masked_logits(*embeddings, mask, *self._model).astype(np.float32)
