"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Sequences are arrays of inputs ``(sequences, steps, features)`` with a mask of the steps that are filled.
Both directions are computed together: the second one reads the sequence backwards.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(features: int, size: int, rng: np.random.Generator) -> Weights:
    """Random weights of a network with ``size`` units in each direction."""

    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)

    return {
        "inputs": draw(2, features, 3 * size),
        "bias": np.zeros((2, 1, 3 * size), np.float32),
        "states": draw(2, size, 3 * size),
        "attention": draw(2 * size),
        "output": draw(2 * size),
        "shift": np.full(1, -1, np.float32),
    }


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def run(gates: np.ndarray, mask: np.ndarray, w: Weights, keep: list | None = None) -> tuple[np.ndarray, ...]:
    """Scores before the last sigmoid, and what the backward pass needs.

    ``gates`` has the inputs' part of all gates, ``(2, steps, sequences, 3 * size)``, the second direction
    in reverse order; ``mask`` has the filled steps likewise, with 1 as its last dimension.
    """
    _, steps, n, width = gates.shape
    size = width // 3
    h = np.zeros((2, n, size), np.float32)
    states = np.empty((2, steps, n, size), np.float32)
    for t in range(steps):
        own = h @ w["states"]
        both = sigmoid(gates[:, t, :, : 2 * size] + own[..., : 2 * size])
        hold, reset = both[..., :size], both[..., size:]
        new = np.tanh(gates[:, t, :, 2 * size :] + reset * own[..., 2 * size :])
        moved = mask[:, t] * (1 - hold) * (new - h)
        if keep is not None:
            keep.append((h, hold, reset, new, own[..., 2 * size :]))
        h = h + moved
        states[:, t] = h
    joined = np.concatenate([states[0], states[1, ::-1]], axis=-1)
    weight = np.where(mask[0, :, :, 0] > 0, joined @ w["attention"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnk->nk", weight, joined)
    return pooled @ w["output"] + w["shift"], joined, weight, pooled


def gates_of(x: np.ndarray, filled: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, mask and gates in the order in which each direction reads them."""
    x = x.transpose(1, 0, 2)
    both = np.stack([x, x[::-1]])
    mask = filled.T.astype(np.float32)[..., None]
    return both, np.stack([mask, mask[::-1]]), both @ w["inputs"][:, None] + w["bias"][:, None]


def gradients(x: np.ndarray, filled: np.ndarray, labels: np.ndarray, w: Weights) -> tuple[float, Weights]:
    """Mean log loss of a batch, and its slope along each weight."""
    both, mask, gates = gates_of(x, filled, w)
    keep: list = []
    score, joined, weight, pooled = run(gates, mask, w, keep)
    n, size = len(labels), pooled.shape[1] // 2
    p = sigmoid(score)
    loss = float(-np.mean(labels * np.log(p + 1e-7) + (1 - labels) * np.log(1 - p + 1e-7)))
    d_score = ((p - labels) / n).astype(np.float32)
    out = {name: np.zeros_like(value) for name, value in w.items()}
    out["output"], out["shift"] = pooled.T @ d_score, d_score.sum(keepdims=True)
    d_pooled = d_score[:, None] * w["output"]
    d_weight = np.einsum("nk,tnk->tn", d_pooled, joined)
    d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
    out["attention"] = np.einsum("tn,tnk->k", d_weight, joined)
    d_joined = weight[..., None] * d_pooled + d_weight[..., None] * w["attention"]
    d_states = np.stack([d_joined[..., :size], d_joined[::-1, :, size:]])
    d_gates, d_h = np.empty_like(gates), np.zeros((2, n, size), np.float32)
    for t in range(len(keep) - 1, -1, -1):
        h, hold, reset, new, own = keep[t]
        d_h = d_h + d_states[:, t]
        moved = d_h * mask[:, t]
        d_new = moved * (1 - hold) * (1 - new * new)
        d_hold = -moved * (new - h) * hold * (1 - hold)
        d_reset = d_new * own * reset * (1 - reset)
        d_gates[:, t] = np.concatenate([d_hold, d_reset, d_new], axis=-1)
        d_own = np.concatenate([d_hold, d_reset, d_new * reset], axis=-1)
        out["states"] += h.transpose(0, 2, 1) @ d_own
        d_h = d_h - moved * (1 - hold) + d_own @ w["states"].transpose(0, 2, 1)
    out["inputs"] = np.einsum("dtnf,dtng->dfg", both, d_gates, optimize=True)
    out["bias"] = d_gates.sum(axis=(1, 2))[:, None]
    return loss, out


def train(
    x: np.ndarray, filled: np.ndarray, labels: np.ndarray, size: int, steps: int, batch: int = 128, rate: float = 0.01, seed: int = 0
) -> Weights:
    """Weights fitted by Adam on random batches; the same input gives the same weights."""
    rng = np.random.default_rng(seed)
    w = new_weights(x.shape[2], size, rng)
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.integers(0, len(x), batch)
        _, slope = gradients(x[some], filled[some], labels[some], w)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, g in slope.items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            w[name] -= pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
    return w
