"""Batched forward and backward passes for the dense layers: ReLU layers followed by one sigmoid unit."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# One (weights, biases) pair per layer, with shapes (inputs, units) and (units,).
Layers = Sequence[tuple[np.ndarray, np.ndarray]]


def get_layer_shapes(sizes: Sequence[int]) -> list[tuple[int, int]]:
    """Return each layer's (inputs, units) shape, given the input and hidden layer sizes."""
    return list(pairwise([*sizes, 1]))


def flatten(layers: Layers) -> np.ndarray:
    """Concatenate all weights and biases into one vector."""
    return np.concatenate([param.ravel() for layer in layers for param in layer])


def unflatten(params: np.ndarray, sizes: Sequence[int]) -> Layers:
    """Return the layers as views into a vector produced by `flatten`. Trailing values are ignored."""
    layers, offset = [], 0
    for inputs, units in get_layer_shapes(sizes):
        block = params[offset : offset + (inputs + 1) * units].reshape(
            inputs + 1, units
        )
        layers.append((block[:-1], block[-1]))
        offset += block.size
    return layers


def sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def forward_from_preactivations(preacts: np.ndarray, layers: Layers) -> np.ndarray:
    """Compute scores from first-layer pre-activations, one column per user-item pair. Overwrites `preacts`."""
    for weights, biases in layers[1:]:
        preacts = weights.T @ np.maximum(preacts, 0, out=preacts)
        preacts += biases[:, None]
    return sigmoid(preacts[0])


def compute_preactivations(
    user_embeddings: np.ndarray, item_embeddings: np.ndarray, layers: Layers
) -> tuple[np.ndarray, np.ndarray]:
    """Return the user and item contributions to the first layer's pre-activations, one column per embedding."""
    weights, biases = layers[0]
    embedding_dim = user_embeddings.shape[1]
    return (
        weights[:embedding_dim].T @ user_embeddings.T + biases[:, None],
        weights[embedding_dim:].T @ item_embeddings.T,
    )


def score_all_pairs(
    user_preacts: np.ndarray, item_preacts: np.ndarray, layers: Layers, block_size: int
) -> np.ndarray:
    """Return user-by-item scores from `compute_preactivations`, about `block_size` pairs at a time to fit in cache."""
    units, num_items = item_preacts.shape
    step = max(1, block_size // num_items)
    blocks = (
        user_preacts[:, start : start + step, None] + item_preacts[:, None]
        for start in range(0, user_preacts.shape[1], step)
    )
    return np.concatenate(
        [
            forward_from_preactivations(preacts.reshape(units, -1), layers)
            for preacts in blocks
        ]
    ).reshape(-1, num_items)


def backpropagate(
    inputs: np.ndarray,
    labels: np.ndarray,
    layers: Layers,
    scale: float,
    gradients: Layers,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of a batch's summed cross-entropy loss, multiplied by `scale`.

    Writes the layer gradients into `gradients`; returns the logits and the gradient with respect to the inputs.
    """
    activations = [inputs]
    for weights, biases in layers[:-1]:
        preacts = activations[-1] @ weights
        preacts += biases
        activations.append(np.maximum(preacts, 0, out=preacts))
    logits = activations[-1] @ layers[-1][0][:, 0] + layers[-1][1]
    grad = ((sigmoid(logits) - labels) * scale)[:, None]
    ones = np.ones(len(inputs), inputs.dtype)
    for layer_idx in reversed(range(len(layers))):
        np.dot(activations[layer_idx].T, grad, out=gradients[layer_idx][0])
        np.dot(ones, grad, out=gradients[layer_idx][1])
        grad = np.dot(grad, layers[layer_idx][0].T)
        if layer_idx:
            grad *= activations[layer_idx] > 0
    return logits, grad


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the per-example binary cross-entropy, computed from logits so that no clipping is needed."""
    return np.logaddexp(0, np.where(labels > 0, -logits, logits), dtype=np.float64)
