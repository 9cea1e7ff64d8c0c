"""FTRL-proximal logistic regression (McMahan et al., "Ad click prediction", 2013) over hashed word features."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import tanh

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import runs
from shelfcast.llm.words import BASE, Words

# Index of the bias feature, which has the value 1 for every text.
BIAS = 0


@dataclass(frozen=True)
class FtrlParams:
    """Hyperparameters for feature extraction and the optimizer.

    Features are unigrams and word pairs at the offsets in ``gaps``: 1 gives bigrams and 2 gives 1-skip bigrams.
    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where n is the sum of squared gradients.
    A weight is exactly 0 unless the magnitude of its z accumulator exceeds ``l1``.
    """

    hash_bits: int = 23
    gaps: tuple[int, ...] = (1, 2)
    length_power: float = 0.25
    alpha: float = 6.0
    beta: float = 0.2
    l1: float = 1.2
    l2: float = 0.0


def extract_text_features(
    texts: pa.Array, params: FtrlParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct feature indices and length-normalized values for each text, without truncation."""
    words = Words.folded(texts)
    hashes = np.repeat(words.hashes[:, None], 1 + len(params.gaps), axis=1)
    for column, gap in enumerate(params.gaps, start=1):
        starts, _ = words.window_starts(gap + 1)
        hashes[starts, column] = (
            words.hashes[starts] * np.uint64(BASE + 2 * gap)
            + words.hashes[starts + gap]
        ) * BASE
    features = np.maximum((hashes >> 64 - params.hash_bits).astype(np.int32), BIAS + 1)
    for text_features in runs(features, words.offsets):
        sorted_features = np.sort(np.append(text_features, np.int32(BIAS)))
        unique_features = sorted_features[
            np.append(True, sorted_features[1:] != sorted_features[:-1])
        ]
        values = np.full(
            len(unique_features),
            len(unique_features) ** -params.length_power,
            np.float32,
        )
        values[0] = 1
        yield unique_features, values


def probability(logit: float) -> float:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * tanh(logit / 2)


def initial_state(params: FtrlParams) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial feature indices and (z, n) state. The bias starts at -1 so texts default to clean."""
    return np.array([BIAS]), np.array(
        [[params.l1 + params.beta / params.alpha + params.l2, 0]], np.float32
    )


def compute_weights(state: np.ndarray, params: FtrlParams) -> np.ndarray:
    """Compute model weights from rows of (z, n) accumulators."""
    z, n = state.T
    return (np.clip(z, -params.l1, params.l1) - z) / (
        (params.beta + np.sqrt(n)) / params.alpha + params.l2
    )


def update_state(
    state: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: int,
    params: FtrlParams,
) -> None:
    """Update the (z, n) accumulators in place for one training example."""
    feature_state = state.take(features, axis=0)
    weights = compute_weights(feature_state, params)
    gradients = (probability(float(weights @ values)) - label) * values
    z, n = feature_state.T
    z += gradients - (np.sqrt(n + gradients**2) - np.sqrt(n)) / params.alpha * weights
    n += gradients**2
    state[features] = feature_state
