"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, so decoding maps nearby words to one 12-bit
index. Each fingerprint is split into three segments. Its keys are built from the decoded segment indices after
every single-bit flip, which gives at most six indices per segment. Two fingerprints within Hamming distance 2 are
both at most one flip from a common word, so they share a key.

Larger distances rely on the pigeonhole principle: with four bit errors, some pair of segments contains at most
two in total, and with eight, some single segment contains at most two. Keys are generated for each such
combination of segments.
"""

from itertools import combinations

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# (bit offset, width) of each segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 8
_BIT_FLIP_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (0 for a valid codeword)."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS) & 1) * (GENERATOR << shift))
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    return error_patterns[np.argsort(syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _SYNDROME_TABLE[syndromes(words)]) >> CHECK_BITS


def segment_choices(max_distance: int) -> list[tuple[int, ...]]:
    """Return segment combinations such that, for any ``max_distance`` bit errors, some combination has at most two."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits.")
    segments_per_key = 3 if max_distance <= 2 else 2 if max_distance <= 4 else 1
    return list(combinations(range(len(SEGMENTS)), segments_per_key))


def fuzzy_keys(
    fingerprints: np.ndarray, segment_sets: list[tuple[int, ...]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprints, their keys, and masks of the single-bit flips that produce each key."""
    flipped = fingerprints.view(np.uint64)[:, None] ^ _BIT_FLIP_MASKS
    indices = [
        decode((flipped >> lsb & (1 << width) - 1).astype(np.int32)).astype(np.int64)
        for lsb, width in SEGMENTS
    ]
    source_fingerprints, keys, masks = [], [], []
    for set_idx, segment_set in enumerate(segment_sets):
        key_prefix = set_idx << INDEX_BITS * len(SEGMENTS)
        keys_by_flip = key_prefix + sum(
            indices[segment] << INDEX_BITS * segment for segment in segment_set
        )
        order = np.argsort(keys_by_flip, axis=1)
        sorted_keys = np.take_along_axis(keys_by_flip, order, axis=1)
        run_starts = np.flatnonzero(np.diff(sorted_keys, axis=1, prepend=-1))
        source_fingerprints.append(fingerprints[run_starts // len(_BIT_FLIP_MASKS)])
        keys.append(sorted_keys.ravel()[run_starts])
        masks.append(
            np.bitwise_or.reduceat(_BIT_FLIP_MASKS[order.ravel()], run_starts).view(
                np.int64
            )
        )
    return (
        np.concatenate(source_fingerprints),
        np.concatenate(keys),
        np.concatenate(masks),
    )
