"""Tokenise batches of text into 64-bit word hashes, and compute rolling hashes over them."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.batches import to_binary_array, lengths_to_offsets, to_utf8_buffer

# The rolling hash base must be odd so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(BASE, -1, 2**64)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)


class Words(NamedTuple):
    """Word hashes for a batch of texts. Text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace without normalisation. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        indices = encoded.indices.to_numpy()
        empty_positions = np.flatnonzero(
            indices == pc.index(encoded.dictionary, b"").as_py()
        )
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(
            hashes[np.delete(indices, empty_positions)],
            offsets - np.searchsorted(empty_positions, offsets),
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase alphanumeric words, treating punctuation as whitespace."""
        data, offsets = to_utf8_buffer(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
        )
        return cls.verbatim(
            to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(
                pa.large_string()
            )
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def window_starts(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of each window of ``window_size`` words within a single text."""
        text_indices = self.owners()
        end_text_indices = text_indices[window_size - 1 :]
        starts = np.flatnonzero(
            text_indices[: len(end_text_indices)] == end_text_indices
        )
        return starts, text_indices[starts]


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window. Running time is independent of ``window_size``."""
    num_windows = len(hashes) - window_size + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * _powers(
        _BASE_INVERSE, num_windows
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
