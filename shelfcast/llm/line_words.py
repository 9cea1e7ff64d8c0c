"""Vectorized word splitting, hashing and signature computation for line deduplication."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.batches import to_list_array, lengths_to_offsets, to_utf8_bytes
from shelfcast.llm.words import BASE, Words

# A token packs a word's frequency level (high bits) with this many bits of its hash (low bits).
HASH_BITS = 26
# Hashing is vectorized, eight bytes at a time, for words up to this length. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Lines(NamedTuple):
    """The ``words`` of each line in a batch. Text ``i`` spans lines ``offsets[i]:offsets[i + 1]``."""

    words: Words
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts into lines on line feeds, and into hashed words on ASCII whitespace."""
        encoded = to_utf8_bytes(texts)
        data = np.frombuffer(b"\n".join([*encoded, b" " * 8]), np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        newlines = np.flatnonzero(data == 0x0A)
        words = Words(
            _hash_words(data, starts, boundaries[1::2] - starts),
            np.append(0, np.searchsorted(starts, newlines)),
        )
        return cls(
            words,
            np.searchsorted(
                newlines, lengths_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    def codes(self) -> np.ndarray:
        """Return each word's hash truncated to its top ``HASH_BITS`` bits."""
        return (self.words.hashes >> 64 - HASH_BITS).view(np.int64)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's document index and its line number within that document."""
        doc_indices = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        return doc_indices, np.arange(len(doc_indices)) - self.offsets[doc_indices]

    def signatures(
        self, levels: np.ndarray, prefix_length: Callable[[np.ndarray], np.ndarray]
    ) -> tuple:
        """Return the digest, size, bitmap, three quarter bitmaps and prefix (rarest tokens) of each line's word set."""
        codes = self.codes()
        tokens, (hashes, offsets) = _sorted_word_sets(
            levels[codes & len(levels) - 1] | codes, self.words
        )
        sizes = np.diff(offsets)

        def reduce_by_line(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            reduced = np.zeros(len(sizes), np.int64)
            reduced[sizes > 0] = ufunc.reduceat(values, offsets[:-1][sizes > 0])
            return reduced

        bits = 1 << (tokens & 63)
        quarters = tokens.astype(np.uint8) >> 6
        bitmaps = (
            reduce_by_line(np.bitwise_xor, masks)
            for masks in (bits, *(bits * (quarters == quarter) for quarter in range(3)))
        )
        lengths = np.minimum(prefix_length(sizes), sizes)
        prefix_offsets = lengths_to_offsets(lengths)
        prefix_tokens = tokens[
            np.arange(prefix_offsets[-1])
            + np.repeat(offsets[:-1] - prefix_offsets[:-1], lengths)
        ]
        return (
            reduce_by_line(np.add, hashes.view(np.int64)),
            sizes,
            *bitmaps,
            to_list_array(prefix_tokens.astype(np.int32), prefix_offsets),
        )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mix_hashes(
        _mix_hashes(uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_blocks = uint64_windows[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = _mix_hashes(_mix_hashes(hashes[pending] ^ next_blocks))
        pending = pending[remaining_bytes > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[index] :][: lengths[index]])
        for index in pending
    ]
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= BASE
    values ^= values >> 32
    return values


def _sorted_word_sets(tokens: np.ndarray, words: Words) -> tuple[np.ndarray, Words]:
    """Deduplicate the words of each line and sort them by token."""
    spare_bits = 31 - len(words.offsets).bit_length()
    sort_keys = ((words.owners() << 32) + tokens) << spare_bits | words.hashes.view(
        np.int64
    ) & (1 << spare_bits) - 1
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    hashes = words.hashes[order]
    tie_indices = np.flatnonzero(sort_keys[1:] == sort_keys[:-1])
    if (hashes[tie_indices] != hashes[tie_indices + 1]).any():
        hashes = hashes[np.lexsort((hashes, sort_keys))]
        tie_indices = tie_indices[hashes[tie_indices] == hashes[tie_indices + 1]]
    distinct_words = Words(
        np.delete(hashes, tie_indices),
        words.offsets - np.searchsorted(tie_indices, words.offsets),
    )
    return tokens[np.delete(order, tie_indices)], distinct_words
