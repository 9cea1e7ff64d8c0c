"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro (2013). Level 0 stores the least significant chunk of every value, level 1
the next chunk of the values that need one, and so on. A continuation bitmap flags values with more chunks. The
number of set bits before a value is its index in the next level, which a rank directory gives in constant time.

The layout is little-endian, with each section padded to a multiple of 64 bytes:

    header       "DAC1", the number of levels, then each level's chunk width and length, all uint32
    each level   chunks, with the first of two 4-bit chunks in the low nibble
                 continuation bitmap, LSB first              (omitted in the last level)
                 set bits before every 512th bit, as uint32  (omitted in the last level)
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAGIC = b"DAC1"
# BPE vocabularies order tokens by descending frequency, so most token IDs need only one or two levels.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)
_BLOCK_BYTES, _BLOCK_BITS = 64, 512
_UINT32 = np.dtype("<u4")


def encode(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode unsigned 32-bit integers, using as many levels as the largest value requires."""
    if not set(widths) <= {4, 8} or sum(widths) != 32:
        raise ValueError("Chunks must have 4 or 8 bits and add up to 32.")
    remaining = np.asarray(values, np.uint32)
    shapes, sections = [], []
    for width in widths:
        shapes += [width, len(remaining)]
        sections.append(_pack(remaining.astype(np.uint8), width))
        remaining = remaining >> width
        has_more = remaining != 0
        remaining = remaining.take(np.flatnonzero(has_more))
        if not len(remaining):
            break
        bitmap = _pad_to_block(np.packbits(has_more, bitorder="little").tobytes())
        popcounts = (
            np.bitwise_count(np.frombuffer(bitmap, np.uint8))
            .reshape(-1, _BLOCK_BYTES)
            .sum(axis=1)
        )
        sections += [
            bitmap,
            (np.cumsum(popcounts) - popcounts).astype(_UINT32).tobytes(),
        ]
    header = MAGIC + np.array([len(shapes) // 2, *shapes], _UINT32).tobytes()
    return b"".join(map(_pad_to_block, [header, *sections]))


class _Level(NamedTuple):
    width: int
    length: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.chunks[indices]
            if self.width == 8
            else self.chunks[indices // 2] >> indices % 2 * 4 & 15
        )

    def all_chunks(self) -> np.ndarray:
        chunks = (
            self.chunks
            if self.width == 8
            else np.stack([self.chunks & 15, self.chunks >> 4], axis=1).ravel()
        )
        return chunks[: self.length].astype(np.uint32)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return self.bitmap[indices // 8] >> indices % 8 & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using one directory lookup and a partial-block popcount."""
        blocks, bit_offsets = np.divmod(indices, _BLOCK_BITS)
        prefix_widths = np.clip(
            bit_offsets[:, None] - 8 * np.arange(_BLOCK_BYTES), 0, 8
        )
        prefix_bytes = (
            self.bitmap.reshape(-1, _BLOCK_BYTES)[blocks] & (1 << prefix_widths) - 1
        )
        return self.directory[blocks] + np.bitwise_count(prefix_bytes).sum(
            axis=1, dtype=np.int64
        )


class DirectCodes:
    """A view over DAC-encoded values. Only the header is read up front, so the buffer can be memory-mapped."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        data = np.frombuffer(buffer, np.uint8)
        if data[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("These bytes are not directly addressable codes.")
        num_levels = int(data[4:8].view(_UINT32)[0])
        shapes = data[8 : 8 + 8 * num_levels].view(_UINT32).reshape(-1, 2).tolist()
        offset = _padded_size(8 + 8 * num_levels)
        self._levels = []
        for level_number, (width, length) in enumerate(shapes, start=1):
            num_blocks = -(-length // _BLOCK_BITS) if level_number < num_levels else 0
            sections = []
            for size in (
                -(-length * width // 8),
                num_blocks * _BLOCK_BYTES,
                num_blocks * _UINT32.itemsize,
            ):
                sections.append(data[offset : offset + size])
                offset += _padded_size(size)
            chunks, bitmap, directory = sections
            self._levels.append(
                _Level(width, length, chunks, bitmap, directory.view(_UINT32))
            )
        if offset != len(data):
            raise ValueError(
                f"The header describes {offset} bytes, but there are {len(data)}."
            )

    def __len__(self) -> int:
        return self._levels[0].length

    def take(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Decode the values at the given positions, in constant time per value."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"Positions must be from 0 to {len(self) - 1}.")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices).astype(np.uint32) << shift
            if level is not self._levels[-1]:
                has_more = level.continues_at(indices)
                indices = level.rank(indices[has_more])
                pending = pending[has_more]
                shift = shift + level.width
        return values

    def to_array(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank lookups."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            upper, values = values, level.all_chunks()
            values[
                np.flatnonzero(
                    np.unpackbits(level.bitmap, bitorder="little").view(bool)
                )
            ] |= (upper << level.width)
        return values


def _pack(chunks: np.ndarray, width: int) -> bytes:
    if width == 4:
        padded = np.pad(chunks, (0, len(chunks) % 2))
        chunks = padded[::2] & 15 | padded[1::2] << 4
    return chunks.tobytes()


def _padded_size(size: int) -> int:
    return size + -size % _BLOCK_BYTES


def _pad_to_block(section: bytes) -> bytes:
    return section.ljust(_padded_size(len(section)), b"\0")
