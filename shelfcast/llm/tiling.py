"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of word sequences."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from shelfcast.llm.batches import lengths_to_offsets
from shelfcast.llm.words import window_hashes


class Tile(NamedTuple):
    """A contiguous run of words common to both sequences. Tiles never overlap."""

    item_start: int
    doc_start: int
    length: int


class _Sequence:
    """A word sequence with a mask of the words already covered by a tile."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of the windows that contain no marked words."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, window_hashes(self.words, length)[starts]

    def is_occluded(self, start: int, length: int) -> bool:
        """Return whether the window overlaps an existing tile.

        Checking the endpoints is sufficient because every earlier tile is at least as long as this window.
        """
        return self.marked[start] or self.marked[start + length - 1]


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Build tiles by repeatedly marking the longest unmarked match of at least ``min_match`` words.

    Ties are broken by the earliest position in the item, then in the document. The longest match length is found
    by binary search, which avoids enumerating every pair of matching positions in highly repetitive texts.
    """
    item = _Sequence(item_words)
    document = _Sequence(doc_words)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            item.free_windows(length)[1], document.free_windows(length)[1]
        ).any()

    tiles = []
    lengths = range(min_match, min(len(item_words), len(doc_words)) + 1)
    while n_matching_lengths := bisect_left(lengths, True, key=has_no_match):
        tiles += _mark_matches(item, document, lengths[n_matching_lengths - 1])
        lengths = lengths[: n_matching_lengths - 1]
    return tiles


def _mark_matches(item: _Sequence, document: _Sequence, length: int) -> list[Tile]:
    doc_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        *(column.tolist() for column in document.free_windows(length)), strict=True
    ):
        doc_starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(
        *(column.tolist() for column in item.free_windows(length)), strict=True
    ):
        while doc_starts_by_hash[window_hash] and not item.is_occluded(start, length):
            doc_start = doc_starts_by_hash[window_hash].popleft()
            item_slice = slice(start, start + length)
            doc_slice = slice(doc_start, doc_start + length)
            if (
                not document.is_occluded(doc_start, length)
                and (item.words[item_slice] == document.words[doc_slice]).all()
            ):
                item.marked[item_slice] = document.marked[doc_slice] = True
                tiles.append(Tile(start, doc_start, length))
    return tiles
