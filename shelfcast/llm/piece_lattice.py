"""SentencePiece segmentation as a best path in the max-plus semiring, solved chunk by chunk.

A path is a sequence of pieces whose weight is the sum of their scores. A transition is valid only if the model
encodes the concatenation of its two pieces as those same pieces; all others have weight -inf. For a unigram model
the best path is the Viterbi segmentation. For a BPE model exactly one path has finite weight, and it matches the
result of applying the merges (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).

The state at a chunk boundary is the piece that covers the preceding character. A chunk's transfer matrix holds the
best weight from each entry state to each exit state, up to an additive constant.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

# Start and end offsets of a piece in a chunk's text.
Span = tuple[int, int]
_PAIR_CACHE_SIZE = 1 << 16


class Chunk(NamedTuple):
    """The pieces that start in ``text[begin:end]``, with up to the maximum piece length of context on each side."""

    text: str
    begin: int
    end: int


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent chunks with the associative max-plus product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each chunk boundary, by binary tree reduction and top-down backtracking."""
    if len(matrices) == 1:
        return [0, 0]
    pairs = [matrices[start : start + 2] for start in range(0, len(matrices), 2)]
    parent_states = boundary_states([reduce(max_plus, pair) for pair in pairs])
    states = parent_states[:1]
    for pair, (entry_state, exit_state) in zip(
        pairs, pairwise(parent_states), strict=True
    ):
        if len(pair) == 2:
            states.append(int(np.argmax(pair[0][entry_state] + pair[1][:, exit_state])))
        states.append(exit_state)
    return states


class PieceLattice:
    """Segmentation lattice over normalized text, for a model that applies no further normalization.

    Every path passes through each *break*, a position between two characters that are not adjacent in any piece.
    The segmentation between a chunk's first and last break is therefore the same for all states: it only adds a
    constant to the matrix, and is delegated to the SentencePiece library.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        special_piece_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_piece_checks)
        ]
        self._numbers = dict(
            zip(processor.id_to_piece(piece_ids), piece_ids, strict=True)
        )
        self._scores = dict(
            zip(self._numbers, processor.get_score(piece_ids), strict=True)
        )
        self._joined = {
            piece[start : start + 2]
            for piece in self._numbers
            for start in range(len(piece) - 1)
        }
        self._longest = max(map(len, self._numbers))
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._encodes_as_pair)

    def cut(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Split a text into one or more fixed-size chunks, ignoring word boundaries. The last may be shorter."""
        chunks = []
        for begin in range(0, max(len(text), 1), chunk_chars):
            context_start = max(begin - self._longest, 0)
            end = min(begin + chunk_chars, len(text))
            chunks.append(
                Chunk(
                    text[context_start : end + self._longest],
                    begin - context_start,
                    end - context_start,
                )
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Compute the chunk's transfer matrix, with one row per entry state and one column per exit state."""
        matrices = []
        for text, begin, end in self._open_stretches(chunk):
            entry_spans = self._states(text, begin)
            weights, _ = self._sweep(Chunk(text, begin, end), entry_spans)
            unreachable = np.full(len(entry_spans), -np.inf)
            matrices.append(
                np.stack(
                    [
                        weights.get(state, unreachable)
                        for state in self._states(text, end)
                    ],
                    axis=1,
                )
            )
        return reduce(max_plus, matrices)

    def backtrace(self, chunk: Chunk, entry_state: int, exit_state: int) -> list[int]:
        """Return the chunk's token ids along the best path between two states."""
        text = chunk.text
        entry_span = self._states(text, chunk.begin)[entry_state]
        exit_span = self._states(text, chunk.end)[exit_state]
        segments = self._open_stretches(chunk)
        if len(segments) == 1:
            return self._best_path(chunk, entry_span, exit_span)
        head, tail = segments
        return (
            self._best_path(head, entry_span, (head.end, head.end))
            + self._processor.encode(text[head.end : tail.begin])
            + self._best_path(tail, (tail.begin, tail.begin), exit_span)
        )

    def _open_stretches(self, chunk: Chunk) -> list[Chunk]:
        """Return the segments before the first break and after the last, or the whole chunk if it has no break."""
        positions = range(chunk.begin, chunk.end + 1)
        first_break = next(
            (
                position
                for position in positions
                if self._is_break(chunk.text, position)
            ),
            None,
        )
        if first_break is None:
            return [chunk]
        last_break = next(
            position
            for position in reversed(positions)
            if self._is_break(chunk.text, position)
        )
        return [chunk._replace(end=first_break), chunk._replace(begin=last_break)]

    def _sweep(
        self, chunk: Chunk, entry_spans: list[Span]
    ) -> tuple[dict[Span, np.ndarray], dict[Span, Span]]:
        """Run the Viterbi forward pass. Return the best entry-to-exit weights, and backpointers for the first entry."""
        text = chunk.text
        weights = dict(
            zip(
                entry_spans,
                np.where(np.eye(len(entry_spans)), 0.0, -np.inf),
                strict=True,
            )
        )
        backpointers, spans_by_end = {}, defaultdict(list)
        for entry_span in entry_spans:
            spans_by_end[entry_span[1]].append(entry_span)
        ends_at_break = chunk.begin < chunk.end and self._is_break(text, chunk.end)
        for start in range(chunk.begin, chunk.end + ends_at_break):
            incoming_weights = {
                span: weights.pop(span) for span in spans_by_end.pop(start, ())
            }
            for span in (
                self._spans_from(text, start) if start < chunk.end else [(start, start)]
            ):
                piece = text[slice(*span)]
                if predecessors := [
                    prev
                    for prev in incoming_weights
                    if self._may_follow(text[slice(*prev)], piece)
                ]:
                    weights[span] = reduce(
                        np.maximum, map(incoming_weights.get, predecessors)
                    ) + self._scores.get(piece, 0.0)
                    backpointers[span] = max(
                        (incoming_weights[prev][0], prev) for prev in predecessors
                    )[1]
                    spans_by_end[span[1]].append(span)
        return weights, backpointers

    def _best_path(self, chunk: Chunk, entry_span: Span, exit_span: Span) -> list[int]:
        _, backpointers = self._sweep(chunk, [entry_span])
        reversed_ids, span = [], exit_span
        while span != entry_span:
            reversed_ids += reversed(self._ids(chunk.text[slice(*span)]))
            span = backpointers[span]
        return reversed_ids[::-1]

    def _states(self, text: str, boundary: int) -> list[Span]:
        """Return the spans that can cover the character before a boundary. A break has one state, an empty span."""
        if self._is_break(text, boundary):
            return [(boundary, boundary)]
        starts = range(max(boundary - self._longest, 0), boundary)
        return [
            span
            for start in starts
            for span in self._spans_from(text, start)
            if span[1] >= boundary
        ]

    def _spans_from(self, text: str, start: int) -> list[Span]:
        """Return the spans of pieces matching at ``start``. A single character always matches, by byte fallback if needed."""
        candidate_ends = range(start + 2, min(start + self._longest, len(text)) + 1)
        return [
            (start, start + 1),
            *(
                (start, end)
                for end in candidate_ends
                if text[start:end] in self._numbers
            ),
        ]

    def _is_break(self, text: str, position: int) -> bool:
        return position == 0 or text[position - 1 : position + 1] not in self._joined

    def _ids(self, piece: str) -> list[int]:
        return (
            [self._numbers[piece]]
            if piece in self._numbers
            else self._processor.encode(piece)
        )

    def _encodes_as_pair(self, first: str, second: str) -> bool:
        return self._processor.encode(first + second) == self._ids(first) + self._ids(
            second
        )
