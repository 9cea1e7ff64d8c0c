"""Byte-level BPE encoding with a per-word cache. Produces the same token ids as the ``tokenizers`` library."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.batches import (
    to_list_array,
    to_binary_array,
    lengths_to_offsets,
    to_utf8_buffer,
)

# Per-worker cache limits. When full, the newest third is evicted, since common words tend to be cached first.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_IDS = 4_000_000
_SPACE = 0x20
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 512


class CachedEncoder:
    """Encodes batches of texts without adding special tokens.

    A byte-level tokenizer always starts a new token at a space followed by a non-whitespace character. Texts are
    split at these boundaries and the token ids of each word are cached. Other tokenizers encode whole texts.
    """

    def __init__(
        self, tokenizer_json: bytes, special_tokens_as_text: bool = False
    ) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._opens_word = _build_word_start_mask(self._tokenizer)
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = (
                len(token.encode()) if token_id in added_tokens else len(token)
            )
        self._slots: dict[bytes, int] = {}
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text. Nulls are treated as empty."""
        if not self._opens_word.any():
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = pa.array([encoding.ids for encoding in encodings], self._ids.type)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == _SPACE)
        is_boundary[space_positions] = self._opens_word[data[space_positions + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding and caching any cache misses."""
        if (
            len(self._slots) > MAX_CACHED_WORDS
            or len(self._ids.values) > MAX_CACHED_IDS
        ):
            for _ in range(len(self._slots) // 3 + 1):
                self._slots.popitem()
            self._ids = self._ids[: len(self._slots)]
        keys = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self._slots.get, keys, repeat(-1)), np.int64, len(keys))
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._slots) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(misses))]
        )
        self._slots.update(zip(keys[misses], slots[misses].tolist(), strict=True))
        return self._ids.take(slots)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, using token byte lengths to split the resulting ids by word."""
        texts = words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = [texts[start : start + _WORDS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _build_word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values for which a preceding space is guaranteed to start a new token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_split_on_spaces = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
    mask = (np.arange(256) > _SPACE) & can_split_on_spaces
    mask[_WIDE_SPACE_LEADS + [token.content.encode()[0] for token in added_tokens]] = (
        False
    )
    return mask
