"""Encode batches of texts with a ``tokenizers`` vocabulary. This code runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from stationflow.llm.batches import (
    lengths_to_offsets,
    chunk_by_size,
    from_utf8_buffer,
    to_utf8_buffer,
)

_MAX_CACHED_IDS = 4_000_000
_BYTES_PER_CALL = 8 * 1024


def _byte_flags(values: bytes) -> bytes:
    return bytes(value in values for value in range(256))


_WHITESPACE = _byte_flags(b" \n")
_PUNCTUATION = _byte_flags(b".,;:!?")
_ALPHANUMERIC = _byte_flags(
    bytes(value for value in range(128) if chr(value).isalnum())
)
# No Unicode whitespace character starts with one of these bytes in UTF-8.
_VISIBLE = _byte_flags(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def _word_starts(data: bytes) -> np.ndarray:
    """Return a mask of byte offsets where splitting does not change byte-level BPE output.

    These fall before a space or newline followed by a visible character, and between a letter or
    digit and punctuation. BPE never merges across them, and pre-tokenization of either side is
    unaffected.
    """

    def byte_mask(flags: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(flags), bool)

    is_start = np.zeros(len(data), bool)
    is_start[:-1] = byte_mask(_WHITESPACE)[:-1] & byte_mask(_VISIBLE)[1:]
    is_start[1:] |= byte_mask(_ALPHANUMERIC)[:-1] & byte_mask(_PUNCTUATION)[1:]
    return is_start


class Encoder:
    """Batch encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Special-token strings are encoded as ordinary text. With a byte-level vocabulary, token ids are
    cached per word to avoid re-tokenizing repeated words. With other vocabularies, each distinct
    text is tokenized whole.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = self._tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._pieces = pa.chunked_array([], pa.large_string())
        self._ids = np.zeros(_MAX_CACHED_IDS, np.uint32)
        self._offsets = np.zeros(_MAX_CACHED_IDS + 1, np.int32)

    @property
    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_utf8_buffer(texts)
        splits = np.append(
            _word_starts(data) if self._by_word else np.zeros(len(data), bool), True
        )
        splits[text_offsets] = True
        splits = np.flatnonzero(splits)
        pieces = from_utf8_buffer(data, splits).dictionary_encode()
        id_lists = self._id_lists(pieces.dictionary).take(pieces.indices)
        first_piece_indices = np.searchsorted(splits, text_offsets)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[first_piece_indices],
        )

    def _id_lists(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, tokenizing only cache misses."""
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_miss = cache_indices < 0
        cache = pa.ListArray.from_arrays(
            self._offsets[: len(self._pieces) + 1], self._ids
        )
        cached_ids = cache.take(cache_indices[~is_miss])
        misses = pieces.filter(is_miss)
        chunks = chunk_by_size(pc.binary_length(misses).to_numpy(), _BYTES_PER_CALL)
        id_lists = pa.concat_arrays(
            [cached_ids, *[self._tokenized(misses[a:b]) for a, b in chunks]]
        )
        self._remember(misses, id_lists[len(cached_ids) :])
        return id_lists.take(np.argsort(np.argsort(is_miss, kind="stable")))

    def _remember(self, pieces: pa.Array, id_lists: pa.Array) -> None:
        """Cache pieces if they fit. Frequent pieces appear early, so no eviction is needed."""
        n_cached = len(self._pieces)
        ids = id_lists.flatten().to_numpy()
        start = int(self._offsets[n_cached])
        if self._by_word and len(ids) and start + len(ids) <= len(self._ids):
            self._ids[start : start + len(ids)] = ids
            offsets = start + lengths_to_offsets(id_lists.value_lengths().to_numpy())
            self._offsets[n_cached : n_cached + len(offsets)] = offsets
            self._pieces = pa.chunked_array([*self._pieces.chunks, pieces])

    def _tokenized(self, pieces: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            pieces.to_numpy(zero_copy_only=False).tolist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))
