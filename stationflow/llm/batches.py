"""Slicing, tokenization and hashing of text in Arrow batches. This code runs on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 1024 * 1024

# Byte translation tables that lowercase A-Z. The second also replaces ASCII punctuation and
# control characters with spaces.
KEEP_PUNCTUATION = bytes(range(256)).lower()
PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in KEEP_PUNCTUATION
)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def count_distinct_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` chunks of at most ``max_size``. An oversized item gets its own."""
    offsets, bounds = lengths_to_offsets(sizes), [0]
    while bounds[-1] < len(sizes):
        end = np.searchsorted(offsets, offsets[bounds[-1]] + max_size, "right") - 1
        bounds.append(max(int(end), bounds[-1] + 1))
    return pairwise(bounds)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into about ``max_bytes`` of ``text`` to bound memory use."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    content = (
        data[offsets[0] : offsets[-1]].to_pybytes() if offsets[-1] > offsets[0] else b""
    )
    return content, offsets - offsets[0]


def from_utf8_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_utf8_buffer``."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, translation: bytes) -> TokenizedTexts:
    """Apply a byte translation table to ``texts`` and tokenize on ASCII whitespace."""
    data, offsets = to_utf8_buffer(texts)
    tokens = pc.ascii_split_whitespace(
        from_utf8_buffer(data.translate(translation), offsets)
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def combine_hashes(prefix_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Compute the hash of an n-gram from the hashes of its prefix and its last word."""
    # Multipliers and shifts are from the SplitMix64 finalizer.
    mixed = (prefix_hash ^ (prefix_hash >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)) + word_hash
