"""Word tokenization, as Spark expressions and as vectorized operations on Arrow batches within tasks."""

import re
import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split, translate

# Separator character classes, applied after lowercasing A-Z. Non-ASCII characters count as word characters.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
NOT_LETTER = r"[\x00-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_array(text: Column, separator: str) -> Column:
    """Split text into words on a separator character class. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"{separator}+"), "")


def build_translation_table(separator: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator.encode(), b" ", bytes(range(256)).lower())


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, for flattened lists of the given lengths."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        list_indices,
        np.arange(len(list_indices)) - (np.cumsum(counts) - counts)[list_indices],
    )


def boundaries(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of flattened lists of the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total weight, excluding the last item, is below ``limit``."""
    bucket_ids = (np.cumsum(weights) - weights) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(weights)]
    )


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    offsets = boundaries(pc.binary_length(values).to_numpy())
    _, offsets_buffer, data_buffer = values.cast(pa.binary()).buffers()
    start = np.frombuffer(offsets_buffer, np.int32)[values.offset]
    return data_buffer[start : start + offsets[-1]].to_pybytes(), offsets


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``values`` at consecutive element offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute 64-bit hashes of non-empty byte spans, reading them in 8-byte blocks."""
    blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    span_indices, block_indices = ragged_indices((lengths - 1) // 8)
    offsets = starts[span_indices] + 8 * (block_indices + 1)
    tail_blocks = (
        blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(tail_blocks) + block_indices.view(np.uint64) + 1),
    )
    return mix64(hashes)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Hash the bytes of each string with :func:`hash_spans`."""
    joined, offsets = flatten_bytes(values)
    return hash_spans(np.frombuffer(joined, np.uint8), offsets[:-1], offsets[1:])


class Words(NamedTuple):
    """A tokenized batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]`` in UTF-8, with a space on either side.

    Text ``t`` starts at byte offset ``origins[t]`` and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.origins)), self.counts())

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        words = binary_array(
            self.data[self.data != ord(" ")], boundaries(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary.view(pa.string()), encoded.indices.to_numpy().astype(
            np.int64
        )

    def character_starts(self) -> np.ndarray:
        """Return the byte offset of every code point in ``data``."""
        return np.flatnonzero(self.data & 0xC0 != 0x80)


def split_words(texts: pa.Array, separator: str) -> Words:
    """Lowercase A-Z and tokenize on a separator character class. Null texts yield no words."""
    joined, offsets = flatten_bytes(
        pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
    )
    data = np.frombuffer(
        joined.translate(build_translation_table(separator)) + b"  ", np.uint8
    )
    in_word = data != ord(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets[:-1] + 1)


def letter_words(texts: pa.Array) -> Words:
    """Tokenize into lowercased runs of Unicode letters and marks, preserving code point positions."""
    cleaned = pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\x00-\x7F]", " ")
    return split_words(pc.utf8_lower(cleaned), NOT_LETTER)
