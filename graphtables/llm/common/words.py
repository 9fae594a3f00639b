"""Tokenize and dictionary-encode batches of text so that each distinct word is processed once."""

from collections import deque
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from graphtables.llm.common.arrays import (
    from_list_array,
    lengths_to_offsets,
    remaining_lengths,
    ngram_hashes,
    to_list_array,
)

# ASCII whitespace: space, and tab through carriage return.
WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text `i` is `codes[offsets[i]:offsets[i + 1]]`, indexing `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sorted(self) -> Self:
        """Return the same texts re-encoded with the dictionary sorted by code point."""
        order = pc.sort_indices(self.distinct).to_numpy()
        codes = np.argsort(order).astype(np.int32)[self.codes]
        return replace(self, distinct=self.distinct.take(order), codes=codes)

    def strings(self) -> np.ndarray:
        """Return the distinct words as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False)

    def shingles(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the `size`-word shingle at each position, truncated at text end."""
        hashes = ngram_hashes(
            hash_strings(self.distinct)[self.codes], self.offsets, size
        )
        return deque(hashes, maxlen=1).pop()

    def expand(self, values_per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for the words of each text."""
        value_offsets, values = from_list_array(values_per_word.take(self.codes))
        return to_list_array(value_offsets[self.offsets], values)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `target_bytes`."""
    lookup_table = bytes(byte in target_bytes for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split texts on the ASCII `separators`, omitting empty tokens."""
    data, offsets = to_utf8_buffer(texts)
    is_word_byte = ~byte_mask(data, separators)
    is_word_start = ~np.roll(is_word_byte, 1)
    is_word_start[offsets[offsets < len(data)]] = True
    is_word_start &= is_word_byte
    text_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return _dictionary_encode(
        data[is_word_byte], np.flatnonzero(is_word_start[is_word_byte]), text_offsets
    )


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> TokenizedTexts:
    """Split texts before each byte flagged in `is_word_start`, preserving all bytes."""
    is_word_start[offsets[offsets < len(data)]] = True
    word_starts = np.flatnonzero(is_word_start)
    return _dictionary_encode(data, word_starts, np.searchsorted(word_starts, offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def normalize_letters(words: pa.Array) -> pa.Array:
    """Lowercase words, replace each run of non-letters with a space, and trim the result."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", " ")
    return pc.ascii_trim(normalized, " ")


def hash_char_ngrams(words: pa.Array, sizes: range, num_buckets: int) -> pa.ListArray:
    """Return the hashed character n-grams of each word after padding both ends with a space."""
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    padded = " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)[: offsets[-1]]
    ngrams = np.empty((len(code_points), len(sizes)), np.int32)
    for size, hashes in enumerate(
        ngram_hashes(code_points, offsets, sizes[-1]), start=1
    ):
        if size in sizes:
            ngrams[:, sizes.index(size)] = hashes % np.uint64(num_buckets)
    ngram_counts = sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in sizes)
    return to_list_array(
        lengths_to_offsets(ngram_counts),
        ngrams[remaining_lengths(offsets)[:, None] >= np.array(sizes)],
    )


def _dictionary_encode(
    data: np.ndarray, word_starts: np.ndarray, text_offsets: np.ndarray
) -> TokenizedTexts:
    word_offsets = pa.py_buffer(np.append(word_starts, len(data)))
    words = pa.LargeStringArray.from_buffers(
        len(word_starts), word_offsets, pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)
