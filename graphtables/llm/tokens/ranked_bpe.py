"""Byte-level BPE from a merge ranks file, with transducer-based encoding and streaming decoding.

Each task processes its own partition, so no shuffle is needed. Ids are an `array<int>`, or `packed`
into one binary value of little-endian uint32s, the format that training data loaders read.
"""

import sys
from base64 import b64decode
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, isnull, when
from pyspark.sql.types import BinaryType, StructType

from graphtables.llm.common.arrays import to_list_array
from graphtables.llm.common.batches import (
    MEGABYTE,
    annotate_with_setup,
    column,
    map_batches,
)
from graphtables.llm.common.words import split_at_boundaries, to_utf8_buffer
from graphtables.llm.tokens.byte_bpe import find_word_starts
from graphtables.llm.tokens.transducer import ID_BYTES, MergeTransducer
from graphtables.llm.tokens.utf8_stream import Utf8StreamDecoder

# The GPT-2 pre-tokenizer pattern, also used by later byte-level vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 8 * MEGABYTE

# A Unicode noncharacter, guaranteed never to be assigned.
_UNASSIGNED = chr(0xFFFF)

_IDS_AT_ONCE, _ROWS_AT_ONCE = 2**16, 256


@dataclass(frozen=True)
class MergeRanks:
    """A mapping from token bytes to rank (also the token id), with a pre-tokenizer `pattern`.

    The pattern treats characters matching `unassigned` as neither letters nor numbers.
    """

    ranks: dict[bytes, int]
    pattern: str = PRE_TOKENIZER_PATTERN
    unassigned: str = _UNASSIGNED

    def __post_init__(self) -> None:
        if any(byte.to_bytes() not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )

    @classmethod
    def load(cls, path: str, pattern: str = PRE_TOKENIZER_PATTERN) -> Self:
        """Load a `.tiktoken` file so that encoding matches the installed `tiktoken` version."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        return cls(ranks, pattern, _build_unsupported_char_class())


class WordEncoder:
    """Encodes batches of texts within one task, tokenizing each distinct word once per batch."""

    def __init__(self, vocabulary: MergeRanks) -> None:
        self._transducer = MergeTransducer(vocabulary.ranks)
        self._pattern = regex.compile(vocabulary.pattern)
        self._unassigned = vocabulary.unassigned

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = to_utf8_buffer(texts)
        # Pre-split at the default pattern's known boundaries to run it only on distinct segments.
        segments = split_at_boundaries(
            data,
            offsets,
            find_word_starts(data) & (self._pattern.pattern == PRE_TOKENIZER_PATTERN),
        )
        words = self._split(segments.distinct)
        dict_encoded = words.values.dictionary_encode()
        word_bytes = np.asarray(dict_encoded.dictionary.cast(pa.binary()))
        ids = pa.array(map(self._encode_word, word_bytes), pa.binary()).take(
            dict_encoded.indices
        )
        per_segment = pc.binary_join(to_list_array(words.offsets, ids), b"")
        return pc.binary_join(
            to_list_array(segments.offsets, per_segment.take(segments.codes)), b""
        )

    def _split(self, texts: pa.Array) -> pa.ListArray:
        masked = pc.replace_substring_regex(texts, self._unassigned, _UNASSIGNED)
        originals = np.asarray(texts)
        findall = self._pattern.findall
        if self._pattern.groups or not masked.equals(texts):
            matches = map(self._matches_by_mask, originals, np.asarray(masked))
        else:
            matches = map(findall, originals)
        return pa.array(map(tuple, matches), pa.list_(pa.string()))

    def _matches_by_mask(self, text: str, masked: str) -> Iterator[str]:
        return (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        )

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word, preferring an exact vocabulary match even if no merges produce it."""
        return self._transducer.ids.get(word) or b"".join(self._transducer.read(word))


class TokenDecoder:
    """Decodes token ids to text."""

    def __init__(self, vocabulary: MergeRanks) -> None:
        tokens = {rank: token for token, rank in vocabulary.ranks.items()}
        self._spellings = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the incrementally decoded text for each chunk of ids, then flush the decoder.

        An out-of-vocabulary id raises `IndexError`.
        """
        utf8_decoder = Utf8StreamDecoder()
        for ids in chunks:
            tokens = self._spellings.take(np.asarray(ids, np.int64))
            if tokens.null_count:
                raise IndexError("an id is not in the vocabulary")
            yield utf8_decoder.feed(to_utf8_buffer(tokens)[0].tobytes())
        yield utf8_decoder.finish()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of ids to a string."""
        starts = range(0, len(ids), _IDS_AT_ONCE)
        return "".join(
            self.stream(ids[start : start + _IDS_AT_ONCE] for start in starts)
        )


def encode_by_ranks(
    docs: DataFrame,
    vocabulary: MergeRanks,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Return the `keep` columns and `ids, n_tokens` for every row, including duplicates.

    Each pattern match is encoded independently, and merges of equal rank apply leftmost first.
    There are no special tokens, and null or empty text has no ids. Runtime is linear in text and
    word length. Output columns replace `keep` columns with the same name.
    """

    def encode_batch(encoder: WordEncoder, texts: pa.Array) -> Sequence:
        ids = encoder.encode(texts)
        data, offsets = to_utf8_buffer(ids)
        offsets //= ID_BYTES
        return ids if packed else to_list_array(offsets, data.view("<i4")), np.diff(
            offsets
        )

    fields = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    build_encoder = partial(WordEncoder, vocabulary)
    return annotate_with_setup(
        docs, build_encoder, encode_batch, fields, keep, _SLICE_BYTES
    )


def decode_by_ranks(
    encoded_df: DataFrame, vocabulary: MergeRanks, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `text` decoded from a packed or array `ids` column.

    A null value or null element yields null. Invalid UTF-8 decodes to replacement characters, and
    an out-of-vocabulary id raises an error. `text` replaces a `keep` column with the same name.
    """
    packed = isinstance(encoded_df.schema["ids"].dataType, BinaryType)

    def to_numpy(ids: pa.Scalar) -> np.ndarray:
        return np.frombuffer(ids.as_py(), "<u4") if packed else ids.values.to_numpy()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        decoder = TokenDecoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                *keep_arrays, rows = batch.slice(start, _ROWS_AT_ONCE).columns
                yield *keep_arrays, [
                    decoder.decode(to_numpy(r)) if r.is_valid else None for r in rows
                ]

    keep_cols = [column(name) for name in keep if name.lower() != "text"]
    schema = StructType([*encoded_df.select(*keep_cols).schema]).add("text", "string")
    ids = col("ids") if packed else when(~exists("ids", isnull), col("ids"))
    aliases = [f"kept_{index}" for index in range(len(keep_cols))]
    return map_batches(
        encoded_df.select(*keep_cols, ids).toDF(*aliases, "ids"), decode_batches, schema
    )


def _build_unsupported_char_class() -> str:
    """Build a character class of letters, marks and numbers known to `regex` but not `tiktoken`."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    word_chars = "".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", all_chars))
    ranks = {byte.to_bytes(): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return f"[{_UNASSIGNED}{bytes(probe.encode_ordinary(word_chars)).decode()}]"
