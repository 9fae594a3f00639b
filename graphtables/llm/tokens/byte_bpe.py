"""Byte-level BPE encoding that deduplicates words and tokenizes each distinct word once."""

import json
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from string import ascii_letters
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from graphtables.llm.common.arrays import to_list_array
from graphtables.llm.common.words import split_at_boundaries, byte_mask, to_utf8_buffer

# Latin or Cyrillic letters with an optional leading space. The pre-tokenizer never splits such a
# word, so it can be passed directly to the BPE model, which is twice as fast.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# Byte-level alphabet: printable bytes map to themselves, the rest to code points from 256 upward.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_CODE_POINT = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}

_PUNCTUATION = ".,;:!?"

# In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1 to E3.
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = (0xE1, 0xE3)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer built from a JSON `definition` for the `tokenizers` library."""

    definition: str

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a tokenizer file, raising `ValueError` if its tokens could span word boundaries."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        spans_words = any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(f" \n{_PUNCTUATION}")
            for token in config["added_tokens"]
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or spans_words
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        return cls(definition)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def spellings(self) -> list[bytes]:
        """Return the raw bytes of each token in id order, excluding added tokens."""
        code_point_to_byte = {
            code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size(False))
        )
        return [
            token.translate(code_point_to_byte).encode("latin-1") for token in tokens
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each full text to the same ids as `tokenizers`, without adding special tokens."""
        data, offsets = to_utf8_buffer(texts)
        words = split_at_boundaries(data, offsets, find_word_starts(data))
        plain_mask = pc.match_substring_regex(words.distinct, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        apply_merges = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids, id_offsets = array("i"), array("i", [0])
        for word, is_plain in zip(words.strings(), plain_mask, strict=True):
            if is_plain:
                symbols = word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                ids.extend([token.id for token in apply_merges(symbols)])
            else:
                ids.extend(encode(word, add_special_tokens=False).ids)
            id_offsets.append(len(ids))
        return words.expand(to_list_array(np.array(id_offsets), np.array(ids)))


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the pre-tokenizer splits regardless of wider context.

    These are a space or line feed after non-whitespace, and punctuation after an ASCII letter.
    """
    positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    low, high = _THREE_BYTE_LEADS
    maybe_whitespace = (prev2 == _TWO_BYTE_LEAD) | ((prev3 >= low) & (prev3 <= high))
    starts = byte_mask(data, _PUNCTUATION.encode()) & np.roll(
        byte_mask(data, ascii_letters.encode()), 1
    )
    starts[positions] = (prev1 > ord(" ")) & ~maybe_whitespace
    return starts
