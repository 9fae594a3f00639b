"""Alignment of two tokenizations of the same bytes, computed once per distinct word in a batch."""

import json
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from graphtables.llm.common.arrays import (
    from_list_array,
    lengths_to_offsets,
    segment_sums,
    to_list_array,
)
from graphtables.llm.common.words import (
    TokenizedTexts,
    split_at_boundaries,
    to_utf8_buffer,
)
from graphtables.llm.tokens.byte_bpe import ByteBpe, find_word_starts
from graphtables.llm.tokens.lattice import SPACE_MARKER, PieceModel

# An id pair is packed into one integer as `a_id << ID_BITS | b_id`.
ID_BITS = 32

_WORD_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer `a` and a SentencePiece model `b` that adds a prefix space."""

    a: ByteBpe
    b: PieceModel

    @classmethod
    def load(cls, byte_bpe_path: str, piece_model_path: str) -> Self:
        """Load both tokenizers; raise `ValueError` if a token of either can span two words."""
        config = json.loads(ByteBpe.load(byte_bpe_path).definition) | {
            "added_tokens": []
        }
        b = PieceModel.load(piece_model_path)
        processor = SentencePieceProcessor(model_proto=b.serialised)
        pieces = processor.id_to_piece(list(range(len(processor))))
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError(f"{piece_model_path} has pieces that span words")
        if not processor.normalize("a").startswith(SPACE_MARKER):
            raise ValueError(f"{piece_model_path} puts no space before a text")
        return cls(ByteBpe(json.dumps(config)), b)


@dataclass(frozen=True)
class Alignment:
    """The `words` of a text batch and each distinct word's token links, delimited by `offsets`.

    Each token boundary ends one link, between the two tokens that cover the preceding byte. A link
    stores both token ids and flags indicating which of the tokens end at that boundary.
    """

    words: TokenizedTexts
    offsets: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        """Each link's two token ids, packed into one integer."""
        return self.a_ids.astype(np.int64) << ID_BITS | self.b_ids

    def per_text(self, link_values: np.ndarray) -> np.ndarray:
        """Sum `link_values` over each text's links."""
        word_sums = segment_sums(link_values.astype(np.int64), self.offsets)
        return segment_sums(word_sums[self.words.codes], self.words.offsets)

    def groups(self) -> pa.Array:
        """Format each text's alignment groups as `a1,a2|b1;a3|b2,b3`."""
        is_group_end = self.ends_a & self.ends_b
        group_offsets = np.append(0, np.flatnonzero(is_group_end) + 1)
        sides = [
            pc.binary_join(
                to_list_array(
                    lengths_to_offsets(ends)[group_offsets],
                    pc.cast(ids[ends], pa.string()),
                ),
                ",",
            )
            for ids, ends in ((self.a_ids, self.ends_a), (self.b_ids, self.ends_b))
        ]
        groups = pc.binary_join_element_wise(*sides, "|")
        word_groups = pc.binary_join(
            to_list_array(lengths_to_offsets(is_group_end)[self.offsets], groups), ";"
        )
        return pc.binary_join(
            to_list_array(self.words.offsets, word_groups.take(self.words.codes)), ";"
        )


class Aligner:
    """Aligner for a tokenizer pair, initialized once per task."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        self._a = tokenizers.a
        self._b = SentencePieceProcessor(model_proto=tokenizers.b.serialised)
        self._spellings = (
            pa.array(self._a.spellings(), pa.binary()),
            pa.array(map(self._piece_bytes, range(len(self._b))), pa.binary()),
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Align `texts`; any that are null, empty or fail either round trip produce no words."""
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(" ", texts, "")
        data, offsets = to_utf8_buffer(pc.if_else(pc.equal(texts, ""), None, prefixed))
        is_word_start = find_word_starts(data) & (data == ord(" "))
        # Keep a trailing space with the preceding word, as B adds no prefix space to empty input.
        is_word_start[offsets[offsets > 0] - 1] = False
        words = split_at_boundaries(data, offsets, is_word_start)
        encodings = self._a.encode(words.distinct), self._encode_b(words.distinct)
        is_lossless = np.ones(len(words.distinct), bool)
        for ids, token_bytes in zip(encodings, self._spellings, strict=True):
            decoded = pc.binary_join(
                to_list_array(ids.offsets, token_bytes.take(ids.values)), b""
            )
            is_lossless &= np.asarray(
                pc.equal(decoded, words.distinct.cast(pa.binary()))
            )
        is_valid_text = (
            segment_sums((~is_lossless[words.codes]).astype(np.int32), words.offsets)
            == 0
        )
        codes = words.codes[np.repeat(is_valid_text, words.counts)]
        valid_words = TokenizedTexts(
            words.distinct.filter(is_lossless),
            lengths_to_offsets(is_lossless)[codes],
            lengths_to_offsets(words.counts * is_valid_text),
        )
        return self._link(
            valid_words,
            *(from_list_array(ids.filter(is_lossless))[1] for ids in encodings),
        )

    def _link(
        self, words: TokenizedTexts, a_ids: np.ndarray, b_ids: np.ndarray
    ) -> Alignment:
        data, word_ends = to_utf8_buffer(words.distinct)
        end_masks = np.zeros((2, len(data) + 1), bool)
        for mask, ids, token_bytes in zip(
            end_masks, (a_ids, b_ids), self._spellings, strict=True
        ):
            mask[np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids])] = True
        boundaries = np.flatnonzero(end_masks[0] | end_masks[1])
        ends_a, ends_b = end_masks.take(boundaries, axis=1)
        linked_ids = (
            a_ids[lengths_to_offsets(ends_a)[:-1]],
            b_ids[lengths_to_offsets(ends_b)[:-1]],
        )
        return Alignment(
            words,
            np.searchsorted(boundaries, word_ends, "right"),
            *linked_ids,
            ends_a,
            ends_b,
        )

    def _encode_b(self, words: pa.Array) -> pa.ListArray:
        unprefixed = pc.utf8_slice_codeunits(words, 1)
        list_type = pa.list_(pa.int32())
        batches = (
            unprefixed.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(unprefixed), _WORD_BATCH_SIZE)
        )
        ids = (
            self._b.encode(np.asarray(batch).tolist(), num_threads=1)
            for batch in batches
        )
        return pa.chunked_array(
            [pa.array(batch, list_type) for batch in ids], list_type
        ).combine_chunks()

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        if self._b.is_byte(piece_id):
            return int(piece[1:-1], 16).to_bytes()
        return piece.replace(SPACE_MARKER, " ").encode()
