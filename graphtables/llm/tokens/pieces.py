"""SentencePiece encoding and decoding. Encoding uses Viterbi search with prefix sharing."""

from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from graphtables.llm.common.arrays import to_list_array
from graphtables.llm.common.batches import annotate_with_setup, column, map_batches
from graphtables.llm.common.words import TokenizedTexts
from graphtables.llm.tokens.lattice import (
    EMPTY_PREFIX,
    MAX_SHARED_WORD_LENGTH,
    SPACE_MARKER,
    PIECE,
    SLICE_BYTES,
    Lattice,
    PieceModel,
)


class PieceCodec:
    """Encodes and decodes batches of texts within one task."""

    def __init__(self, model: PieceModel) -> None:
        self._lattice = Lattice(model)
        processor = self._lattice.processor
        self._marks_start = processor.normalize("a").startswith(SPACE_MARKER)
        self._spellings = pa.array(
            map(self._spelling, range(len(processor))), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        return self.encode_words(self.words(texts))

    def words(self, texts: pa.Array) -> TokenizedTexts:
        """Pre-tokenize texts into words that any variant of the same model can encode."""
        return self._lattice.marked_words(texts).sorted()

    def encode_words(self, words: TokenizedTexts) -> pa.ListArray:
        """Encode each pre-tokenized text as a list of piece ids."""
        ids, offsets = array("i"), array("i", [0])
        for word_ids in segment_sorted(self._lattice, words.strings()):
            ids.extend(word_ids)
            offsets.append(len(ids))
        return words.expand(to_list_array(np.array(offsets), np.array(ids)))

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text."""
        piece_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        joined = pc.if_else(
            ids.is_valid(), pc.binary_join(piece_bytes, b""), None
        ).to_pylist()
        dummy_prefix = b" " if self._marks_start else b""
        return [
            (
                None
                if text is None
                else text.removeprefix(dummy_prefix).decode(errors="replace")
            )
            for text in joined
        ]

    def _spelling(self, piece_id: int) -> bytes:
        processor = self._lattice.processor
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()


def segment_sorted(lattice: Lattice, words: Iterable[str]) -> Iterator[Sequence[int]]:
    """Yield the piece ids of each word.

    Iterating over sorted words is a depth-first traversal of their trie. `path` holds the forward
    states from the root, so only characters after the prefix shared with the last word are scored.
    """
    path, prev_word = [EMPTY_PREFIX], ""
    for word in words:
        if len(word) > MAX_SHARED_WORD_LENGTH:
            yield _segment_long(lattice, word)
            continue
        prefix_length = 0
        for prev_char, curr_char in zip(prev_word, word):
            if prev_char != curr_char:
                break
            prefix_length += 1
        del path[prefix_length + 1 :]
        for character in word[prefix_length:]:
            path.append(lattice.extend(path, character))
        reversed_ids, end, prev_word = [], len(word), word
        while end:
            piece = path[end][PIECE]
            reversed_ids += lattice.ids_of(piece)[::-1]
            end -= len(piece)
        yield reversed_ids[::-1]


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    with_unigram: bool = False,
) -> DataFrame:
    """Return the `keep` columns and `ids, n_tokens, lossless` for every row, including duplicates.

    `lossless` indicates whether the text round-trips through decoding. It does unless the model
    normalizes the text or lacks one of its characters, or the text contains the space marker. Null
    or empty text has no ids. Each task encodes its own distinct words, so no shuffle is needed.

    `with_unigram` adds `unigram_ids`, the segmentation with the highest total score. Output columns
    replace `keep` columns with the same name.
    """

    def build_codecs() -> list[PieceCodec]:
        return list(map(PieceCodec, model.readings(with_unigram)))

    def encode_batch(codecs: list[PieceCodec], texts: pa.Array) -> Sequence:
        words = codecs[0].words(texts)
        ids, *unigram_ids = (codec.encode_words(words) for codec in codecs)
        decoded = pa.array(codecs[0].decode(ids), texts.type)
        return (
            ids,
            ids.value_lengths(),
            pc.equal(decoded, texts.fill_null("")),
            *unigram_ids,
        )

    fields = "ids array<int>, n_tokens long, lossless boolean"
    fields += ", unigram_ids array<int>" * with_unigram
    return annotate_with_setup(
        docs, build_codecs, encode_batch, fields, keep, SLICE_BYTES
    )


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `text` decoded from the `ids` column.

    A null array or null element yields null. Invalid UTF-8 decodes to replacement characters, and
    an out-of-vocabulary id raises an error.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        codec = PieceCodec(model)
        for batch in batches:
            *keep_arrays, ids = batch.columns
            yield *keep_arrays, codec.decode(ids)

    keep_cols = [column(name) for name in keep if name.lower() not in ("ids", "text")]
    schema = StructType([*encoded_df.select(*keep_cols).schema]).add("text", "string")
    projected_df = encoded_df.select(*keep_cols, col("ids").cast("array<int>"))
    aliases = [f"kept_{index}" for index in range(len(keep_cols))]
    return map_batches(projected_df.toDF(*aliases, "ids"), decode_batches, schema)


def _segment_long(lattice: Lattice, word: str) -> array:
    """Segment a long word, storing only the length of each prefix's last piece for backtracking."""
    lengths = array("H", (len(state[PIECE]) for state in lattice.sweep(word)))
    ids, end = array("i"), len(word)
    while end:
        start = end - lengths[end - 1]
        ids.extend(reversed(lattice.ids_of(word[start:end])))
        end = start
    ids.reverse()
    return ids
