"""Test piece encoding, decoding and counting against SentencePiece and brute-force references."""

import random
import re
import struct
import tracemalloc
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from graphtables.llm import queries
from graphtables.llm.tokens import counting
from graphtables.llm.tokens.counting import CountingTrie, count_tokens
from graphtables.llm.tokens.lattice import SPACE_MARKER, Lattice, PieceModel
from graphtables.llm.tokens.pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    segment_sorted,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, read_stored_rows
from tests.support import assert_same_rows, collect_by_id, table

TEXT_FRAGMENTS = [
    *"  \n\t\rabt1.,!é漢😀ﬁ”",
    SPACE_MARKER,
    "in",
    "the",
    "tion",
    "===",
    "        ",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_proto=piece_model.serialised)


@pytest.fixture(scope="module")
def codec(piece_model):
    return PieceCodec(piece_model)


def build_unigram_model(scores):
    """Build a unigram model from piece scores by serialising the protobuf manually."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    for piece, score in scores.items():
        pieces.append(
            encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        )
    return PieceModel(b"".join(encode_field(1, piece) for piece in pieces))


def best_segmentation_score(word, score_fn):
    """Return the maximum total score over all segmentations of `word`."""
    splits = [(score_fn(word[:i]), word[i:]) for i in range(1, len(word) + 1)]
    totals = [
        score + best_segmentation_score(suffix, score_fn)
        for score, suffix in splits
        if score is not None
    ]
    return max(totals) if word else 0


@given(TEXTS)
@settings(database=None, deadline=None, max_examples=500)
def test_bpe_encoding_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids) == [text.replace(SPACE_MARKER, " ") for text in texts]


def test_unigram_encoding_matches_sentencepiece():
    rng = random.Random(1)
    stems = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    pieces = sorted(
        {
            SPACE_MARKER,
            *"abc",
            *stems[:40],
            *(SPACE_MARKER + stem for stem in stems[40:]),
        }
    )
    model = build_unigram_model(
        {piece: -rng.randrange(64, 2048) / 64 for piece in pieces}
    )
    texts = ["".join(rng.choices("aabbcc ", k=40)) for _ in range(200)]
    expected = SentencePieceProcessor(model_proto=model.serialised).encode(
        texts, num_threads=1
    )
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_unigram_mode_maximises_total_score(piece_model, library):
    def get_piece_score(piece):
        return library.get_score(library[piece]) if library[piece] else None

    words = sorted(
        SPACE_MARKER + word
        for word in ["international", "interned", "thethe", "éclair", "in"]
    )
    segmentations = segment_sorted(
        Lattice(PieceModel(piece_model.serialised, as_unigram=True)), words
    )
    totals = [sum(map(library.get_score, ids)) for ids in segmentations]
    assert totals == [best_segmentation_score(word, get_piece_score) for word in words]


def test_shared_prefix_is_scored_once(piece_model, monkeypatch):
    lattice, calls = Lattice(piece_model), []
    original_extend = lattice.extend
    monkeypatch.setattr(
        lattice, "extend", lambda *args: calls.append(1) or original_extend(*args)
    )
    words = ["tea", "inn", "team", "in", "tear", "ten"]
    prefixes = {word[: end + 1] for word in words for end in range(len(word))}
    lengths = list(map(len, segment_sorted(lattice, sorted(words))))
    assert len(calls) == len(prefixes)
    counts = dict(zip(words, map(CountingTrie(lattice).insert, words), strict=True))
    assert len(calls) == 2 * len(prefixes)
    assert [counts[word] for word in sorted(words)] == lengths


def test_corpus_encodings_and_token_counts_match_reference(spark, corpus_dir, library):
    rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    scores = {library.id_to_piece(i): library.get_score(i) for i in range(len(library))}

    @cache
    def viterbi_segment(word):
        """Return the best total score and its ids. The longest final piece is tried first, so it wins ties."""
        if not word:
            return 0, ()
        suffixes = [word[i:] for i in range(len(word)) if word[i:] in scores]
        last_pieces = [
            (len(piece), scores[piece], [library[piece]]) for piece in suffixes
        ]
        byte_fallback_ids = [library[f"<0x{byte:02X}>"] for byte in word[-1].encode()]
        last_pieces += (
            []
            if word[-1] in scores
            else [(1, min(scores.values()) - 10, byte_fallback_ids)]
        )
        splits = [
            (viterbi_segment(word[:-size]), score, ids)
            for size, score, ids in last_pieces
        ]
        candidates = [
            (total + score, (*prefix_ids, *ids))
            for (total, prefix_ids), score, ids in splits
        ]
        return max(candidates, key=lambda candidate: candidate[0])

    expected = []
    for doc_id, text in rows:
        words = re.findall(
            f"{SPACE_MARKER}+[^{SPACE_MARKER}]*", library.normalize(text)
        )
        unigram_ids = [
            token_id for word in words for token_id in viterbi_segment(word)[1]
        ]
        expected.append(
            (doc_id, ids := library.encode(text), len(ids), True, unigram_ids)
        )
    assert_same_rows(queries.piece_encodings(spark, corpus_dir), expected)
    counts = [
        (doc_id, count, len(unigram_ids))
        for doc_id, _, count, _, unigram_ids in expected
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), counts)


def test_segmentation_maximises_score_and_breaks_ties_by_longer_final_pieces():
    def enumerate_segmentations(word):
        prefixes = [word[:i] for i in range(1, len(word) + 1) if word[:i] in scores]
        results = [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(word[len(prefix) :])
        ]
        return results if word else [[]]

    def ranking_key(pieces):
        return sum(map(scores.get, pieces)), [len(piece) for piece in reversed(pieces)]

    scores = {
        SPACE_MARKER: -1,
        "a": -1,
        "b": -1,
        "aa": -2,
        "ab": -2,
        "ba": -2,
        "aab": -3,
        "bab": -2,
    }
    lattice = Lattice(build_unigram_model(scores))
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(300)}
    )
    best_segmentations = [
        max(enumerate_segmentations(word), key=ranking_key) for word in words
    ]
    expected = [
        [lattice.processor[piece] for piece in pieces] for pieces in best_segmentations
    ]
    assert list(segment_sorted(lattice, words)) == expected
    assert list(map(CountingTrie(lattice).insert, words)) == list(
        map(len, best_segmentations)
    )


def test_text_without_whitespace_has_bounded_memory_per_character(piece_model, library):
    text = "".join(random.Random(3).choices("acgt", k=60_000))
    lattice = Lattice(piece_model)
    expected = library.encode(text)
    assert CountingTrie(lattice).insert(SPACE_MARKER + text) == len(expected)
    tracemalloc.start()
    (ids,), _ = segment_sorted(lattice, [SPACE_MARKER + text]), CountingTrie(
        lattice
    ).insert(SPACE_MARKER + text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(ids) == expected and peak_bytes < 16 * len(text)


def test_edge_case_rows_round_trip(spark, piece_model):
    decoded = decode_pieces(
        encode_pieces(documents(spark, EDGE_CASE_ROWS), piece_model), piece_model
    )
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS])


def test_edge_case_token_counts_are_unaffected_by_trie_resets(
    spark, piece_model, library, monkeypatch
):
    monkeypatch.setattr(counting, "MAX_NODES", 50)
    expected = [
        (doc_id, len(library.encode(text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        count_tokens(documents(spark, EDGE_CASE_ROWS), piece_model), expected
    )


def test_literal_space_marker_is_flagged_as_lossy(spark, piece_model):
    encoded = encode_pieces(
        documents(spark, [(1, f"a{SPACE_MARKER}b"), (2, "a b")]), piece_model
    )
    assert collect_by_id(encoded, "lossless", key="doc_id") == {1: False, 2: True}


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark, piece_model, library):
    word_ids = library.encode("word")
    lead_byte_id = library["<0xC3>"]
    rows = enumerate(
        [
            None,
            [],
            [None, *word_ids],
            [library.bos_id(), *word_ids, library.eos_id()],
            [lead_byte_id],
        ]
    )
    decoded = decode_pieces(
        table(spark, rows, "doc_id long, ids array<long>"), piece_model
    )
    assert collect_by_id(decoded, "text", key="doc_id") == {
        0: None,
        1: "",
        2: None,
        3: "word",
        4: "�",
    }
