"""Test the merge transducer against reference BPE and tiktoken, and test streaming decoding."""

import random
import struct
import subprocess
import sys
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from graphtables.llm import queries
from graphtables.llm.tokens.files import resolve_tokenizer_path
from graphtables.llm.tokens.ranked_bpe import (
    MergeRanks,
    TokenDecoder,
    WordEncoder,
    decode_by_ranks,
    encode_by_ranks,
)
from graphtables.llm.tokens.transducer import MergeTransducer
from graphtables.llm.tokens.utf8_stream import Utf8StreamDecoder
from tests.llm.support import EDGE_CASE_ROWS, documents, read_stored_rows
from tests.support import assert_same_rows, table

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return MergeRanks.load(resolve_tokenizer_path(queries.MERGE_RANKS_FILE))


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_bpe_merge(ranks, word):
    parts = [bytes([byte]) for byte in word]
    while mergeable := [
        i for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(mergeable, key=lambda i: ranks[parts[i] + parts[i + 1]])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def word_strategy(min_length, max_length):
    return st.text("abc", min_size=min_length, max_size=max_length).map(str.encode)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(word_strategy(2, 5), unique=True, min_size=4),
    st.lists(word_strategy(0, 30)),
    st.integers(1, 60),
)
def test_transducer_matches_reference_bpe_without_emitting_early(
    tokens, words, max_arcs
):
    ranks = SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(tokens, start=256)
    }
    transducer = MergeTransducer(ranks, max_arcs)
    for word in words:
        expected = pack_token_ids(reference_bpe_merge(ranks, word))
        assert b"".join(transducer.read(word)) == expected
        assert expected.startswith(transducer.read(word[: len(word) // 2])[0])
        assert len(transducer.arcs) <= max_arcs


def test_pending_tokens_are_bounded_for_very_long_words(vocabulary):
    transducer = MergeTransducer(vocabulary.ranks)
    assert not transducer.arcs
    for alphabet in (b"a", b" ", b"acgt"):
        _, pending = transducer.read(
            bytes(random.Random(0).choices(alphabet, k=200_000))
        )
        assert len(pending) <= len(pack_token_ids(range(8)))
    assert len(transducer.arcs) < 10_000


@pytest.mark.parametrize("pattern", [None, r"(\p{L}+ ?)+|\p{N}{1,3}|\s+|."])
def test_unicode_pretokenization_matches_tiktoken(vocabulary, pattern):
    vocabulary = MergeRanks(
        vocabulary.ranks, pattern or vocabulary.pattern, vocabulary.unassigned
    )
    rng = random.Random(1)
    code_points = [
        *range(0x3100),
        *range(0xE000, 0x40000, 37),
        *map(ord, vocabulary.unassigned[::40]),
    ]
    fragments = [
        " ",
        "  ",
        "\n",
        "'s",
        "'ll",
        "'",
        "a",
        "7",
        ".",
        "\x1c",
        "\x85",
        "\xa0",
        chr(0x3000),
    ]
    texts = [
        f"a{chr(cp)}'s {chr(cp)} {''.join(rng.choices(fragments, k=6))}"
        for cp in code_points
    ]
    actual = WordEncoder(vocabulary).encode(pa.array(texts)).to_pylist()
    assert actual == [
        pack_token_ids(ids) for ids in map(make_tiktoken_encoder(vocabulary), texts)
    ]


def test_whole_word_token_skips_merges_and_vocabulary_requires_all_bytes():
    encoder = WordEncoder(MergeRanks(SINGLE_BYTE_RANKS | {b"abc": 256}))
    assert encoder.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        pack_token_ids([256]),
        pack_token_ids(b"abcd"),
    ]
    with pytest.raises(ValueError, match="every single byte"):
        MergeRanks({b"a": 0})


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_chunked_utf8_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_decoder_emits_characters_once_complete_and_rejects_unknown_ids():
    decoder = TokenDecoder(MergeRanks(SINGLE_BYTE_RANKS | {b"ab": 300}))
    texts = decoder.stream([byte] for byte in "a€é".encode())
    assert list(texts) == ["a", "", "", "€", "", "é", ""]
    for unknown_id in (-1, 256, 301):
        with pytest.raises(IndexError):
            decoder.decode([unknown_id])


@pytest.mark.parametrize("as_binary", [False, True])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, as_binary):
    docs = documents(spark, EDGE_CASE_ROWS)
    encode = make_tiktoken_encoder(vocabulary)
    encoded = encode_by_ranks(docs.coalesce(2), vocabulary, docs.columns, as_binary)
    decoded = decode_by_ranks(encoded, vocabulary, encoded.columns)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = encode(text or "")
        expected.append(
            (
                doc_id,
                pack_token_ids(ids) if as_binary else ids,
                len(ids),
                text or "",
                "extra",
            )
        )
    assert_same_rows(
        decoded.select("doc_id", "ids", "n_tokens", "text", "`a.b`"), expected
    )


def test_decode_handles_null_ids_invalid_utf8_and_empty_input(spark):
    vocabulary = MergeRanks(SINGLE_BYTE_RANKS)
    encoded = table(
        spark,
        enumerate([None, [97, None], [], [97, 0xC3]]),
        "doc_id int, ids array<int>",
    )
    replaced_text = "a\N{REPLACEMENT CHARACTER}"
    assert_same_rows(
        decode_by_ranks(encoded, vocabulary), enumerate([None, None, "", replaced_text])
    )
    assert decode_by_ranks(
        encode_by_ranks(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_corpus_digests_match_tiktoken(spark, corpus_dir, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = encode(text or "")
        digests = (
            sha256(data).hexdigest()
            for data in (pack_token_ids(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_encodings(spark, corpus_dir), expected)


def test_vocabulary_unpickles_without_graphtables_installed(tmp_path):
    script = "import pickle, sys; sys.modules['graphtables'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(
        (MergeRanks(SINGLE_BYTE_RANKS), WordEncoder, TokenDecoder)
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
