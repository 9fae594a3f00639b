"""Test token alignment against a reference that encodes full texts with the tokenizer libraries."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from graphtables.llm import queries
from graphtables.llm.common.perfect_hash import NOT_FOUND, PerfectHash
from graphtables.llm.tokens.aligner import TokenizerPair
from graphtables.llm.tokens.alignment import align_tokens, count_links
from graphtables.llm.tokens.files import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, read_stored_rows
from tests.support import assert_same_rows

ROWS = [(doc_id, text and text[:150_000]) for doc_id, text in EDGE_CASE_ROWS] + [
    *[(10, " "), (11, "  two  spaces "), (12, "<s> <unk> <0x41> <|endoftext|>")],
    *[
        (13, "a word mark ▁ is not spelled back"),
        (14, "it's \xa0 a\n b\x85 c 1234 ..."),
    ],
]


@pytest.fixture(scope="module")
def files():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER), resolve_tokenizer_path(
        queries.PIECE_MODEL
    )


@pytest.fixture(scope="module")
def counts(spark, files):
    return count_links(
        documents(spark, ROWS).repartition(5), TokenizerPair.load(*files)
    )


def reference_alignment(rows, files):
    """Compute the expected rows of `align_tokens` and of the token pair table."""
    a = Tokenizer.from_file(files[0])
    b = SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True

    def piece_to_bytes(piece_id):
        piece = b.id_to_piece(piece_id).replace("▁", " ")
        return bytes.fromhex(piece[3:5]) if b.is_byte(piece_id) else piece.encode()

    doc_alignments = []
    for doc_id, text in rows:
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            a_ids = b_ids = []
        sizes = [len(a.id_to_token(i)) for i in a_ids], [
            len(piece_to_bytes(i)) for i in b_ids
        ]
        byte_to_token = [
            [idx for idx, size in enumerate(side) for _ in range(size)]
            for side in sizes
        ]
        links = [(a_ids[i], b_ids[j]) for i, j in set(zip(*byte_to_token, strict=True))]
        ends = [
            {end: n for n, end in enumerate(accumulate(side, initial=0))}
            for side in sizes
        ]
        shared_boundaries = [
            (ends[0][end], ends[1][end]) for end in ends[0] if end in ends[1]
        ]
        groups = [
            (a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(shared_boundaries)
        ]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        doc_alignments.append(
            ((doc_id, len(a_ids), len(b_ids), len(groups)), links, serialized)
        )
    doc_freq = Counter(pair for _, links, _ in doc_alignments for pair in set(links))
    max_freq = defaultdict(int)
    for (a_id, _), count in doc_freq.items():
        max_freq[a_id] = max(max_freq[a_id], count)
    is_best = {pair: count == max_freq[pair[0]] for pair, count in doc_freq.items()}
    aligned = [
        (
            *stats,
            len(links),
            sum(map(is_best.get, links)),
            sum(map(doc_freq.get, links)),
            serialized,
        )
        for stats, links, serialized in doc_alignments
    ]
    return aligned, [(*pair, doc_freq[pair], is_best[pair]) for pair in doc_freq]


@pytest.mark.parametrize("size", [0, 1, 64, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(size):
    random_keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size + 1000)
    keys = random_keys[:size]
    unknown_keys = random_keys[size:]
    perfect_hash = PerfectHash(np.tile(keys, 2))
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert (perfect_hash.keys[perfect_hash.slots(keys)] == keys).all()
    assert set(perfect_hash.slots(unknown_keys)) == {NOT_FOUND}


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0], ids=["hashed", "joined"])
def test_edge_case_alignments_match_reference(spark, files, counts, broadcast_pairs):
    expected_alignments, expected_pairs = reference_alignment(ROWS, files)
    docs = documents(spark, ROWS).coalesce(2)
    assert_same_rows(align_tokens(docs, counts, broadcast_pairs), expected_alignments)
    assert_same_rows(counts.table(), expected_pairs)


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0], ids=["hashed", "joined"])
def test_unseen_links_have_zero_counts(spark, counts, broadcast_pairs):
    docs = documents(spark, [(1, "purple elephant")])
    result = align_tokens(docs, counts, broadcast_pairs).first()
    assert result["n_links"] > 0 == result["n_best"] == result["count_sum"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no_rows", "no_text"])
def test_corpus_without_tokens_has_zero_counts(spark, counts, rows):
    docs = documents(spark, rows)
    result = align_tokens(docs, count_links(docs, counts.tokenizers))
    assert_same_rows(result, [(doc_id, *[0] * 6, "") for doc_id, _ in rows])


def test_stored_document_alignments_match_reference(spark, data_dir, files):
    aligned, _ = reference_alignment(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), files
    )
    expected = [
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in aligned
    ]
    assert_same_rows(queries.token_alignments(spark, data_dir), expected)
