"""Test byte-level BPE encoding, the bit/byte-plane shard format and token stores."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from graphtables.llm import queries
from graphtables.llm.tokens.byte_bpe import ByteBpe
from graphtables.llm.tokens.files import resolve_tokenizer_path
from graphtables.llm.tokens.planes import (
    DOCUMENT_DTYPE,
    ID_DTYPE,
    ShardReader,
    ShardWriter,
)
from graphtables.llm.tokens.shards import (
    ShardLayout,
    read_token_store,
    write_token_store,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, read_stored_rows
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0  　aZ1.,!é×ßíɏя漢😀",
    " ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library_ids():
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(database=None, deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library_ids, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.load(resolve_tokenizer_path("word_bpe_49k.json"))


def encode_shard(ids, plane_bits):
    stream = io.BytesIO()
    writer = ShardWriter(stream, block_ids=1001, plane_bits=plane_bits)
    writer.append(np.array([(1, True, len(ids))], DOCUMENT_DTYPE), ids)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_chunk_index_supports_arbitrary_range_reads(plane_bits):
    rng = np.random.default_rng(1)
    upper_bounds = (1, 200, 50_000, 2**32)
    ids = np.concatenate(
        [rng.integers(bound, size=1500, dtype=ID_DTYPE) for bound in upper_bounds]
    )
    reader = ShardReader(io.BytesIO(encode_shard(ids, plane_bits)))
    assert reader.chunks["n_ids"].tolist() == [1001] * 5 + [995]
    plane_counts = np.count_nonzero(reader.chunks["planes"], axis=1)
    assert (plane_counts[0], plane_counts[-1]) == (0, 32 / plane_bits)
    for start, stop in [(0, 6000), (0, 0), (1000, 1002), (1001, 2002), (5999, 6000)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("place", [500, -60, -1], ids=["chunk", "index", "footer"])
def test_detects_shard_corruption(place):
    # Deliberately corrupt the shard by flipping one bit.
    data = bytearray(
        encode_shard(np.random.default_rng(2).integers(50_000, size=3000), 8)
    )
    data[place] ^= 1
    with pytest.raises(ValueError, match="damaged|not a complete"):
        ShardReader(io.BytesIO(data)).read(0, 3000)


def test_corpus_shard_digests_match_reference_tokenizer(spark, corpus_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*library_ids(text), 0], ID_DTYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_shard_digests(spark, corpus_dir), expected)


def test_multi_shard_store_round_trips_edge_case_rows_and_ignores_orphan_file(
    spark, configure, tmp_path, tokenizer, library_ids
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    folder = str(tmp_path / "store")
    write_token_store(
        docs, tokenizer, folder, 50_256, ShardLayout(4096, 1, shard_ids=1)
    )
    assert len(list(Path(folder, "shards").iterdir())) > 3
    # Simulate a partial file left behind by a failed task.
    Path(folder, "shards", "000001-000-lost.ids").write_bytes(b"cut off")

    rows = read_token_store(spark, folder).orderBy("start").collect()
    sorted_doc_ids = sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None
    )
    assert [row["doc_id"] for row in rows] == [None, *sorted_doc_ids]
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], ID_DTYPE).tolist()) for row in rows
    ]
    assert_same_rows(
        actual,
        [(doc_id, [*library_ids(text), 50_256]) for doc_id, text in EDGE_CASE_ROWS],
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, tokenizer, folder, 0)
