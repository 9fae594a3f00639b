"""Test the corpus pipeline and run every query on empty tables. All texts are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from graphtables.llm import queries
from graphtables.llm.tokens.pieces import decode_pieces
from graphtables.plans.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words
from tests.support import arrow_table, collect_by_id, running_ahead

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

RESULT_SCHEMAS = {
    queries.personal_data_spans: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
        "base_sha256:string,spans:string,n_added:bigint"
    ),
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.token_shard_digests: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.document_languages: (
        "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,languages:string"
    ),
    queries.quality_grades: (
        "doc_id:bigint,held_out:boolean,expected_grade:double,score:double,keep:boolean"
    ),
    queries.benchmark_overlap: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.token_counts: "doc_id:bigint,n_tokens:bigint,n_unigram_tokens:bigint",
    queries.piece_encodings: (
        "doc_id:bigint,ids:array<int>,n_tokens:bigint,lossless:boolean,unigram_ids:array<int>"
    ),
    queries.benchmark_search: "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
    queries.byte_encodings: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.token_alignments: (
        "doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,"
        "count_sum:bigint,groups_sha256:string"
    ),
    corpus_pipeline.run: (
        "doc_id:bigint,lang:string,source:string,n_chars:bigint,ids:array<int>,n_tokens:bigint,"
        "lossless:boolean"
    ),
}

QUESTION = " ".join(random_words(1, 30))


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_pipeline_applies_stages_in_sequence(spark, tmp_path, piece_model):
    story, letter, essay = (" ".join(random_words(seed, 200)) for seed in (2, 3, 4))
    texts = {
        1: "1234 5678",
        2: None,
        3: story,
        4: story,
        5: f"{story} and more",
        6: f"{essay} {QUESTION.upper()}",
        7: f"{letter} ann@example.org",
        8: f"{' '.join(random_words(5, 900))} {QUESTION}",
    }
    rows = [
        (doc_id, text, "ww", None, len(text or "")) for doc_id, text in texts.items()
    ]
    folder = write_corpus(tmp_path, documents=rows, benchmark=[(1, QUESTION)])
    encoded = corpus_pipeline.run(spark, folder)
    decoded = decode_pieces(encoded, piece_model, keep=["doc_id", "n_chars"])
    expected = {3: story, 7: f"{letter} <EMAIL>", 8: texts[8]}
    actual = collect_by_id(decoded, "text", "n_chars", key="doc_id")
    assert actual == {doc_id: (text, len(text)) for doc_id, text in expected.items()}


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [9, 11, 11, 13, 13], strict=True)),
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, stage, rows_left
):
    folder = write_corpus(tmp_path, benchmark=[(1, "very same"), (None, None)])
    rows = [
        (doc_id, text, "ww" if doc_id else None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = documents(spark, rows, SCHEMAS["documents"])
    result = materialize(stage(spark, docs, folder))
    assert result.count() == rows_left
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.encode


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    with running_ahead(
        request, spark, write_corpus(tmp_path_factory.mktemp("empty"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", RESULT_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(started, query):
    result = started[query].result()
    assert result.schema.simpleString() == f"struct<{RESULT_SCHEMAS[query]}>"
    assert result.collect() == []
