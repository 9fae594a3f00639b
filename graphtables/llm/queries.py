"""Queries that run each corpus operator on a full stored table, given a session and a folder.

Queries that need neither a model nor a tokenizer are followed by the equivalent DuckDB SQL.
"""

from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from graphtables.llm.decontamination import find_overlap
from graphtables.llm.jaccard import SimilarityConfig, find_similarity_groups
from graphtables.llm.language import fit_language_model, identify_languages
from graphtables.llm.neighbours import build_index, calibrate, search
from graphtables.llm.pii.detection import find_pii, fit_span_model
from graphtables.llm.pii.rules import KINDS
from graphtables.llm.pii.seeding import generate_synthetic_annotations
from graphtables.llm.quality import fit_quality, grade_quality
from graphtables.llm.search import rank_documents
from graphtables.llm.tables import read_table
from graphtables.llm.tokens.aligner import TokenizerPair
from graphtables.llm.tokens.alignment import align_tokens, count_links
from graphtables.llm.tokens.byte_bpe import ByteBpe
from graphtables.llm.tokens.counting import count_tokens
from graphtables.llm.tokens.files import resolve_tokenizer_path
from graphtables.llm.tokens.lattice import PieceModel
from graphtables.llm.tokens.pieces import encode_pieces
from graphtables.llm.tokens.ranked_bpe import (
    MergeRanks,
    decode_by_ranks,
    encode_by_ranks,
)
from graphtables.llm.tokens.shards import read_token_store, write_token_store
from graphtables.llm.toxicity import fit_toxicity, score_toxicity
from graphtables.plans.scratch import create_temp_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MERGE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Ordinal grades derived from the stored `quality` and `toxic` labels.
JUNK, SOUND_BUT_TOXIC, CLEAN = range(3)

_LOWER_CASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find PII spans in each document: email and IP addresses, card and phone numbers.

    `n_<kind>` and `base_sha256` cover strict rule matches only. `spans` lists those matches and
    the `n_added` spans detected by the model, each formatted as `kind:start:end`.
    """

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, folder, "documents")
    strict_spans = F.filter("spans", lambda span: span["strict"])
    return find_pii(docs, fit_span_model(generate_synthetic_annotations(docs))).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(strict_spans)).cast("long").alias("n_added"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding a 20% `held_out` fold from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def token_shard_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    store_dir = create_temp_dir(spark)
    tokenizer = ByteBpe.load(resolve_tokenizer_path(BYTE_TOKENIZER))
    write_token_store(
        read_table(spark, folder, "documents"), tokenizer, store_dir, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language, excluding a 25% `held_out` fold from training.

    `languages` lists every language detected in the document.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    languages = array_join("mixture.lang", ",").alias("languages")
    return predictions.select("doc_id", held_out, "lang_pred", "score", languages)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade, excluding a 20% `held_out` fold from training.

    `score` is the probability of a grade above `JUNK`, and `keep` is true when `score >= 0.5`.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    non_junk_grade = when(col("toxic") == 1, SOUND_BUT_TOXIC).otherwise(CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, non_junk_grade)
    ratings = (
        read_table(spark, folder, "labels").filter(~held_out).withColumn("grade", grade)
    )
    graded_df = grade_quality(
        docs, fit_quality(docs, ratings), min_grade=SOUND_BUT_TOXIC
    )
    score = col("tail_probability")
    return graded_df.select(
        "doc_id",
        held_out,
        "expected_grade",
        score.alias("score"),
        (score >= 0.5).alias("keep"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and report the matched items.

    A document is `contaminated` if at least 5% of its words are covered.
    """
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w,
        least(len(w), 13) AS n
    FROM benchmark
), windows AS (
    SELECT item_id, n, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM items WHERE n > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w)
), covered AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM stretches JOIN windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item) AS found,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(places, 0) AS n_hit, coalesce(found, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by linking documents with 4-word shingle Jaccard similarity >= 0.85."""
    config = SimilarityConfig(shingle_words=4, threshold=Fraction(85, 100))
    return find_similarity_groups(read_table(spark, folder, "documents"), config)


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([w[i:i + 3] FOR i IN range(1, greatest(len(w) - 2, 2))]) AS shingle
    FROM docs WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), linked AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT dst, origin FROM reached JOIN linked ON src = doc_id WHERE origin < dst
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
GROUP BY doc_id
"""


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 10 nearest to each one whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return search(index, queries, k=10, visits=calibrate(index, queries, k=10).visits)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's SentencePiece tokens under native and unigram segmentation."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    return count_tokens(
        read_table(spark, folder, "documents"), model, with_unigram=True
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips.

    `unigram_ids` is the segmentation with the highest total score, regardless of BPE merges.
    """
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    return encode_pieces(
        read_table(spark, folder, "documents"), model, with_unigram=True
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents per benchmark item, using BM25 with k1 = 0.8 and b = 0.75."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark, k=10)


_TERMS = rf"regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

BENCHMARK_SEARCH_SQL = f"""
WITH counted AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents) GROUP BY ALL
), described AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY doc_id) AS n,
        count(DISTINCT doc_id) OVER () AS docs, sum(tf) OVER () AS occurrences
    FROM counted
), scored AS (
    SELECT item_id, doc_id,
        sum(floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * docs // occurrences))))::BIGINT
        AS score
    FROM (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark) JOIN described USING (term)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scored QUALIFY rank <= 10
"""


def byte_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = MergeRanks.load(resolve_tokenizer_path(MERGE_RANKS_FILE))
    encoded_df = encode_by_ranks(
        read_table(spark, folder, "documents"), vocabulary, packed=True
    )
    hashed_df = encoded_df.withColumn("ids_sha256", sha2("ids", 256))
    keep_cols = ["doc_id", "n_tokens", "ids_sha256"]
    decoded_df = decode_by_ranks(hashed_df, vocabulary, keep_cols)
    return decoded_df.select(*keep_cols, sha2("text", 256).alias("decoded_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, with link frequency statistics."""
    docs = read_table(spark, folder, "documents")
    tokenizers = TokenizerPair.load(
        resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(PIECE_MODEL)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned_df = align_tokens(docs, count_links(docs, tokenizers))
    return aligned_df.withColumn("groups_sha256", digest).drop("groups")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
