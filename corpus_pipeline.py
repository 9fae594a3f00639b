"""From raw documents to training tokens, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes a session, the documents that the stage before it kept, and the folder of tables.
All but the last return the columns that they were given. An empty table stays empty, and every
stage reads whole texts, however long.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from graphtables.llm.decontamination import drop_contaminated
from graphtables.llm.jaccard import drop_near_duplicates
from graphtables.llm.language import drop_unidentified, fit_language_model
from graphtables.llm.pii.detection import fit_span_model, redact
from graphtables.llm.pii.seeding import generate_synthetic_annotations
from graphtables.llm.queries import PIECE_MODEL
from graphtables.llm.tables import read_table
from graphtables.llm.tokens.files import resolve_tokenizer_path
from graphtables.llm.tokens.lattice import PieceModel
from graphtables.llm.tokens.pieces import encode_pieces
from graphtables.plans.scratch import ScratchSpace, temporary_results
from graphtables.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the existing labels and drop unidentified documents.

    Null and empty texts are dropped. Remaining unlabeled documents get the predicted language.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Clusters use a Jaccard threshold of 0.8 on 5-word shingles. Null and blank texts match
    nothing, so they are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts have no words to match, so they are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped.

    Null and empty texts are left unchanged.
    """
    redacted = redact(docs, fit_span_model(generate_synthetic_annotations(docs)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece `ids`, verified by a round-trip decode.

    Null and empty texts produce no ids. Existing `ids`, `n_tokens` and `lossless` columns are
    overwritten.
    """
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    return encode_pieces(
        docs, model, keep=[name for name in docs.columns if name != "text"]
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed to shared storage, so losing an executor only reruns its
    own tasks. A stage's input and temporary tables are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    with ScratchSpace(spark, drop_shuffles=True) as scratch:
        for _, stage in STAGES:
            with temporary_results():
                checkpoint = scratch.store(
                    stage(spark, docs, sf_dir), replaces=checkpoint
                )
            docs = checkpoint.rows
        return scratch.keep(checkpoint)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
