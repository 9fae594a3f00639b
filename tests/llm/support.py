"""Helpers for building small test corpora. All text here is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "score",
        "label",
        "draw",
        "token",
        "tokens",
        "size",
        "position",
        "spans",
        "ids",
    ),
    *(
        "text_key",
        "component_id",
        "n_tokens",
        "mixture",
        "lang_pred",
        "leaf",
        "_tag",
        "a.b",
    ),
)


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words that contain no digits."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(length))
    return [
        "w" + word_id.translate(str.maketrans("0123456789", "abcdefghij"))
        for word_id in word_ids
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "x"),
    (5, "12 34 !?"),
    (6, "Émile ẞ İ ǅ 😀 漢字  é \x00  \n\n  <|endoftext|> 　 end  "),
    (7, "the very same row"),
    (7, "the very same row"),
    (8, "one id with one text"),
    (8, "the same id with another"),
    (None, "a row without an id"),
    (-(2**63), " ".join(random_words(0, 450_000))),
    (2**63 - 1, "y" * 30_000),
]


def documents(
    spark: SparkSession, rows: Iterable, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from `rows`, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    return table(spark, rows, schema).select(
        "*", *(lit("extra").alias(n) for n in CONFLICTING_COLUMNS)
    )


def read_stored_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(rows[column].to_pylist() for column in columns), strict=True))
