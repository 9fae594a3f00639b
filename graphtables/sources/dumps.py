"""Tab-separated graph dumps: `id<TAB>title` vertex files and `src<TAB>dst` edge files.

Files are UTF-8 with LF, CRLF or CR line endings and no headers, quoting or comments. Values are
not trimmed, so `7` and `07` are different ids. Files are read as plain text because the CSV
reader would truncate a title at its next tab and convert an empty field to null.
"""

from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    nullif,
    pmod,
    raise_error,
    row_number,
    when,
    xxhash64,
)

from graphtables.functions.text import has_tab, split_at_first_tab, strip_trailing_cr
from graphtables.graph import Graph
from graphtables.plans.partitioning import get_shuffle_partitions
from graphtables.plans.scratch import ScratchSpace
from graphtables.sources.folders import require_path

MalformedMode = Literal["error", "drop"]

VERTEX_FIELDS = ("id", "title")
EDGE_FIELDS = ("src", "dst")

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory recursively, into `line` and `file` columns."""
    require_path(spark, path)
    lines = spark.read.schema("line string").text(path, recursiveFileLookup=True)
    return lines.select("line", col("_metadata.file_path").alias("file"))


def parse_lines(
    lines: DataFrame, fields: tuple[str, str], malformed: MalformedMode = "error"
) -> DataFrame:
    """Split `line` at the first tab and replace it with the two columns named in `fields`.

    A line without a tab fails the job when `malformed` is "error" and is skipped when "drop".
    """
    line = col("line")
    if malformed == "drop":
        is_valid = has_tab(line)
    elif malformed == "error":
        parse_error = raise_error(concat(lit("line without a tab: "), line))
        is_valid = when(has_tab(line), True).otherwise(parse_error)
    else:
        raise ValueError(f"malformed must be 'error' or 'drop', not {malformed!r}")
    return (
        lines.filter(is_valid)
        .select("*", *split_at_first_tab(line, *fields))
        .drop("line")
    )


def parse_line_table(lines: DataFrame, fields: tuple[str, str]) -> DataFrame:
    """Parse a table of raw lines, stripping a trailing CR and dropping lines without a tab."""
    return parse_lines(
        lines.withColumn("line", strip_trailing_cr(col("line"))), fields, "drop"
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the rows that `parse_lines` cannot split."""
    return lines.filter(~has_tab(col("line")))


def read_vertices(
    spark: SparkSession, path: str, malformed: MalformedMode = "error"
) -> DataFrame:
    """Read vertex files into `id, title` rows without deduplicating."""
    return parse_lines(read_lines(spark, path).select("line"), VERTEX_FIELDS, malformed)


def read_edges(
    spark: SparkSession, path: str, malformed: MalformedMode = "error"
) -> DataFrame:
    """Read edge files into `src, dst` rows without deduplicating."""
    return parse_lines(read_lines(spark, path).select("line"), EDGE_FIELDS, malformed)


def read_dump(
    spark: SparkSession, folder: str, malformed: MalformedMode = "error"
) -> Graph:
    """Read the raw graph from `<folder>/vertices` and `<folder>/edges`."""
    return Graph(
        read_vertices(spark, f"{folder}/vertices", malformed),
        read_edges(spark, f"{folder}/edges", malformed),
    )


def parse_dump(scratch: ScratchSpace, folder: str) -> tuple[Graph, DataFrame]:
    """Parse a dump in one scan, returning the raw graph and its malformed `line, file` rows.

    The parsed fields are materialized in `scratch`, which is much cheaper to reread than the text.
    """
    line = col("line")
    vertices, edges = (
        read_lines(scratch.spark, f"{folder}/{part}").withColumn("part", lit(part))
        for part in ("vertices", "edges")
    )
    fields = [
        *split_at_first_tab(line, "head", "rest"),
        when(~has_tab(line), col("file")),
    ]
    parsed = (
        vertices.union(edges)
        .select("part", *fields)
        .toDF("part", "head", "rest", "file")
    )
    parsed = scratch.store(parsed).rows
    is_valid = col("file").isNull()

    def select_table(part: str, cols: tuple[str, str]) -> DataFrame:
        return (
            parsed.filter(is_valid & (col("part") == part))
            .select("head", "rest")
            .toDF(*cols)
        )

    graph = Graph(
        select_table("vertices", VERTEX_FIELDS), select_table("edges", EDGE_FIELDS)
    )
    return graph, parsed.filter(~is_valid).select(col("head").alias("line"), "file")


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write a table of `file_name, line` rows back to text files in a new directory.

    Output is partitioned by file name, so a large file can be written by multiple tasks.

    Readers strip a byte order mark (BOM) at the start of a file. Lines that begin with a BOM are
    therefore written to separate part files, each prefixed with an extra BOM.
    """
    line, observation = col("line"), Observation()
    has_bom = line.startswith(_BYTE_ORDER_MARK).eqNullSafe(True)
    lines = lines.select(nullif("file_name", lit("")).alias("file_name"), "line")
    observed = lines.observe(observation, count_if(has_bom).alias("marked"))
    observed.filter(~has_bom).write.partitionBy("file_name").text(folder)
    if observation.get["marked"]:
        part_id = pmod(xxhash64(line), lit(get_shuffle_partitions(lines.sparkSession)))
        row_num = row_number().over(
            Window.partitionBy("file_name", "part").orderBy(line)
        )
        bom_lines = (
            lines.filter(has_bom)
            .withColumn("part", part_id)
            .withColumn("number", row_num)
        )
        prefixed = when(col("number") == 1, concat(lit(_BYTE_ORDER_MARK), line))
        ordered = bom_lines.sortWithinPartitions("file_name", "part", "number")
        writer = ordered.select(
            "file_name", "part", prefixed.otherwise(line)
        ).write.mode("append")
        writer.option("maxRecordsPerFile", 0).partitionBy("file_name", "part").text(
            folder
        )
