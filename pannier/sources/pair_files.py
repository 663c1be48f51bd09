"""Text files with one ``user,business`` pair per line.

The format is simpler than CSV. Fields are not trimmed or unquoted, an empty field is a valid ID,
and the header may appear anywhere, any number of times. Any other line that does not contain
exactly one comma is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    left,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from pannier.runtime import spread

# The header line and the field separator of a pair file.
HEADER = "user_id,business_id"
SEPARATOR = ","

LINES_PER_PART = 2_000_000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MAX_EXCERPT_CHARS = 200
_IS_HEADER = f"line = '{HEADER}'"
_IS_MALFORMED = (
    f"(NOT contains(line, '{SEPARATOR}')"
    f" OR octet_length(substring_index(line, '{SEPARATOR}', 2)) < octet_length(line))"
)


class MalformedLineError(ValueError):
    """Raised when a strict load finds ``n_malformed`` lines that are neither a header nor a pair."""

    def __init__(self, n_malformed: int, file: str, line: str) -> None:
        super().__init__(
            f"{n_malformed:,} malformed line(s), such as {line!r} in {file}"
        )
        self.n_malformed = n_malformed


def read_pairs(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Read ``user_id`` and ``business_id`` pairs from a file, or recursively from a directory.

    With ``on_malformed="fail"`` the input is validated first, so the error is raised before any
    pair can be written and names the file. With ``"drop"`` malformed lines are skipped.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    lines_df = read_lines(spark.read, path)
    if on_malformed == "fail":
        example_expr = F.min(struct("file", left("line", lit(_MAX_EXCERPT_CHARS))))
        n_malformed, example = (
            malformed_lines(lines_df).agg(count("*"), example_expr).first()
        )
        if n_malformed:
            raise MalformedLineError(n_malformed, *example)
    return parse_pairs(lines_df)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each ``line`` with its source ``file``, using ``spark.read`` or ``spark.readStream``."""
    text_df = reader.option("recursiveFileLookup", "true").text(path)
    return text_df.selectExpr("_metadata.file_path AS file", "value AS line")


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the rows whose ``line`` is the header."""
    return lines_df.where(f"NOT {_IS_HEADER}")


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rows whose ``line`` is neither a header nor a pair."""
    return lines_df.where(_IS_MALFORMED)


def parse_pairs(lines_df: DataFrame) -> DataFrame:
    """Split each ``line`` into ``user_id`` and ``business_id``, skipping headers and malformed lines."""
    return (
        drop_headers(lines_df)
        .where(f"NOT {_IS_MALFORMED}")
        .selectExpr(
            f"substring_index(line, '{SEPARATOR}', 1) AS user_id",
            f"substring_index(line, '{SEPARATOR}', -1) AS business_id",
        )
    )


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by type and flag whether a strict load would accept the file.

    ``lines_df`` has the columns ``file_id``, ``line_no`` and ``line``.
    """
    return (
        lines_df.selectExpr(
            "file_id", "line_no", f"{_IS_HEADER} AS header", f"{_IS_MALFORMED} AS bad"
        )
        .groupBy("file_id")
        .agg(
            expr("count(1) AS n_lines"),
            expr("count_if(header) AS n_headers"),
            expr("count_if(NOT header AND NOT bad) AS n_pairs"),
            expr("count_if(bad) AS n_malformed"),
            expr("min(if(bad, line_no, NULL)) AS first_bad_line"),
            expr("NOT any(bad) AS accepted"),
        )
    )


def write_pair_files(lines_df: DataFrame, output_dir: str) -> None:
    """Restore archived rows of ``file_id``, ``line_no`` and ``line`` as text in a new directory.

    Each file becomes a ``file_id=<id>`` partition. Large files are written in parallel as part files.
    """
    partition_cols = ["file_id", "part"]
    partitioned_df = spread(
        lines_df.selectExpr("*", f"line_no div {LINES_PER_PART} AS part"),
        *partition_cols,
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*partition_cols, "line_no")
    starts_with_bom = col("line").startswith(_BYTE_ORDER_MARK)
    bom_prefix = lit("")
    # Readers strip a byte order mark at the start of a file, so double it if it is part of the data.
    if not lines_df.where(starts_with_bom).isEmpty():
        is_first_line = (
            row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no"))
            == 1
        )
        bom_prefix = when(is_first_line & starts_with_bom, _BYTE_ORDER_MARK)
    text_df = partitioned_df.select(
        *partition_cols, concat_ws("", bom_prefix, "line").alias("line")
    )
    text_df.write.partitionBy(*partition_cols).text(output_dir)
