"""Read and write the text report, which lists candidate itemsets followed by frequent itemsets.

Each section has one line of sorted itemsets per itemset size, followed by a blank line::

    Candidates:
    ('a'),('b'),('c')

    ('a', 'b')

    Frequent Itemsets:
    ('a'),('b')

By default, a report is written as a directory of part files that produce this text when
concatenated in manifest order. It can also be written as a single file.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    some,
    sort_array,
    split,
    substring,
    when,
)

from pannier.functions.itemsets import ENTRY_CLOSE, ENTRY_OPEN, ENTRY_SEPARATOR
from pannier.operators.ranking import (
    number_rows,
    number_sorted,
    partition_run_stats,
    with_serials,
)
from pannier.operators.sets import format_itemsets
from pannier.runtime import (
    Workspace,
    checkpoint,
    checkpoint_with,
    literal_rows,
    union_all,
    workspace,
    checkpoint_to_parquet,
)
from pannier.sources.storage import Folder, replacing

# The report's section headings, in order, and its terminators and delimiters.
HEADINGS = ("Candidates", "Frequent Itemsets")
HEADING_END = ":\n"
ENTRY_JOINER = ","
LEVEL_END = "\n\n"

MANIFEST = "_manifest.json"
# This name sorts after the numbered part files.
_LAST_PART = "part-last.txt"
# Boolean columns that indicate whether an itemset is listed in each section.
_SECTION_FLAGS = ("candidate", "frequent")
# Orders by itemset size, then first item. Sorting is faster when the leading column has few ties.
_COARSE_SORT_KEY = "if(k < 127, concat(chr(k), get(itemset, 0)), chr(127)) AS rough"


class BrokenReportError(ValueError):
    """Raised when a report is incomplete or malformed."""


def write_report(
    candidates_df: DataFrame,
    frequent_df: DataFrame,
    output_dir: str,
    name: str,
    one_file: bool = False,
) -> DataFrame:
    """Write the report to ``<output_dir>/<name>`` in UTF-8. A failure leaves any existing one intact.

    No task ever holds an entire line: entries are sorted, formatted and written as part files
    across the cluster. With ``one_file`` the parts are then concatenated, which takes one
    sequential copy unless the file system supports native concat.

    Returns the report entries: ``heading``, ``k``, ``place`` (position within the size) and ``entry``.
    """
    itemsets_df = union_all(
        df.selectExpr(
            *(f"{flag == section_flag} AS {flag}" for flag in _SECTION_FLAGS),
            "k",
            "itemset",
        )
        for section_flag, df in zip(
            _SECTION_FLAGS, (candidates_df, frequent_df), strict=True
        )
    )
    return write_sections(itemsets_df, output_dir, name, one_file)


def write_sections(
    itemsets_df: DataFrame, output_dir: str, name: str, one_file: bool
) -> DataFrame:
    """Like ``write_report``, but for a single DataFrame with ``candidate`` and ``frequent`` flags.

    An itemset with both flags is sorted and formatted only once.
    """
    spark = itemsets_df.sparkSession
    group_cols = ["section", "k"]
    sorted_df = itemsets_df.selectExpr("*", _COARSE_SORT_KEY).orderBy(
        "rough", "k", "itemset"
    )
    formatted_df = checkpoint(
        format_itemsets(sorted_df).select(*_SECTION_FLAGS, "k", "entry")
    )
    entries_df = union_all(
        with_serials(
            formatted_df.where(flag).selectExpr(f"{section} AS section", "k", "entry")
        )
        for section, flag in enumerate(_SECTION_FLAGS)
    )
    run_stats_df = checkpoint(partition_run_stats(entries_df, group_cols))
    if one_file:
        with Folder(spark, output_dir).publishing(name) as staging_dir:
            staging_dir.concatenate(
                _write_parts(entries_df, run_stats_df, staging_dir), name
            )
    else:
        with replacing(
            spark, f"{output_dir}/{name}", own=("part-*.txt", MANIFEST)
        ) as staging_path:
            staging_dir = Folder(spark, staging_path)
            staging_dir.write_text(
                MANIFEST,
                json.dumps(
                    {"parts": _write_parts(entries_df, run_stats_df, staging_dir)}
                ),
            )
    heading = lit(list(HEADINGS))[col("section")].alias("heading")
    return number_sorted(entries_df, group_cols, runs=run_stats_df).select(
        heading, "k", "place", "entry"
    )


def _write_parts(
    entries_df: DataFrame, run_stats_df: DataFrame, output_dir: Folder
) -> list[str]:
    """Write the report to a new directory and return the part file names in order."""
    body_df, trailer = _render_report_rows(entries_df, run_stats_df)
    body_df.write.text(output_dir.uri, compression="none", lineSep=ENTRY_CLOSE)
    part_names = sorted(
        output_dir.names("part-*"), key=lambda name: int(name.split("-")[1])
    )
    output_dir.write_text(_LAST_PART, trailer)
    return [*part_names, _LAST_PART]


def _render_report_rows(
    entries_df: DataFrame, run_stats_df: DataFrame
) -> tuple[DataFrame, str]:
    """Return one text row per sorted entry, and the trailing text that follows the last entry.

    The text writer requires a line separator. The closing bracket is used for that, so each row
    consists of the text preceding an entry, followed by the entry without its closing bracket.
    """
    # Collects only one row per report line.
    levels = sorted(
        run_stats_df.groupBy("section", "k")
        .agg(expr("min(end - n + 1) AS start"))
        .collect()
    )
    prefixes, pending_text = {}, ""
    for section, heading in enumerate(HEADINGS):
        pending_text += heading + HEADING_END
        for level in levels:
            if level.section == section:
                prefixes[section, level.start], pending_text = pending_text, LEVEL_END
    prefix = lit(ENTRY_JOINER)
    for (section, start), text in prefixes.items():
        prefix = when(
            expr(f"_serial = {start} AND section = {section}"), text
        ).otherwise(prefix)
    unclosed_entry = expr(f"left(entry, length(entry) - {len(ENTRY_CLOSE)})")
    return entries_df.select(concat(prefix, unclosed_entry)), pending_text


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-file report as ``line_no`` (1-based) and ``line``, including blank lines."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS at",
    )
    return number_rows(lines_df, ["block", "at"], name="line_no").select(
        "line_no", "line"
    )


def parse_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a report into one row per distinct ``itemset``, with ``k`` and a ``frequent`` flag.

    The text is split by entry rather than by line, so a very large level is parsed in parallel.
    As in pair files, IDs may contain anything except commas and line feeds. Raises
    ``BrokenReportError`` for a missing or misplaced heading or a malformed entry.
    """
    heading_lines = [heading + HEADING_END.strip() for heading in HEADINGS]
    is_heading = col("piece").isin(heading_lines)
    with workspace(spark) as ws:
        records_df = _read_records(ws, spark, path)
        headings_df = _tokenize_records(
            records_df.where(col("value").contains(HEADING_END.strip()))
        )
        heading_stats = (
            headings_df.where(is_heading)
            .groupBy("piece")
            .agg(F.count("*"), F.min("at"))
            .collect()
        )
        heading_counts = {line: count for line, count, _ in heading_stats}
        for heading, line in zip(HEADINGS, heading_lines, strict=True):
            if (count := heading_counts.get(line, 0)) != 1:
                raise BrokenReportError(
                    f"{path} has the heading {heading!r} {count} times"
                )
        candidates_start, frequent_start = map(
            {line: pos for line, _, pos in heading_stats}.get, heading_lines
        )
        # Most itemsets appear in both sections, so deduplicate entries before parsing them.
        entries_df = (
            _tokenize_records(records_df)
            .where(~is_heading)
            .groupBy("piece")
            .agg(
                some(col("at") > lit(frequent_start)).alias("frequent"),
                some(col("at") < lit(candidates_start)).alias("early"),
            )
        )
        itemsets_df, metrics = checkpoint_with(
            _parse_entries(entries_df),
            early=F.max("early"),
            broken=F.min("broken"),
            unsorted=F.max("unsorted"),
        )
    if frequent_start < candidates_start or metrics["early"]:
        raise BrokenReportError(
            f"{path} does not begin with the heading {HEADINGS[0]!r}"
        )
    if metrics["broken"] is not None:
        raise BrokenReportError(f"{path} has a broken entry: {metrics['broken']}")
    if metrics["unsorted"]:
        itemsets_df = checkpoint(
            itemsets_df.groupBy("itemset").agg(some("frequent").alias("frequent"))
        )
    return itemsets_df.selectExpr("itemset", "size(itemset) AS k", "frequent")


def _parse_entries(entries_df: DataFrame) -> DataFrame:
    """Parse each ``piece`` into an ``itemset``, with an excerpt in ``broken`` if it is malformed.

    An entry is flagged ``unsorted`` if its items are out of order, so it may duplicate another itemset.
    """
    token = col("piece")
    brackets_len = len(ENTRY_OPEN + ENTRY_CLOSE)
    inner_text = substring(token, len(ENTRY_OPEN) + 1, length(token) - brackets_len)
    # Splitting on one character avoids compiling a regex per row. Tokens never contain a line feed.
    members = split(replace(inner_text, lit(ENTRY_SEPARATOR), lit("\n")), "\n")
    n_commas = octet_length(token) - octet_length(replace(token, lit(",")))
    is_well_formed = (
        token.startswith(ENTRY_OPEN)
        & token.endswith(ENTRY_CLOSE)
        & (length(token) >= brackets_len)
        & (size(array_distinct("itemset")) == n_commas + 1)
    )
    return (
        entries_df.withColumn("members", members)
        .withColumn("itemset", sort_array("members"))
        .withColumn("unsorted", col("members") != col("itemset"))
        .withColumn("broken", when(~is_well_formed, left(token, lit(200))))
        .drop("piece", "members")
    )


def _tokenize_records(records_df: DataFrame) -> DataFrame:
    """Split records into one row per heading or entry (``piece``), with its position (``at``)."""
    tokens = when(col("text").contains("\n"), split("text", "\n")).otherwise(
        array("text")
    )
    tokens_df = records_df.select("*", posexplode(tokens)).where("col != ''")
    return tokens_df.selectExpr("col AS piece", "array(part, block, serial, pos) AS at")


def _read_records(ws: Workspace, spark: SparkSession, path: str) -> DataFrame:
    """Read a report's ``text`` split between entries, with sort keys ``part``, ``block`` and ``serial``."""
    report_dir = Folder(spark, path)
    if MANIFEST in report_dir.names(MANIFEST):
        part_names = json.loads(report_dir.read_text(MANIFEST))["parts"]
        if missing_parts := set(part_names) - set(report_dir.names()):
            raise BrokenReportError(f"{path} lacks its part {min(missing_parts)}")
        file_paths = [report_dir.path(name) for name in part_names]
    else:
        file_paths, part_names = [path], []
    open_bracket = ENTRY_OPEN[0]
    # Small enough to broadcast: one row per part file.
    part_index_df = broadcast(
        literal_rows(spark, enumerate(part_names), "part bigint, name string")
    )
    records_df = checkpoint_to_parquet(
        spark.read.text(file_paths, lineSep=ENTRY_JOINER + open_bracket)
        .selectExpr(
            "value",
            "_metadata.file_name AS name",
            "_metadata.file_block_start AS block",
        )
        .join(part_index_df, "name", "left")
        .fillna({"part": 0})
        .selectExpr(
            "value", "part", "block", "monotonically_increasing_id() AS serial"
        ),
        ws.new_path(),
    )
    part_starts_df = (
        records_df.where("block = 0")
        .groupBy("part")
        .agg(F.min("serial").alias("start"))
    )
    # Restore the opening bracket that splitting removed from all but the first record of each part.
    text = concat_ws("", when(col("serial") != col("start"), open_bracket), "value")
    return records_df.join(broadcast(part_starts_df), "part").withColumn("text", text)
