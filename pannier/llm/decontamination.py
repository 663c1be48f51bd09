"""Template-based benchmark decontamination that also detects changed numbers or names.

Texts are tokenized into words, and numbers, units and names become typed placeholders (slots):

    Ann walks 5 km in 2 hours   ->   <name> walks <number> <unit> in <number> <unit>

Every sliding window (n-gram) of a document's template is joined to the benchmark's windows on its
hash. Windows with the same alignment to an item form a passage. A passage is a leak if it contains
a verbatim window, or if its slots are filled consistently: the item's slot values map one-to-one
to the passage's.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from pannier.llm.execution import checkpoint_and_measure
from pannier.llm.tables import with_text_key, text_or_empty, with_row_struct
from pannier.runtime import MeasuredFrame, measure

# Units of length, mass, volume, time, money and proportion, matched only after a number.
UNITS = """
    mm cm m km (?:milli|centi|kilo)?met(?:er|re)s? inch(?:es)? ft foot feet yards? miles? mph
    mg g kg (?:milli|kilo)?grams? tons? tonnes? oz ounces? lbs? pounds?
    ml l (?:milli)?lit(?:er|re)s? cups? pints? gallons?
    ms seconds? min minutes? h hours? days? weeks? months? years?
    cents? dollars? euros? yen rupees? percent degrees?
""".split()
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve
    (?:thir|four|fif|six|seven|eigh|nine)teen (?:twen|thir|for|fif|six|seven|eigh|nine)ty
    hundred thousand million billion dozen
""".split()
# Word separators. A period or comma between digits is part of the number.
_SEPARATOR_PATTERN = r"(?!(?<=\d)[.,]\d)[^\p{L}\p{M}\p{N}]+"
_NUMBER_PATTERN = rf" (?:\d[\d.,]*|(?i:{'|'.join(NUMBER_WORDS)}))(?= )"
_ATTACHED_UNIT_PATTERN = rf"( \d[\d.,]*)((?i:{'|'.join(UNITS)}))(?= )"
_UNIT_PATTERN = rf"<number> (?i:{'|'.join(UNITS)})(?= )"
# Treat any capitalised word as a name, including sentence-initial words, which often are names.
_NAME_PATTERN = r" \p{Lu}\p{M}*\p{Ll}[^ ]*"
_DOCUMENT_KEYS = ["doc_id", "text_key"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection.

    A window has ``window_words`` words. A shorter item forms a single window if it has at least
    ``min_words``, and is otherwise skipped as too common a phrase. In a passage with at least
    ``min_fixed_words`` non-slot words, every slot may change. A passage with fewer is mostly
    placeholders and can only be matched by its values, so ``min_words`` of its words, or all but
    two of a window, must equal the item's. ``min_consistency`` is the minimum fraction of a
    passage's slot assignments that must be one-to-one.
    """

    window_words: int = 10
    min_words: int = 5
    min_consistency: float = 0.75
    min_fixed_words: int = 2


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find document passages that match an item of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``text_key``, ``item_id``, the passage's ``start`` and exclusive ``end`` as
    zero-based word offsets, its ``consistency``, and ``verbatim`` (true if no slot changed).
    Punctuation and whitespace are ignored, and all-lowercase or all-uppercase copies also match.
    Null, empty and short texts never match, on either side. Duplicate rows count once, and a null
    ID is treated as a regular key. Texts are never truncated, other columns are ignored, and the
    result is empty if either input is empty.
    """
    if not 1 <= config.min_words <= config.window_words:
        raise ValueError("min_words must lie between 1 and window_words")
    index = measure(
        _build_benchmark_windows(benchmark, config),
        lengths=collect_set(size("template")),
    )
    lengths = sorted(index.metrics["lengths"]) or [config.window_words]
    texts = with_text_key(docs)
    if not index.fits_broadcast:
        texts = _find_candidate_texts(texts, index, lengths)
    hits = _build_windows(texts, lengths).join(index.for_join(), "window")
    return _group_hits_into_passages(hits, config)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag and leak summary for that ID.

    ``n_leaks`` counts the passages from ``find_leaks``, ``n_reworded`` counts those with changed
    slots, and ``item_ids`` lists the matched benchmark items in sorted order.
    """
    leaks = find_leaks(docs, benchmark, config).withColumnRenamed("doc_id", "leak_id")
    leak_stats = leaks.groupBy("leak_id").agg(
        expr("count(1) AS n_leaks"),
        expr("count_if(NOT verbatim) AS n_reworded"),
        expr("array_sort(collect_set(item_id)) AS item_ids"),
    )
    doc_ids = with_text_key(docs).select("doc_id")
    return doc_ids.join(
        leak_stats.hint("merge"), expr("doc_id <=> leak_id"), "left"
    ).selectExpr(
        "doc_id",
        "n_leaks IS NOT NULL AS contaminated",
        "coalesce(n_leaks, 0) AS n_leaks",
        "coalesce(n_reworded, 0) AS n_reworded",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak and return the rest unchanged."""
    leak_keys = checkpoint_and_measure(
        find_leaks(docs, benchmark, config).select(_document_join_key()).distinct()
    )
    keyed_docs = with_row_struct(docs).select("row", _document_join_key())
    return keyed_docs.join(leak_keys.for_join(), "row_key", "left_anti").select("row.*")


def _document_join_key() -> Column:
    """Combine the document key columns into a null-safe struct join key."""
    return struct(*_DOCUMENT_KEYS).alias("row_key")


def _normalize_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with parallel arrays of lowercase ``words`` and ``template`` tokens."""
    normalized = regexp_replace(
        concat(lit(" "), "text", lit(" ")), _SEPARATOR_PATTERN, " "
    )
    template = regexp_replace("text", _NUMBER_PATTERN, " <number>")
    template = regexp_replace(template, _UNIT_PATTERN, "<number> <unit>")
    template = regexp_replace(template, _NAME_PATTERN, " <name>")

    def tokenize(text: Column) -> Column:
        return split(lower(trim(text)), " ")

    return (
        texts.withColumn(
            "text", regexp_replace(normalized, _ATTACHED_UNIT_PATTERN, "$1 $2")
        )
        .withColumns({"words": tokenize(col("text")), "template": tokenize(template)})
        .drop("text")
    )


def _explode_window_starts(length: Column | int) -> Column:
    """Generate one row per start offset of a ``length``-word window."""
    last_start = size("template") - length
    # With a plain explode, Spark would infer a filter that recomputes the template.
    return explode_outer(when(last_start >= 0, sequence(lit(0), last_start)))


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows in original case and in lowercase, where names are not detected."""
    case_variants = array_distinct(array(text_or_empty(), lower(text_or_empty())))
    items = _normalize_texts(
        benchmark.select("item_id", explode(case_variants).alias("text"))
    )
    length = least(size("words"), lit(config.window_words))
    windows = items.withColumn("item_start", _explode_window_starts(length)).select(
        "item_id",
        "item_start",
        F.slice("words", col("item_start") + 1, length).alias("item_words"),
        F.slice("template", col("item_start") + 1, length).alias("template"),
    )
    windows = windows.where(
        f"size(template) >= {config.min_words} AND template[0] != ''"
    )
    return windows.distinct().withColumn("window", xxhash64("template"))


def _build_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Build all windows of the given lengths, each with its template hash and ``words``."""
    exploded = (
        _normalize_texts(texts)
        .withColumn("start", _explode_window_starts(lengths[0]))
        .where("start IS NOT NULL")
    )
    # Hashing the tokens as separate arguments equals hashing their array, and avoids a copy.
    tokens = [get("template", col("start") + offset) for offset in range(lengths[-1])]
    windows = (
        struct(lit(n).alias("length"), xxhash64(*tokens[:n]).alias("window"))
        for n in lengths
    )
    return (
        exploded.select("*", inline(array(*windows)))
        .where("start + length <= size(words)")
        .selectExpr(
            *_DOCUMENT_KEYS,
            "start",
            "window",
            "slice(words, start + 1, length) AS words",
        )
    )


def _find_candidate_texts(
    texts: DataFrame, index: MeasuredFrame, lengths: list[int]
) -> DataFrame:
    """Find texts that share a window with the benchmark, shuffling hashes instead of words."""
    hashes = _build_windows(texts, lengths).select(_document_join_key(), "window")
    matches = hashes.join(index.select("window").for_join(), "window", "left_semi")
    candidate_keys = checkpoint_and_measure(
        matches.select("row_key").distinct()
    ).for_join()
    return (
        texts.select("*", _document_join_key())
        .join(candidate_keys, "row_key", "left_semi")
        .drop("row_key")
    )


def _group_hits_into_passages(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Group matching windows by item and alignment, keeping passages that qualify as leaks."""
    aligned = hits.withColumn("aligned", arrays_zip("template", "item_words", "words"))
    positions = "sequence(start, start + size(words) - 1)"
    windows = aligned.selectExpr(
        *_DOCUMENT_KEYS,
        "item_id",
        "start",
        "size(words) AS length",
        "start - item_start AS shift",
        "size(filter(aligned, x -> x.item_words != x.words)) AS changed",
        "filter(aligned, x -> startswith(x.template, '<')) AS slots",
        f"filter({positions}, (place, at) -> NOT startswith(template[at], '<')) AS fixed",
        f"filter({positions}, (place, at) -> item_words[at] = words[at]) AS unchanged",
    )
    passages = windows.groupBy(*_DOCUMENT_KEYS, "item_id", "shift").agg(
        expr("min(start) AS start"),
        expr("max(start + length) AS end"),
        expr("min(changed) = 0 AS partly_verbatim"),
        expr("max(changed) = 0 AS verbatim"),
        expr("array_distinct(flatten(collect_set(slots))) AS slots"),
        expr("size(array_distinct(flatten(collect_set(fixed)))) AS n_fixed"),
        expr("size(array_distinct(flatten(collect_set(unchanged)))) AS n_unchanged"),
        expr(f"least(max(length) - 2, {config.min_words}) AS min_unchanged"),
    )
    one_to_one = "least(size(array_distinct(slots.item_words)), size(array_distinct(slots.words)))"
    return (
        passages.withColumn(
            "consistency", expr(f"coalesce(try_divide({one_to_one}, size(slots)), 1)")
        )
        .where(f"n_fixed >= {config.min_fixed_words} OR n_unchanged >= min_unchanged")
        .where(col("partly_verbatim") | (col("consistency") >= config.min_consistency))
        .select(*_DOCUMENT_KEYS, "item_id", "start", "end", "consistency", "verbatim")
    )
