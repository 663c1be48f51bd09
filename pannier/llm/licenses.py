"""License detection with prioritized rules, in a single shuffle-free pass of Spark SQL expressions.

Each text is tokenized once. Only rules whose keyword appears in the text are evaluated, so most
texts skip the rule regexes entirely. Overlapping matches are then resolved from left to right.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_sort,
    col,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from pannier.llm.execution import constant, let
from pannier.llm.license_rules import RULES, LicenseRule
from pannier.llm.tables import text_or_empty

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Appending to an array copies it, so each text's matches are processed in blocks of this size.
_SWEEP_BLOCK = 512
_RULE_LIST_TYPE = "array<struct<rule int, label string, keyword string, pattern string, confidence double>>"
_MATCH_LIST_TYPE = (
    "array<struct<start int, end int, rule int, label string, confidence double>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect license notices in the full text of each document.

    For each row, returns ``doc_id``, ``n_words``, all ``matches``, ``detections`` (the matches left
    after overlap suppression) and ``score`` (the highest detection confidence, or 0). Each match
    has zero-based word offsets ``start`` and ``end`` (exclusive), its ``rule`` index, and that
    rule's ``label`` and ``confidence``.

    A match contained in a longer one is suppressed, such as ``cc by`` in ``cc by nc``. For
    identical or partially overlapping spans, the earlier rule takes precedence. Null and empty
    texts have no words and no matches. Rows are scanned independently, including duplicates and
    rows with a null ID. Other columns are ignored, and empty input returns no rows.
    """
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        "doc_id", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    )
    matched = tokenized.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        _match_all_rules(col("words"), rules).alias("matches"),
    )
    resolved = matched.withColumn("detections", _suppress_overlaps(col("matches")))
    return resolved.withColumn(
        "score", expr("coalesce(array_max(detections.confidence), 0)")
    )


def _match_all_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all rule matches, sorted by start offset, then descending length, then rule index."""
    indexed_rules = [
        {"rule": index, **asdict(rule)} for index, rule in enumerate(rules)
    ]
    keywords = constant(sorted({rule.keyword for rule in rules}), "array<string>")

    def match_candidate_rules(hits: Column) -> Column:
        candidates = F.filter(
            constant(indexed_rules, _RULE_LIST_TYPE),
            lambda rule: array_contains(hits, rule.keyword),
        )
        matches = let(
            concat(lit(" "), array_join(words, " "), lit(" ")),
            lambda text: flatten(
                transform(candidates, lambda rule: _match_rule(text, rule))
            ),
        )
        return when(size(hits) > 0, array_sort(matches, _compare_matches)).otherwise(
            _empty_matches()
        )

    return let(array_intersect(words, keywords), match_candidate_rules)


def _match_rule(text: Column, rule: Column) -> Column:
    """Return a rule's matches as word spans.

    Matches are located by wrapping them in angle brackets, which never occur in a word.
    """
    pattern = concat(lit(" ("), rule.pattern, lit(")(?= )"))

    def extract_spans(marked_words: Column) -> Column:
        # The text's leading space produces an empty element before word 0.
        starts = transform(
            marked_words, lambda word, i: when(word.startswith("<"), i - 1)
        )
        ends = transform(marked_words, lambda word, i: when(word.endswith(">"), i))
        return zip_with(
            array_compact(starts),
            array_compact(ends),
            lambda start, end: struct(
                start, end, rule.rule, rule.label, rule.confidence
            ),
        ).cast(_MATCH_LIST_TYPE)

    marked_words = split(regexp_replace(text, pattern, lit(" <$1>")), " ")
    return when(regexp_like(text, pattern), let(marked_words, extract_spans)).otherwise(
        _empty_matches()
    )


def _compare_matches(a: Column, b: Column) -> Column:
    by_start = when(a.start != b.start, a.start - b.start)
    return by_start.when(a.end != b.end, b.end - a.end).otherwise(a.rule - b.rule)


def _suppress_overlaps(matches: Column) -> Column:
    """Resolve overlaps in sorted matches by comparing each with the last retained match."""

    def merge_match(acc: Column, match: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        return (
            when(last.isNull() | (match.start >= last.end), concat(acc, array(match)))
            .when((match.end <= last.end) | (match.rule >= last.rule), acc)
            .otherwise(concat(F.slice(acc, 1, size(acc) - 1), array(match)))
        )

    def merge_block(acc: Column, offset: Column) -> Column:
        n_finalized = greatest(size(acc) - 1, lit(0))
        block = F.slice(matches, offset + 1, _SWEEP_BLOCK)
        last = F.slice(acc, n_finalized + 1, 1)
        return concat(F.slice(acc, 1, n_finalized), aggregate(block, last, merge_match))

    block_offsets = sequence(lit(0), size(matches), lit(_SWEEP_BLOCK))
    return aggregate(block_offsets, _empty_matches(), merge_block)


def _empty_matches() -> Column:
    return array().cast(_MATCH_LIST_TYPE)
