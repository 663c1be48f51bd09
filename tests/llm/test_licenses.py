"""Tests for license notice labeling and the correctness of the keyword prefilter."""

import random
import re

import pytest

from pannier.llm.license_rules import RULES, parse_rules
from pannier.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, assert_native, documents, random_text

# Synthetic test data; none of these notices applies to this file.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "cc by": ["cc-by"],
    "See https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1"],
    "the GNU Affero General\n * Public License": ["agpl"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "GPLv2 or the 3-clause BSD license": ["gpl-2.0", "bsd-3-clause"],
    "Copyright (c) 2020 Nobody. ALL RIGHTS RESERVED": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "Unauthorized copying of this file is strictly prohibited": ["proprietary"],
    "Er kommt mit dem General. Seats are reserved; acc by, cc bye": [],
}


def test_assigns_most_specific_labels(spark):
    scanned_df = scan_licenses(documents(spark, list(NOTICES)))
    assert_native(scanned_df)
    rows = scanned_df.orderBy("doc_id").collect()
    assert [[match.label for match in row.detections] for row in rows] == list(
        NOTICES.values()
    )
    assert [row.score for row in rows[:3]] == [0.95, 0.6, 1.0]


def test_keyword_prefilter_does_not_change_matches(spark):
    rng = random.Random(0)
    phrases = [
        *NOTICES,
        *(re.sub(r"\(.*?\)\??|\[c|\]", "", rule.pattern) for rule in RULES),
    ]
    texts = [" ".join(rng.choices(phrases, k=12)) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{random_text(0, 50_000)} cc by cc by",
        "cc by " * 2000,
    ]
    for row in scan_licenses(documents(spark, texts)).collect():
        words = re.findall(WORD_PATTERN, (texts[row.doc_id] or "").lower())
        normalized = " ".join(["", *words, ""])
        expected = [
            (
                normalized.count(" ", 0, match.start()),
                normalized.count(" ", 0, match.end()),
                rule_id,
            )
            for rule_id, rule in enumerate(RULES)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
        ]
        assert row.n_words == len(words)
        assert sorted(match[:3] for match in row.matches) == sorted(expected)
        assert all(a.end <= b.start for a, b in zip(row.detections, row.detections[1:]))


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = parse_rules("first BB cc\nsecond AA bb\nthird AA bb\nlong DD bb cc", 1.0)
    docs = documents(
        spark, [(0, "aa bb cc"), (1, "aa bb"), (1, "aa bb"), (None, "dd bb cc")]
    )
    docs = docs.union(documents(spark, ["aa bb cc " * 20_000]))
    labels = [
        [match.label for match in r.detections]
        for r in scan_licenses(docs, rules).collect()
    ]
    assert labels == [["first"], ["second"], ["second"], ["long"], ["first"] * 20_000]


@pytest.mark.parametrize(
    "line", ["x none", "x (?:AA )?bb", "x AA|bb", "x AA (bb)", "x AA BB"]
)
def test_rejects_rules_whose_prefilter_could_miss_a_match(line):
    with pytest.raises(ValueError):
        parse_rules(line, 1.0)


def test_empty_input_returns_no_rows(spark):
    assert len(RULES) > 200
    assert scan_licenses(documents(spark, [])).collect() == []
