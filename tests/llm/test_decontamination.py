"""Tests that copied and re-parameterised questions are detected without false positives."""

from collections import Counter

import pytest

from pannier.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from pannier.runtime import literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, assert_native, documents, random_text

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{} walks {} every day, and {} walks {} more than {}. How far does {} walk in {}?"
)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Ann", "5 km", "Bob", "2 km", "Ann", "Bob", "3 days")),
    (2, "Which river is the longest in Utopia?"),
    (3, "what is this"),
    (4, "add 1 2 3 4 5 6 7 8 9 10 11"),
    (5, None),
    (6, ""),
]
REWORDED = QUESTION_TEMPLATE.format(
    "Zoë", "1,200.5 miles", "Li", "40miles", "Zoë", "Li", "sixteen weeks"
)
CONTAMINATED_TEXTS = [
    f"{random_text(0, 30)}\n{BENCHMARK_ITEMS[0][1]}\n{random_text(1, 30)}",
    BENCHMARK_ITEMS[0][1].lower().replace(" ", " \n"),
    BENCHMARK_ITEMS[0][1].upper(),
    REWORDED,
    f"{random_text(2, 200_000)} {BENCHMARK_ITEMS[0][1][18:]}",
    "Quiz: Which river is the longest in Atlantis",
    BENCHMARK_ITEMS[3][1],
]
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION_TEMPLATE.format("Eve", "7 m", "Eve", "7 kg", "Kim", "Max", "7 kg"),
    "every day, and Bob walks 2 km more or less",
    "what is this",
    "add 21 22 23 24 25 26 27 28 29 30 31",
    "<name> walks <number> <unit> every day and <name> walks <number> <unit>",
]


@pytest.fixture
def benchmark(spark):
    return literal_rows(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]], "item_id bigint, text string"
    )


@pytest.mark.parametrize("large", [False, True])
def test_drops_only_contaminated_documents(spark, benchmark, request, large):
    if large:
        request.getfixturevalue("shuffled_joins")
    rows = [
        *enumerate([*CLEAN_TEXTS, *CONTAMINATED_TEXTS]),
        (None, REWORDED),
        (None, "clean"),
        (0, REWORDED),
    ]
    docs = documents(spark, rows * 2)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert Counter(row.text for row in clean_docs.collect()) == Counter(
        [*CLEAN_TEXTS, "clean"] * 2
    )


def test_leaks_report_offsets_and_whether_slots_changed(spark, benchmark):
    docs = documents(spark, [CONTAMINATED_TEXTS[0], REWORDED, "clean"])
    leaks = find_leaks(docs, benchmark).drop("text_key")
    assert sorted(leaks.collect()) == [
        (0, 1, 30, 52, 1.0, True),
        (1, 1, 0, 22, 1.0, False),
    ]
    flags = flag_contamination(docs, benchmark)
    assert_native(flags)
    expected = [(0, True, 1, 0, [1]), (1, True, 1, 1, [1]), (2, False, 0, 0, [])]
    assert sorted(flags.collect()) == expected


@pytest.mark.parametrize("large", [False, True])
def test_detects_leaks_with_any_number_of_consistent_slot_substitutions(
    spark, request, large
):
    if large:
        request.getfixturevalue("shuffled_joins")
    # Synthetic questions and texts.
    items = [
        (1, "Ann walks 5 km in 2 hours"),
        (2, "sort 1 2 3 4 5 6 7 8 9 10 11 12 downwards"),
        (3, "Name The Capital Of Utopia"),
    ]
    contaminated = [
        "Bob walks 7 km in 3 hours",
        "Bob walks 7 miles in 3 days",
        "sort 21 22 23 24 25 26 27 28 29 30 31 32 downwards",
        "Name The Capital Of Atlantis",
    ]
    clean = [
        "Bob walks 7 km in 7 km",
        "sort 21 22 23 24 25 26 27 28 29 30 31 32",
        "Quite Another Row Of Words",
    ]
    benchmark = literal_rows(spark, items, "item_id bigint, text string")
    leaks = find_leaks(documents(spark, [*contaminated, *clean]), benchmark).drop(
        "text_key"
    )
    assert sorted(leaks.collect()) == [
        (0, 1, 0, 7, 1.0, False),
        (1, 1, 0, 7, 1.0, False),
        (2, 2, 0, 14, 1.0, False),
        (3, 3, 0, 5, 1.0, False),
    ]


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(documents(spark, [REWORDED]), benchmark.limit(0)).count() == 1
    )
