"""Test helpers for building inputs, collecting results and computing brute-force references."""

import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pannier import Baskets, runtime
from pannier.operators import dictionary, growth, index, pairs, wide

# IDs that expose unintended trimming, unquoting, casting, case folding or UTF-16 ordering.
EDGE_CASE_IDS = [
    "1",
    "",
    "11",
    "2",
    "02",
    " 2",
    "a",
    "A",
    "a b",
    "o'hara",
    '"q"',
    "back\\slash",
    "é",
    "\uff5e",
    "\U0001f950",
    "null",
    "x" * 3000,
]


def lower_limits(monkeypatch):
    """Lower size thresholds so that a few hundred rows exercise the large-scale code paths."""
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(runtime, "HOT_KEY_DIVISOR", 8)
    monkeypatch.setattr(runtime, "SLICE_ROWS", 4)
    monkeypatch.setattr(runtime, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(dictionary, "INLINE_ITEMS", 0)
    monkeypatch.setattr(index, "WIDE_BASKET", 5)
    monkeypatch.setattr(index, "ALWAYS_WIDE_BASKET", 6)
    monkeypatch.setattr(index, "AFFORDABLE_PAIRS", 0)
    monkeypatch.setattr(pairs, "RARE_SUPPORT", 20)
    monkeypatch.setattr(wide, "MAX_SORTED_DEGREE", 25)
    monkeypatch.setattr(wide, "SIGNATURE_WORDS", 2)
    monkeypatch.setattr(growth, "SMALL_BRANCH_CELLS", 200)
    monkeypatch.setattr(growth, "PARTNERS_PER_ROW", 5)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def collect_stage_metrics(spark, action):
    """Run ``action`` and return the metrics of the Spark stages it triggers."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return list(map(sc.statusStore().lastStageAttempt, stage_ids))


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total number of shuffle records its stages write."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def stop(*_):
    """Simulate a process interruption when patched in place of a step."""
    raise InterruptedError


def frame(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df):
    """Collect a DataFrame as a multiset of tuples, converting nested lists to tuples."""
    return Counter(frozen(list(row)) for row in df.collect())


def frozen(value):
    return tuple(map(frozen, value)) if isinstance(value, list) else value


def collect_supports(df):
    """Return support by itemset, asserting that itemsets are unique and ``k`` is their size."""
    rows = df.collect()
    supports = {tuple(row.itemset): row.support for row in rows}
    assert len(supports) == len(rows)
    assert all(row.k == len(row.itemset) for row in rows)
    return supports


def as_baskets(spark, sets):
    """Build baskets from (basket, item) rows, with ``basket_id`` starting at 0."""
    rows = [
        (basket_id, item) for basket_id, members in enumerate(sets) for item in members
    ]
    return Baskets.from_pairs(frame(spark, rows, "basket_id bigint, item string"))


def as_list_baskets(spark, lists):
    """Build baskets from one row per basket, with ``basket_id`` starting at 0."""
    rows = [(basket_id, list(members)) for basket_id, members in enumerate(lists)]
    return Baskets.from_lists(
        frame(spark, rows, "basket_id bigint, members array<string>")
    )


def make_itemsets_df(spark, lists):
    return frame(spark, [(members,) for members in lists], "itemset array<string>")


def random_sets(seed, count=80, n_items=24, widest=9):
    """Generate baskets of varying size using edge-case IDs with skewed item frequencies."""
    rng = random.Random(seed)
    items = [*EDGE_CASE_IDS, *(f"i{n}" for n in range(n_items))][:n_items]
    weights = [1 / (rank + 2) for rank in range(n_items)]
    return [
        set(rng.choices(items, weights, k=rng.randint(1, widest))) for _ in range(count)
    ]


def subsets(members, max_size=None):
    """Yield all non-empty subsets as sorted tuples, limited to ``max_size`` items if given."""
    for size in range(1, min(len(members), max_size or len(members)) + 1):
        yield from combinations(sorted(members), size)


def frequent_sets(sets, min_support, max_size=None):
    """Return the support of each frequent itemset by enumerating all subsets of every basket."""
    counts = Counter(
        subset for members in sets for subset in subsets(members, max_size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def support(sets, itemset):
    return sum(set(itemset) <= set(members) for members in sets)
