"""Dictionary-encode items as integers so that mining never shuffles or compares ID strings.

A code packs three bit fields, from most to least significant:

* the item's frequency class, so that sorting codes puts rare items first without a
  global sort of the items;
* a serial number that makes the code unique;
* the number of wide baskets containing the item, capped at ``MAX_WIDE_DEGREE``.

Pair counting reads the first and last fields directly from the code to avoid a join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    expr,
    from_json,
    get,
    lit,
    map_from_entries,
    nullifzero,
    pmod,
    sort_array,
    transform,
    try_element_at,
    zeroifnull,
)

from pannier.runtime import MeasuredFrame, join_with_key_counts, join_salted, measure

MAX_WIDE_DEGREE = 15
# A dictionary within these limits is inlined into query plans as a literal.
INLINE_ITEMS = 1024
INLINE_BYTES = 1 << 20

_HASH_SLOTS = 256
_CLASSES_PER_DOUBLING = 3
# Leaves enough serial number bits for half a million partitions.
_CLASS_SHIFT = 56
_CODE = f"""
    shiftleft(least(floor({_CLASSES_PER_DOUBLING} * log2(support)), 127L), {_CLASS_SHIFT})
    | shiftleft(monotonically_increasing_id(), {MAX_WIDE_DEGREE.bit_length()})
    | least(wide_degree, {MAX_WIDE_DEGREE})
"""


def wide_degree(code: str) -> Column:
    """Extract the number of wide baskets containing the item, capped at ``MAX_WIDE_DEGREE``."""
    return expr(f"{code} & {MAX_WIDE_DEGREE}")


def support_upper_bound(code: str) -> Column:
    """Return an upper bound on the encoded item's support, at most about 25% too high."""
    return expr(
        f"pow(2, (shiftright({code}, {_CLASS_SHIFT}) + 1) / {_CLASSES_PER_DOUBLING})"
    )


@dataclass(frozen=True)
class ItemDictionary:
    """Lookup table of ``item, support, code`` for the items selected for indexing."""

    table: MeasuredFrame

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        min_support: int,
        only: DataFrame | None,
        repeatable: bool,
    ) -> ItemDictionary:
        """Count and encode the items. See ``index_baskets`` for the options.

        ``entries`` has one row per basket and ``item``; ``width`` is null except in wide baskets.
        """
        items = (
            entries.groupBy("item")
            .agg(expr("count(1) AS support"), expr("count(width) AS wide_degree"))
            .where(f"support >= {min_support}")
        )
        if only is not None:
            items = items.join(only.hint("merge"), "item", "left_semi")
        if repeatable:
            items = items.orderBy("item")
        encoded = items.selectExpr("item", "support", f"{_CODE} AS code")
        mean_degree = avg(nullifzero(wide_degree("code")))
        n_rows = F.sum("support")
        return cls(
            measure(encoded, mean_wide_degree=mean_degree, n_rows=zeroifnull(n_rows))
        )

    @property
    def is_small(self) -> bool:
        return self.table.rows <= INLINE_ITEMS and self.table.size <= INLINE_BYTES

    @property
    def mean_wide_degree(self) -> float:
        """The mean wide degree of items that occur in a wide basket, or 0 if there are none."""
        return self.table.metrics["mean_wide_degree"] or 0

    def encode_entries(self, entries: DataFrame) -> DataFrame:
        """Replace ``item`` with ``code``, dropping rows whose item is not in the dictionary."""
        return join_with_key_counts(entries, self.table, ["item"], "support").drop(
            "item", "support"
        )

    def codes_of(self, items: str) -> Column:
        """Encode an array as sorted codes, skipping unknown items. Requires a small dictionary."""
        buckets: list[dict[str, int]] = [{} for _ in range(_HASH_SLOTS)]
        for row in self._inlined:
            buckets[row.slot][row.item] = row.code
        # Spark map lookups are linear scans, so hash-bucket the literal into many small maps.
        maps = from_json(lit(json.dumps(buckets)), "array<map<string, bigint>>")
        codes = transform(
            items, lambda item: try_element_at(get(maps, _hash_slot(item)), item)
        )
        return sort_array(array_compact(codes))

    def encode(self, itemsets: DataFrame) -> DataFrame:
        """Add ``codes`` for each distinct row's ``itemset``; drop itemsets with unknown items."""
        if self.is_small:
            encoded = itemsets.withColumn("codes", self.codes_of("itemset"))
        else:
            encoded = self._look_up(itemsets, "itemset", "item", "code", "codes")
        return encoded.where("size(codes) = size(itemset)")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace each distinct row's ``codes`` with the sorted ``itemset`` and its size ``k``."""
        return self.spell_out(encoded).drop("codes")

    def spell_out(self, encoded: DataFrame) -> DataFrame:
        """Decode itemsets like ``decode``, but keep the ``codes`` column."""
        if self.is_small:
            json_str = json.dumps(
                [{"code": row.code, "item": row.item} for row in self._inlined]
            )
            entries = from_json(
                lit(json_str), "array<struct<code: bigint, item: string>>"
            )
            items = transform("codes", lambda code: map_from_entries(entries)[code])
            decoded = encoded.withColumn("itemset", sort_array(items))
        else:
            decoded = self._look_up(encoded, "codes", "code", "item", "itemset")
        columns = encoded.columns
        idx = encoded.columns.index("codes")
        return decoded.selectExpr(
            *columns[:idx], "itemset", "size(itemset) AS k", *columns[idx:]
        )

    def describe(self, frame: DataFrame, *columns: str) -> DataFrame:
        """Replace the code in each given column with a ``code, item, support`` struct."""
        for column in columns:
            entries = self.table.select(
                f"code AS {column}", "struct(code, item, support) _entry"
            )
            joined = self.join(frame, entries.as_peer(), [column])
            frame = joined.drop(column).withColumnRenamed("_entry", column)
        return frame

    def join(
        self,
        rows: DataFrame,
        lookup: MeasuredFrame,
        on: Sequence[str],
        how: str = "inner",
        key: str = "code",
    ) -> DataFrame:
        """Join to ``lookup``, salting skewed items. The first join column is the item's ``key``."""
        key_counts = self.table.select(f"{key} AS {on[0]}", "support AS n_rows")
        return join_salted(rows, lookup, on, "*", how, key_counts)

    def with_item_supports(self, encoded: DataFrame) -> DataFrame:
        """Add ``item_supports`` to each distinct row: the support of each item in ``codes``."""
        rows = self._look_up(
            encoded, "codes", "code", "struct(code, support)", "item_supports"
        )
        return rows.withColumn("item_supports", col("item_supports.support"))

    def _look_up(
        self, frame: DataFrame, column: str, key: str, value: str, name: str
    ) -> DataFrame:
        """Map the array ``column`` from ``key`` to ``value``; add the sorted result as ``name``."""
        lookup = self.table.select(f"{key} AS _key", f"{value} AS _value")
        members = frame.selectExpr("*", f"explode({column}) AS _key")
        return (
            self.join(members, lookup, ["_key"], key=key)
            .groupBy(*frame.columns)
            .agg(expr(f"sort_array(collect_list(_value)) AS {name}"))
        )

    @cached_property
    def _inlined(self) -> list[Row]:
        if not self.is_small:
            raise ValueError(
                f"a dictionary of {self.table.rows} items is too large to inline"
            )
        return self.table.frame.withColumn("slot", _hash_slot("item")).collect()


def _hash_slot(item: Column | str) -> Column:
    return pmod(F.hash(item), _HASH_SLOTS)
