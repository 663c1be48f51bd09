"""Baskets: the distinct items that belong to each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sort_array

from pannier.functions.arithmetic import require_positive_int
from pannier.functions.itemsets import distinct_members, has_members
from pannier.operators.ranking import number_rows
from pannier.runtime import checkpoint, checkpoint_with, join_with_key_counts, measure

# Operators add columns with these names, so they cannot be used as basket keys.
RESERVED_NAMES = frozenset(
    """ahead apart branch cells chosen code codes complete confidence count degree entries
    first found itemset k n_members n_rows opens other parent partner partners place position
    prefix rank score second set_no small start stripe support supports tails threshold whole
    width""".split()
)


class Baskets:
    """A collection of non-empty baskets that is cheap to read more than once.

    ``frame`` has either one row per basket and distinct ``item``, or one row per basket with
    its distinct ``members`` in an array. All other columns are non-null keys that together
    identify a basket. Use the class methods to build baskets from raw rows.
    """

    def __init__(self, frame: DataFrame, count: int | None = None) -> None:
        self.frame = frame
        self.are_lists = "members" in frame.columns
        self.keys = [name for name in frame.columns if name not in ("item", "members")]
        self._count = count
        self._sizes: DataFrame | None = None
        if invalid := [
            key for key in self.keys if key in RESERVED_NAMES or not key.isidentifier()
        ]:
            raise ValueError(
                f"these columns need other names to serve as basket keys: {invalid}"
            )

    @classmethod
    def from_pairs(cls, pairs: DataFrame) -> Baskets:
        """Build baskets from rows of key columns and ``item``, dropping nulls and duplicates."""
        entries = pairs.withColumn("item", expr("CAST(item AS string)"))
        return cls(checkpoint(drop_null_rows(entries).distinct()))

    @classmethod
    def from_labels(cls, pairs: DataFrame) -> Baskets:
        """Like ``from_pairs`` with one fewer shuffle, for items from a small fixed vocabulary.

        With brands or categories as items, even the largest basket is guaranteed to fit in one row.
        """
        entries = pairs.withColumn("item", expr("CAST(item AS string)"))
        return cls._stored(group_members(drop_null_rows(entries)))

    @classmethod
    def from_lists(cls, df: DataFrame) -> Baskets:
        """Build baskets from rows of key columns and a raw ``members`` array, which is cleaned.

        Rows with the same keys must be exact duplicates, and are deduplicated.
        """
        deduplicated = drop_null_rows(df).where(has_members("members")).distinct()
        return cls._stored(
            deduplicated.withColumn("members", distinct_members("members"))
        )

    @classmethod
    def _stored(cls, lists: DataFrame) -> Baskets:
        checkpointed, metrics = checkpoint_with(lists, count=F.count("*"))
        return cls(checkpointed, metrics["count"])

    def entries(self) -> DataFrame:
        """Return one row per basket and ``item``."""
        if self.are_lists:
            return self.frame.selectExpr(*self.keys, "explode(members) AS item")
        return self.frame

    def lists(self) -> DataFrame:
        """Return one row per basket with its sorted ``members``.

        See ``paginate_baskets`` for very large baskets.
        """
        if self.are_lists:
            return self.frame.withColumn("members", sort_array("members"))
        return group_members(self.frame)

    def sizes(self) -> DataFrame:
        """Return one row per basket with its ``n_members``."""
        if self._sizes is not None:
            return self._sizes
        if self.are_lists:
            return self.frame.selectExpr(
                *self.keys, "CAST(size(members) AS bigint) AS n_members"
            )
        return self.frame.groupBy(*self.keys).agg(expr("count(1) AS n_members"))

    def sized(self) -> Baskets:
        """Return the same baskets with ``sizes`` precomputed, for jobs that read it repeatedly."""
        sized = Baskets(self.frame, self._count)
        sized._sizes = None if self.are_lists else checkpoint(self.sizes())
        return sized

    def count(self) -> int:
        """Return the number of baskets."""
        if self._count is None:
            self._count = self.sizes().count()
        return self._count

    def with_key(self, name: str, value: Column) -> Baskets:
        """Add a key column derived from the existing keys, such as a chunk or a month."""
        return Baskets(self.frame.withColumn(name, value), self._count)

    def where(self, condition: Column | str) -> Baskets:
        """Filter baskets by a condition on their keys."""
        return Baskets(self.frame.where(condition))


def drop_null_rows(frame: DataFrame) -> DataFrame:
    """Drop rows with any null. Unlike ``dropna``, this filter is pushed down to Parquet scans."""
    return frame.where(" AND ".join(f"`{name}` IS NOT NULL" for name in frame.columns))


def require_case(case: object) -> int:
    """Return ``case`` if it is a valid mining direction (1 or 2), or raise ``ValueError``."""
    if type(case) is not int or case not in (1, 2):
        raise ValueError(f"case must be 1 or 2, not {case!r}")
    return case


def orient_pairs(
    pairs: DataFrame, case: int = 1, left: str = "user_id", right: str = "business_id"
) -> DataFrame:
    """Select one column of the pairs as the basket key and the other as the ``item``.

    In case 1 every ``left`` value has a basket of ``right`` values. Case 2 is the reverse.
    """
    key, item = (left, right) if require_case(case) == 1 else (right, left)
    return drop_null_rows(pairs.select(key, col(item).cast("string").alias("item")))


def group_members(entries: DataFrame) -> DataFrame:
    """Group rows of keys and ``item`` into one row per key with its sorted distinct ``members``."""
    keys = [name for name in entries.columns if name != "item"]
    return entries.groupBy(*keys).agg(expr("sort_array(collect_set(item)) AS members"))


def paginate_baskets(baskets: Baskets, page_size: int) -> DataFrame:
    """Split each basket's sorted members into pages, so that no row or task must hold them all.

    Returns the keys, a one-based ``page_no``, the page's ``members`` and the basket's
    ``n_members``. Only baskets larger than one page go through a distributed sort.
    """
    require_positive_int("page_size", page_size)
    keys = baskets.keys
    large_baskets = measure(baskets.sizes().where(f"n_members > {page_size}"))
    entries = join_with_key_counts(
        baskets.entries(), large_baskets, keys, "n_members", "left"
    )
    paged = entries.where("n_members IS NULL").selectExpr("*", "1 AS page_no")
    if large_baskets.rows:
        numbered = number_rows(
            entries.where("n_members IS NOT NULL"), ["item"], by=keys
        )
        page_no = expr(f"CAST((place - 1) div {page_size} + 1 AS int)")
        paged = paged.unionByName(numbered.withColumn("page_no", page_no).drop("place"))
    return group_members(paged).selectExpr(
        *keys, "page_no", "members", "coalesce(n_members, size(members)) AS n_members"
    )


def basket_stats(baskets: Baskets, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_baskets`` and the maximum size ``widest`` per group, which bounds itemset size."""
    return (
        baskets.sizes()
        .groupBy(*by)
        .agg(
            expr("count(1) AS n_baskets"), expr("CAST(max(n_members) AS int) AS widest")
        )
    )


def size_profile(sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a histogram of ``n_baskets`` per group and ``n_members``, with each group's total."""
    histogram = sizes.groupBy(*by, "n_members").agg(expr("count(1) AS n_baskets"))
    # n basket entries yield fewer than sqrt(2n) distinct sizes, so the window stays small.
    return histogram.withColumn(
        "total_baskets", F.sum("n_baskets").over(Window.partitionBy(*by))
    )
