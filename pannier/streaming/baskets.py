"""Streaming jobs over complete baskets with ``basket_id``, ``closed_at`` and ``members``."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, trunc

from pannier.functions.dates import utc_date
from pannier.functions.itemsets import distinct_members, has_members
from pannier.operators.baskets import Baskets, basket_stats
from pannier.operators.containment import support_by_group
from pannier.operators.mining import mine_groups, mine_pairs
from pannier.operators.sets import distinct_itemsets, fingerprint
from pannier.runtime import checkpoint, literal_rows
from pannier.sources.store import Table, TableStore
from pannier.streaming.job import StreamingJob


def _deduplicate_dated_baskets(stream_df: DataFrame, period: str) -> DataFrame:
    """Deduplicate dated, non-empty baskets and add the UTC start date of their week or month.

    Arbitrarily late baskets must still be counted, so deduplication uses no watermark.
    """
    period_start = trunc(utc_date("closed_at"), period).alias(f"{period}_start")
    return (
        stream_df.where(has_members("members") & col("closed_at").isNotNull())
        .dropDuplicates(["basket_id"])
        .select(period_start, "basket_id", distinct_members("members").alias("members"))
    )


class BundleWindows(StreamingJob):
    """Tracks ``support`` of given itemsets and ``n_baskets`` in windows starting every Monday."""

    TABLES = {
        "supports": Table(
            "window_start date, itemset array<string>, support bigint",
            key=("window_start", "itemset"),
        ),
        "windows": Table("window_start date, n_baskets bigint", key=("window_start",)),
    }

    def __init__(self, itemsets: DataFrame, path: str, weeks: int) -> None:
        self.itemsets = checkpoint(distinct_itemsets(itemsets))
        self.weeks = weeks
        settings = {"weeks": weeks, "itemsets": fingerprint(self.itemsets)}
        super().__init__(
            TableStore(itemsets.sparkSession, path, self.TABLES, **settings)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_dated_baskets(stream_df, "week")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Aggregate by week first, so only the counts are exploded into the sliding windows.
        starts_expr = (
            f"transform(sequence(0, {self.weeks - 1}), n -> week_start - 7 * n)"
        )
        window_expr = f"explode({starts_expr}) AS window_start"
        baskets = Baskets(batch_df)
        weekly_supports = support_by_group(baskets, self.itemsets, ["week_start"])
        supports = weekly_supports.selectExpr(window_expr, "itemset", "support")
        basket_counts = basket_stats(baskets, ["week_start"]).selectExpr(
            window_expr, "n_baskets"
        )
        totals = {
            "supports": self.store.added_up("supports", supports),
            "windows": self.store.added_up("windows", basket_counts),
        }
        self.store.commit(batch_id, upsert=totals)

    def result(self) -> DataFrame:
        return self.store.read("supports").join(
            self.store.read("windows"), "window_start"
        )


class MonthlyItemsets(StreamingJob):
    """Mines each month's itemsets with support of at least ``max(n_baskets / divisor, at_least)``.

    The threshold depends on the month's basket count, so all months affected by a batch are
    re-mined in a single run. The tables are clustered by month, so scans skip the other months.
    """

    TABLES = {
        "baskets": Table(
            "month_start date, basket_id bigint, members array<string>",
            key=("month_start", "basket_id"),
        ),
        "itemsets": Table(
            "month_start date, itemset array<string>, k int, support bigint, n_baskets bigint",
            key=("month_start", "itemset"),
        ),
    }

    def __init__(
        self, spark: SparkSession, path: str, divisor: int, at_least: int
    ) -> None:
        self.divisor = divisor
        self.at_least = at_least
        super().__init__(
            TableStore(spark, path, self.TABLES, divisor=divisor, at_least=at_least)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_dated_baskets(stream_df, "month")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        months = batch_df.select("month_start")
        baskets = Baskets(batch_df.unionByName(self.store.lookup("baskets", months)))
        frequent = mine_groups(baskets, ["month_start"], self.divisor, self.at_least)
        keys = ["month_start", "itemset"]
        updates = frequent.join(
            self.store.lookup("itemsets", months).select(*keys), keys, "full"
        )
        self.store.commit(
            batch_id,
            insert={"baskets": batch_df},
            upsert={"itemsets": updates.selectExpr("*", "support IS NULL AS deleted")},
        )

    def result(self) -> DataFrame:
        return self.store.read("itemsets")


class HeavyPairs(StreamingJob):
    """Uses lossy counting to find pairs that occur in at least ``share`` of all rows so far.

    Every such pair is reported, none below ``share - error`` is, and each ``est_support`` is
    accurate to within ``error / 2`` times the row count. Each batch decrements all counters and
    prunes those that reach 0, so state grows only logarithmically with stream length (Manku
    and Motwani, 2002). A pair is skipped in any batch where its count does not exceed the
    decrement, so a counter underestimates the true support by at most twice the total decrement.
    """

    TABLES = {
        "counters": Table("member_a string, member_b string, support bigint"),
        "seen": Table("n_rows bigint"),
    }

    def __init__(
        self, spark: SparkSession, path: str, share: Fraction, error: Fraction
    ) -> None:
        if not 0 < error < share:
            raise ValueError(
                f"error must lie between 0 and the share of {share}, not {error}"
            )
        self.share = share
        self.error = error
        super().__init__(TableStore(spark, path, self.TABLES, error=str(error)))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        members = distinct_members("members").alias("members")
        return stream_df.where(has_members("members")).select(members)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        baskets = Baskets(batch_df.withColumn("row_id", monotonically_increasing_id()))
        rows_before = self._rows_seen()
        rows_after = rows_before + baskets.count()
        decrement = self._tolls(rows_after) - self._tolls(rows_before)
        counters = (
            mine_pairs(baskets, decrement + 1)
            .selectExpr(
                "least(first, second) AS member_a",
                "greatest(first, second) AS member_b",
                "support",
            )
            .unionByName(self.store.read("counters"))
            .groupBy("member_a", "member_b")
            .agg(expr(f"sum(support) - {decrement} AS support"))
            .where("support > 0")
        )
        row_count_df = literal_rows(
            self.store.spark, [(rows_after,)], self.TABLES["seen"].schema
        )
        self.store.commit(
            batch_id, replace={"counters": counters, "seen": row_count_df}
        )

    def result(self) -> DataFrame:
        n_rows = self._rows_seen()
        total_decrement = self._tolls(n_rows)
        return (
            self.store.read("counters")
            .where(
                f"support + {2 * total_decrement} >= {math.ceil(self.share * n_rows)}"
            )
            .selectExpr(
                "member_a", "member_b", f"support + {total_decrement} AS est_support"
            )
        )

    def _rows_seen(self) -> int:
        row = self.store.read("seen").first()
        return row.n_rows if row else 0

    def _tolls(self, n_rows: int) -> int:
        return math.floor(self.error * n_rows / 2)
