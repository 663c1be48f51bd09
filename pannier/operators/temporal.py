"""Sessionization and sequential pattern mining over timestamped events."""

from __future__ import annotations

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    element_at,
    expr,
    lag,
    lit,
    when,
)

from pannier.functions.dates import time_slot
from pannier.operators.baskets import Baskets, drop_null_rows
from pannier.operators.mining import mine_occurrences
from pannier.runtime import (
    checkpoint,
    join_with_key_counts,
    measure,
    union_all,
    workspace,
)


def session_baskets(events: DataFrame, gap: timedelta) -> Baskets:
    """Build one basket per ``owner`` and ``session``, splitting on inactivity longer than ``gap``.

    ``events`` has the columns ``owner``, ``item`` and ``at``. Events are bucketed into time slots
    of length ``gap``, so no session boundary falls within a slot. Only each slot's first and last
    timestamps are sorted, so the time range bounds the window size even for the most active owner.
    """
    gap_micros = gap // timedelta(microseconds=1)
    entries = checkpoint(
        drop_null_rows(events.select("owner", "item", "at"))
        .groupBy("owner", time_slot("at", gap_micros).alias("slot"), "item")
        .agg(expr("unix_micros(min(at)) AS start"), expr("unix_micros(max(at)) AS end"))
    )
    owner_window = Window.partitionBy("owner").orderBy("slot")
    # A session's ID is its first slot, so only continuation slots need a lookup row.
    session_start = when(coalesce(col("pause") > gap_micros, lit(True)), col("slot"))
    continuation_slots = measure(
        entries.groupBy("owner", "slot")
        .agg(expr("min(start) AS start"), expr("max(end) AS end"))
        .withColumn("pause", col("start") - lag("end").over(owner_window))
        .select(
            "owner", "slot", F.max(session_start).over(owner_window).alias("session")
        )
        .where("session < slot")
    )
    sessionized = entries.join(continuation_slots.for_join(), ["owner", "slot"], "left")
    session_expr = "coalesce(session, slot) AS session"
    return Baskets.from_pairs(sessionized.selectExpr("owner", session_expr, "item"))


def session_itemsets(events: DataFrame, gap: timedelta, min_support: int) -> DataFrame:
    """Mine itemsets of two or more items in at least ``min_support`` sessions, with ``n_owners``."""
    occurrences = mine_occurrences(session_baskets(events, gap), min_support)
    return occurrences.groupBy("itemset", "k", "support").agg(
        count_distinct("owner").alias("n_owners")
    )


def frequent_sequences(events: DataFrame, min_support: int) -> DataFrame:
    """Mine sequences of two or more items shared by at least ``min_support`` owners.

    Items are strictly ordered by their first occurrence per owner. A sequence is extended only by
    the same owner's frequent two-item sequences that start at its last item. Each level is pruned
    by support before it is extended. Returns ``route``, its length ``k`` and ``support``.
    """
    levels, transitions = [], None
    with workspace(events.sparkSession) as scratch:
        occurrences = scratch.store(_ordered_pairs(events, min_support)).frame
        for length in count(2):
            supports = occurrences.groupBy("route").agg(expr("count(1) AS support"))
            level = measure(supports.where(f"support >= {min_support}"))
            levels.append(
                level.frame.selectExpr("route", "size(route) AS k", "support")
            )
            # A longer frequent sequence needs at least length + 1 frequent subsequences at this level.
            if level.rows <= length:
                break
            occurrences = scratch.store(
                join_with_key_counts(occurrences, level, ["route"], "support")
            ).frame
            if transitions is None:
                transitions = occurrences.selectExpr(
                    "owner", "route[0] AS last", "route[1] AS next"
                )
            occurrences = (
                occurrences.withColumn("last", element_at("route", -1))
                .join(transitions.hint("merge"), ["owner", "last"])
                .selectExpr("owner", "array_append(route, next) AS route")
            )
    return union_all(levels)


def _ordered_pairs(events: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs per ``owner`` as a ``route`` in first-occurrence order, dropping ties."""
    first_events = checkpoint(
        drop_null_rows(events.selectExpr("owner", "CAST(item AS string) AS item", "at"))
        .groupBy("owner", "item")
        .agg(expr("min(at) AS at"))
    )
    pairs = mine_occurrences(Baskets(first_events.drop("at")), min_support, max_size=2)
    for position in (0, 1):
        timestamps = first_events.withColumnRenamed("at", f"at{position}").hint("merge")
        pairs = pairs.withColumn("item", col("itemset")[position]).join(
            timestamps, ["owner", "item"]
        )
    route_expr = "if(at0 < at1, itemset, reverse(itemset)) AS route"
    return pairs.where("at0 != at1").selectExpr("owner", route_expr)
