"""Learn a small set of itemsets that compresses the baskets (minimum description length).

Each basket is encoded as disjoint code table entries, and frequently used entries get short codes.
The table itself also costs bits, so an itemset is added only if it saves more than it costs.
Starting from single items, frequently co-occurring entries are merged, following Smets and Vreeken
(2012), until no merge has a positive gain. Frequent itemsets are never enumerated.

Each entry is identified by a token, the XOR of its members' hashes, so an itemset maps to the same
entry regardless of merge order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pannier.models.covers import JoinedCover, PackedCover
from pannier.operators.baskets import Baskets
from pannier.runtime import MeasuredFrame, checkpoint, measure, spread, workspace

# Each pass tries all merges whose gain is at least this fraction of the best gain. The number of
# passes therefore grows with the logarithm of the gain, not with the number of entries.
BATCH_GAIN_SHARE = 0.1


def learn_code_table(baskets: Baskets) -> DataFrame:
    """Learn a code table of single items and the larger itemsets that reduce the encoded size.

    Returns the entries in use: ``itemset``, ``k``, ``usage``, ``code_bits``, and ``bits_saved``
    relative to encoding the same members with a singleton-only code table.
    """
    n_codes = expr("coalesce(sum(usage), 1)")
    items = baskets.entries().groupBy("item").agg(expr("count(1) AS usage"))
    items = measure(items, n_codes=n_codes)
    # `plain_bits` is the encoded length of an entry's members under the singleton-only code table.
    entries = items.select(
        "xxhash64(item) AS token",
        "array(item) AS itemset",
        "usage",
        f"log2({items.metrics['n_codes']} / usage) AS plain_bits",
    )
    tokens = expr("sort_array(transform(members, item -> xxhash64(item))) AS members")
    baskets_df = spread(
        baskets.lists().where("size(members) > 1").select(tokens), "members"
    )
    baskets_df = baskets_df.groupBy("members").agg(expr("count(1) AS support"))
    with workspace(baskets_df.sparkSession) as ws:
        is_packed = entries.fits_broadcast
        cover = (
            PackedCover(ws, baskets_df, entries)
            if is_packed
            else JoinedCover(ws, baskets_df)
        )
        while True:
            candidates = _filter_positive_gain(cover.pairs(), entries).select(
                "first", "second", "support", "gain"
            )
            candidates = measure(candidates, best=F.max("gain"))
            if not candidates.rows:
                break
            in_batch = col("gain") >= BATCH_GAIN_SHARE * candidates.metrics["best"]
            batch = candidates.where(in_batch)
            if not batch.fits_broadcast:
                batch = measure(batch.frame)
            if is_packed and not (entries.fits_broadcast and batch.fits_broadcast):
                cover, is_packed = JoinedCover(ws, cover.rows()), False
            # Merges can conflict over entries, so rescore each on the baskets that selected it.
            merges = measure(
                _filter_positive_gain(cover.offer(batch), entries).where(in_batch)
            )
            entries = ws.store(
                _add_merged_entries(entries.frame, merges.frame), n_codes=n_codes
            )
            cover.merge(merges, entries)
        code_bits = f"log2({entries.metrics['n_codes']} / usage)"
        return checkpoint(
            entries.frame.selectExpr(
                "itemset",
                "size(itemset) AS k",
                "usage",
                f"{code_bits} AS code_bits",
                f"usage * (plain_bits - {code_bits}) AS bits_saved",
            )
        )


def _filter_positive_gain(pairs: DataFrame, entries: MeasuredFrame) -> DataFrame:
    """Keep entry pairs whose merge in ``support`` baskets has a positive net ``gain`` in bits."""
    n_codes = entries.metrics["n_codes"]

    def prefix_entry_columns(prefix: str) -> DataFrame:
        columns = [
            prefix,
            *(f"{prefix}_{column}" for column in entries.frame.columns[1:]),
        ]
        return entries.renamed(*columns).for_join()

    def build_delta_sql(count: str) -> str:
        """Return SQL for the decrease in ``n * log2(n)`` when ``count`` is reduced by ``support``."""
        remaining = f"({count} - support)"
        return (
            f"({count} * log2({count}) - {remaining} * log2(greatest({remaining}, 1)))"
        )

    # Encoded baskets take n * log2(n) bits for n total codes, minus that term for each entry's usage.
    bits_saved = f"{build_delta_sql(str(n_codes))} - {build_delta_sql('first_usage')} - {build_delta_sql('second_usage')}"
    entry_cost = f"plain_bits + log2({n_codes} / support)"
    # An entry used only once costs more than the codes it replaces.
    return (
        pairs.where("support > 1")
        .join(prefix_entry_columns("first"), "first")
        .join(prefix_entry_columns("second"), "second")
        .selectExpr(
            "*",
            "sort_array(concat(first_itemset, second_itemset)) AS itemset",
            "first_plain_bits + second_plain_bits AS plain_bits",
        )
        .selectExpr(
            "*", f"{bits_saved} + support * log2(support) - ({entry_cost}) AS gain"
        )
        .where("gain > 0")
        .select("first", "second", "support", "itemset", "plain_bits", "gain")
    )


def _add_merged_entries(entries: DataFrame, merges: DataFrame) -> DataFrame:
    """Add each merge as an entry and subtract its usage from its two source entries."""
    token = "first ^ second AS token"
    merged = merges.selectExpr(token, "itemset", "support AS usage", "plain_bits")
    usage_decrements = merges.selectExpr(
        "explode(array(first, second)) AS token", "-support AS usage"
    )
    return (
        entries.unionByName(merged)
        .unionByName(usage_decrements, allowMissingColumns=True)
        .groupBy("token")
        .agg(
            expr("max(itemset) AS itemset"),
            expr("sum(usage) AS usage"),
            expr("max(plain_bits) AS plain_bits"),
        )
        .where("usage > 0")
    )
