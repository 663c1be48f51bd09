"""Streaming job that processes erasure requests for user-business pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pannier.jobs.upkeep import FrequentSetTable
from pannier.streaming.job import StreamingJob


class Erasures(StreamingJob):
    """Passes each batch of ``user_id`` and ``business_id`` rows to ``FrequentSetTable.erase``.

    The result is the union of both stored tables: rows of ``kind`` 'basket' have ``user_id`` and
    ``members``, and rows of ``kind`` 'itemset' have ``members`` and ``support``.
    """

    def __init__(self, table: FrequentSetTable) -> None:
        self.table = table
        super().__init__(table.store)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.erase(batch_df, batch_id)

    def result(self) -> DataFrame:
        baskets = self.table.baskets().lists().selectExpr("'basket' AS kind", "*")
        itemsets = self.table.itemsets().selectExpr(
            "'itemset' AS kind", "itemset AS members", "support"
        )
        return baskets.unionByName(itemsets, allowMissingColumns=True)
