"""Streaming job that builds user baskets from pair file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pannier.sources.pair_files import malformed_lines, parse_pairs
from pannier.sources.store import Table, TableStore
from pannier.streaming.job import StreamingJob


class UserBaskets(StreamingJob):
    """Upserts sorted ``members`` and ``n_lines`` per user. Malformed lines go to ``quarantine``."""

    TABLES = {
        "baskets": Table(
            "user_id string, members array<string>, n_lines bigint", key=("user_id",)
        ),
        "quarantine": Table("file string, line string"),
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(TableStore(spark, path, self.TABLES))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pairs = parse_pairs(batch_df)
        existing_baskets = self.store.lookup("baskets", pairs.select("user_id"))
        baskets = (
            pairs.groupBy("user_id")
            .agg(
                expr("collect_set(business_id) AS seen"), expr("count(1) AS new_lines")
            )
            .join(existing_baskets.hint("merge"), "user_id", "left")
            .selectExpr(
                "user_id",
                "sort_array(array_union(seen, coalesce(members, array()))) AS members",
                "new_lines + coalesce(n_lines, 0) AS n_lines",
            )
        )
        self.store.commit(
            batch_id,
            upsert={"baskets": baskets},
            insert={"quarantine": malformed_lines(batch_df)},
        )

    def result(self) -> DataFrame:
        return self.store.read("baskets")
