"""Recommend items missing from a basket, using item-to-item co-occurrence.

An item's score is its popularity plus the votes (neighbor scores) of all the basket's members. The
exact top items are found without scanning every vote of a popular member, following Fagin, Lotem
and Naor (2003): the highest votes generate candidates, those are scored in full, and the scan depth
grows only for baskets whose unread votes could still change their top items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StructType

from pannier.kernels.tally import VETO, VoteScorer
from pannier.operators.baskets import Baskets
from pannier.operators.mining import mine_pairs
from pannier.operators.ranking import number_rows, top_per_group
from pannier.runtime import (
    MeasuredFrame,
    checkpoint,
    run_concurrently,
    join_with_key_counts,
    join_salted,
    measure,
    row_count,
    spread,
    union_all,
)
from pannier.sources.storage import replacing

# Pseudo-count added to an item's support, which shrinks the votes of rare items toward zero.
SHRINKAGE = 5
# Weight of an item's popularity relative to the vote of one member.
POPULARITY_WEIGHT = 0.5
# Fixed-point scale. Scores are integers so that their sums do not depend on summation order.
SCORE_UNITS = 1 << 32
# Initial number of votes read per member, and its growth factor for unresolved baskets.
FIRST_DEPTH = 16
DEPTH_FACTOR = 8

# Large baskets are split across tasks, so that each task sums about this many votes per basket.
VOTES_PER_SLICE = 1 << 16

_RANKS_PER_ROW = 1024
_PROPOSALS = "_proposals array<struct<rank: bigint, score: bigint>>"
_SCHEMAS = {
    "neighbors": "item string, other string, score bigint, rank bigint, degree bigint",
    "popularity": "other string, score bigint, rank bigint, support bigint",
}


@dataclass(frozen=True)
class NeighborModel:
    """An item-to-item recommender that adds neighbor votes to a popularity baseline.

    Attributes:
        neighbors: The ``score`` that an ``item`` in a basket contributes to an ``other`` item,
            with its ``rank`` among the item's ``degree`` votes.
        popularity: Each known item as ``other``, with a base ``score``, ``rank`` and ``support``.
    """

    neighbors: DataFrame
    popularity: DataFrame

    @classmethod
    def train(
        cls, baskets: Baskets, sharpness: int = 1, min_pair_support: int = 2
    ) -> NeighborModel:
        """Fit the model, computing each vote as the smoothed ``P(other | item) ** sharpness``.

        A higher ``sharpness`` lets one strong association outweigh several weak ones, which suits
        dense baskets. Every pair that occurs in at least ``min_pair_support`` baskets is included.
        At 1, the model size is quadratic in the size of the largest basket.
        """

        def score_expr(probability: str, weight: float = 1) -> str:
            return f"bigint({weight * SCORE_UNITS}D * pow({probability}, {sharpness})) AS score"

        def build_neighbors() -> DataFrame:
            both_directions = (
                "stack(2, first, second, first_support, second, first, second_support)"
            )
            votes = mine_pairs(baskets, min_pair_support).selectExpr(
                f"{both_directions} AS (item, other, total)", "support"
            )
            probability = f"support / (total + {SHRINKAGE})"
            votes = checkpoint(
                votes.selectExpr("item", "other", score_expr(probability))
            )
            degrees = measure(votes.groupBy("item").agg(expr("count(1) AS degree")))
            ranked = number_rows(votes, [desc("score"), "other"], ["item"], name="rank")
            return join_with_key_counts(ranked, degrees, ["item"], "degree")

        def build_popularity() -> DataFrame:
            base_score = score_expr(f"count / {baskets.count()}", POPULARITY_WEIGHT)
            counts = baskets.entries().groupBy("item").count()
            items = checkpoint(
                counts.selectExpr("item AS other", base_score, "count AS support")
            )
            return number_rows(items, [desc("support"), "other"], name="rank")

        return cls(
            *run_concurrently(
                baskets.frame.sparkSession, build_neighbors, build_popularity
            )
        )

    def save(self, folder: str) -> None:
        """Save the model as two Parquet tables, overwriting any existing model."""
        with replacing(
            self.neighbors.sparkSession, folder, own=list(_SCHEMAS)
        ) as staging_dir:
            for name in _SCHEMAS:
                getattr(self, name).write.parquet(f"{staging_dir}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NeighborModel:
        """Load a saved model."""
        tables = {
            n: spark.read.schema(ddl).parquet(f"{folder}/{n}")
            for n, ddl in _SCHEMAS.items()
        }
        return cls(**tables)

    def suggest(self, baskets: Baskets, limit: int) -> DataFrame:
        """Return each basket's top ``limit`` missing items as its keys, ``place`` and ``item``.

        Ties are broken by descending popularity, then by ascending item. A basket gets fewer
        results only if it contains nearly every item in the model.
        """
        keys = baskets.keys
        search = _TopItemSearch(self, baskets, limit)
        pending = measure(baskets.sizes())
        depth = FIRST_DEPTH
        results = []
        while True:
            top_k, pending = search.run(pending, depth)
            results.append(
                top_k.join(pending.for_join(), keys, "left_anti")
                if pending.rows
                else top_k
            )
            if not pending.rows:
                decoded = join_with_key_counts(
                    union_all(results), search.names, ["rank"], "support"
                )
                return decoded.selectExpr(*keys, "place", "other AS item")
            depth *= DEPTH_FACTOR


class _TopItemSearch:
    """Finds the top items per basket from its members' highest votes.

    Candidate items are identified by their popularity ``rank``. A member's votes are joined to its
    basket packed in an array row (a ballot), and only the few candidates that can still reach the
    top are exploded into separate rows.
    """

    def __init__(self, model: NeighborModel, baskets: Baskets, limit: int) -> None:
        self.entries = baskets.entries()
        self.keys = baskets.keys
        self.limit = limit
        self.popularity = measure(model.popularity)
        self.names = self.popularity.select("other", "rank", "support")
        votes = model.neighbors.withColumnRenamed("rank", "position")
        votes = join_with_key_counts(votes, self.names, ["other"], "support")
        self.votes = checkpoint(votes.drop("other", "support"))
        self.ballots = measure(self._ballots())
        self.holders = measure(self.entries.groupBy("item").agg(row_count()))
        # Safe to collect: n basket entries yield fewer than sqrt(2n) distinct item supports.
        tiers = self.popularity.frame.groupBy("score").agg(F.min("rank").alias("rank"))
        tiers = np.array(sorted(tiers.select("rank", "score").collect()), np.int64)
        self.tally = VoteScorer(limit, *tiers.reshape(-1, 2).T)

    def run(self, sizes: MeasuredFrame, depth: int) -> tuple[DataFrame, MeasuredFrame]:
        """Return the top items of the baskets in ``sizes``, and the baskets still unresolved."""
        keys = self.keys
        slices = checkpoint(self._proposals(sizes, depth))
        scores = self._complete(slices, depth)
        top_k = checkpoint(
            top_per_group(scores, keys, [desc("score"), "rank"], self.limit)
        )

        # Upper bound on a non-candidate's score: the first unread vote of each member, plus the
        # popularity score of the first item ranked after the basket's _reach.
        unread = slices.where("_slice = 0 AND size(_unread) > 0")
        unread = unread.selectExpr(*keys, "n_members", "_next", "_reach + 1 AS rank")
        base_scores = self.popularity.select("rank", "score AS _base", "support")
        bounds = join_with_key_counts(unread, base_scores, ["rank"], "support")
        cutoffs = top_k.where(f"place = {self.limit}").select(*keys, "score")
        unresolved = bounds.join(cutoffs.hint("merge"), keys).where(
            "score <= _next + _base"
        )
        return top_k, measure(unresolved.select(*keys, "n_members"))

    def _ballots(self) -> DataFrame:
        """Pack each item's ``_votes`` into arrays by start ``position``, split at every depth."""
        vetoes = self.popularity.frame.selectExpr(
            "other AS item", "rank", "0L AS position", f"{VETO}L AS score"
        )
        level = expr(
            f"ceil(log({DEPTH_FACTOR}, greatest((position - 0.5D) / {FIRST_DEPTH}, 1)))"
        )
        return (
            vetoes.unionByName(self.votes.drop("degree"))
            .groupBy("item", level, expr(f"position div {_RANKS_PER_ROW}"))
            .agg(
                expr("min(position) AS position"),
                expr("flatten(collect_list(array(rank, score))) AS _votes"),
            )
            .select("item", "position", "_votes")
        )

    def _voters(self, sizes: MeasuredFrame, depth: int) -> DataFrame:
        """Return each member with its ``_next`` vote past ``depth`` and truncation flag ``_cut``.

        A vote list is read in full if that costs no more than looking up the candidates in it.
        """
        members = join_with_key_counts(self.entries, sizes, self.keys, "n_members")
        next_votes = self.votes.where(f"position = {depth + 1}")
        next_votes = measure(next_votes.selectExpr("item", "degree", "score AS _next"))
        voters = join_salted(
            members, next_votes, "item", self.keys, "left", self.holders
        )
        return voters.withColumn("_cut", expr(f"degree > {depth} * n_members"))

    def _cast(
        self, voters: DataFrame, votes: MeasuredFrame, *extra_keys: str
    ) -> DataFrame:
        """Join basket members to their votes with a salted join on ``item`` and ``extra_keys``."""
        return join_salted(
            voters, votes, ["item", *extra_keys], self.keys, counts=self.holders
        )

    def _proposals(self, sizes: MeasuredFrame, depth: int) -> DataFrame:
        """Return each basket slice's candidate ``_proposals`` and members with ``_unread`` votes."""
        keys = self.keys
        basket_cols = [*self.keys, "n_members", "_slices"]
        voters = checkpoint(self._voters(sizes, depth))
        n_read = expr(f"sum(if(NOT _cut, degree, {depth})) AS _read")
        large_baskets = measure(
            voters.groupBy(*keys).agg(n_read).where(f"_read > {VOTES_PER_SLICE}")
        )
        n_slices = f"coalesce(ceil(_read / {VOTES_PER_SLICE}), 1) AS _slices"
        voters, baskets = (
            join_with_key_counts(df, large_baskets, keys, "_read", "left").selectExpr(
                "*", n_slices
            )
            for df in (voters, sizes.frame)
        )
        head_votes = self._cast(voters, self.ballots.where(f"position <= {depth}"))
        tail_votes = self._cast(
            voters.where("NOT _cut"), self.ballots.where(f"position > {depth}")
        )
        split_votes = (
            "transform(sequence(1, size(_votes), 2), n -> slice(_votes, n, 2))"
        )
        ballots = (
            head_votes.unionByName(tail_votes)
            .selectExpr(
                *basket_cols,
                f"explode(if(_slices = 1, array(_votes), {split_votes})) AS _votes",
            )
            .selectExpr("*", "_votes[0] % _slices AS _slice")
        )
        explode_slices = "explode(sequence(0L, _slices - 1)) AS _slice"
        unread = voters.where("_cut").selectExpr(
            *basket_cols, "item", "_next", explode_slices
        )
        # Placeholder rows make popular items candidates even in slices with no votes.
        placeholders = baskets.selectExpr(*basket_cols, explode_slices)
        rows = ballots.unionByName(unread, allowMissingColumns=True)
        slices = (
            spread(
                rows.unionByName(placeholders, allowMissingColumns=True),
                *keys,
                "_slice",
            )
            .groupBy(*basket_cols, "_slice")
            .agg(
                expr("flatten(collect_list(_votes)) AS _votes"),
                expr("collect_list(item) AS _unread"),
                expr("coalesce(sum(_next), 0) AS _next"),
            )
        )
        max_rank = f"least(n_members + {max(self.limit, depth)}, {self.popularity.rows}) AS _reach"
        slices = slices.selectExpr("*", max_rank)
        schema = StructType(
            [*slices.drop("_votes").schema, *StructType.fromDDL(_PROPOSALS)]
        )
        return slices.mapInArrow(self.tally, schema)

    def _complete(self, slices: DataFrame, depth: int) -> DataFrame:
        """Return each candidate's ``rank`` and exact ``score``, including its unread votes."""
        keys = self.keys
        lookups = slices.selectExpr(*keys, "_proposals", "explode(_unread) AS item")
        lookups = lookups.selectExpr(*keys, "item", "explode(_proposals.rank) AS rank")
        unread = measure(
            self.votes.where(f"position > {depth}").select("item", "rank", "score")
        )
        remaining_votes = self._cast(lookups, unread, "rank").drop("item")
        votes = slices.selectExpr(*keys, "inline(_proposals)").unionByName(
            remaining_votes
        )
        return votes.groupBy(*keys, "rank").agg(expr("sum(score) AS score"))
