"""Near-duplicate detection using SuperMinHash, LSH banding, Jaccard verification and union-find.

A single bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each bucket member is verified only against the bucket's leader, its most central member.
3. A bucket is resolved if all its non-leader members end up in the same connected component. The
   members of unresolved buckets go through an exact similarity join with prefix filtering
   (Xiao et al., 2008) to find edges between components.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count_if,
    dense_rank,
    desc,
    expr,
    first,
    least,
)

from pannier.llm.execution import (
    MeasuredTable,
    Workspace,
    checkpoint_and_measure,
    once,
    workspace,
)
from pannier.llm.superminhash import SET_SCHEMA, SKETCH_SCHEMA, Sketcher
from pannier.llm.tables import with_text_key, with_row_struct
from pannier.llm.union_find import find_roots
from pannier.runtime import join_in_slices, join_salted, row_count

BAND_ROWS = 5
# Slice size for joining the documents that contain a shingle to the few in other components.
HOLDERS_PER_SLICE = 128
_DOCUMENT = ["doc_id", "text_key"]


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. The number of bands is chosen so that a pair
    exactly at the threshold shares no bucket with probability at most ``miss_rate``.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its
    connected component) and ``kept`` (whether that is the row's own ID). Rows with a null text, no
    words or a null ID are never matched and are kept. Duplicate rows get identical results;
    different texts with the same ID may share edges. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    with workspace(docs.sparkSession) as ws:
        clustered = _cluster_documents(ws, docs, threshold, shingle_words, miss_rate)
        return checkpoint_and_measure(clustered.drop("text_key")).frame


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, unchanged.

    Rows with the same non-null ID and the same text are deduplicated.
    """
    with workspace(docs.sparkSession) as ws:
        clustered = _cluster_documents(ws, docs, threshold, shingle_words, miss_rate)
        counts = (
            clustered.where("doc_id IS NOT NULL")
            .groupBy(*_DOCUMENT, "kept")
            .agg(row_count())
        )
        duplicates = checkpoint_and_measure(
            counts.where("NOT kept OR n_rows > 1"), repeated=count_if("kept")
        )
    rows = with_row_struct(docs).drop("text")
    deduplicated = rows.join(duplicates.for_join(), _DOCUMENT, "left_anti")
    if duplicates.metrics["repeated"]:
        exact_duplicates = rows.join(
            duplicates.where("kept").for_join(), _DOCUMENT, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(_DOCUMENT)
        )
    return deduplicated.select("row.*")


def min_band_count(threshold: float, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate <= ``miss_rate`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    if threshold == 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**BAND_ROWS)))


def _cluster_documents(
    ws: Workspace,
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    sketcher = Sketcher(shingle_words, min_band_count(threshold, miss_rate), BAND_ROWS)
    texts = with_text_key(docs)
    sketches = ws.store(texts.mapInArrow(sketcher.sketches, SKETCH_SCHEMA)).frame
    nodes = ws.store(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            first("buckets").alias("buckets"),
            row_count(),
        )
    )
    followers = ws.store(_assign_bucket_leaders(ws, nodes.frame)).frame
    candidates = followers.selectExpr(
        "explode(array(node, leader)) AS doc_id"
    ).distinct()
    candidates = texts.drop("text_key").join(
        ws.store(candidates).for_join(), "doc_id", "left_semi"
    )
    sets = ws.store(candidates.mapInArrow(sketcher.sets, SET_SCHEMA)).renamed(
        "node", "shingles"
    )
    roots = _ComponentFinder(ws, sets, Fraction(threshold).limit_denominator()).connect(
        followers
    )

    digest_roots = nodes.frame.join(roots.for_join(), "node", "left")
    digest_roots = ws.store(
        digest_roots.selectExpr("digest", "coalesce(root, node) AS root", "n_rows")
    )
    return (
        join_salted(sketches.drop("buckets"), digest_roots, "digest", "doc_id")
        .withColumn(
            "component_id", expr("if(n_shingles > 0 AND root < doc_id, root, doc_id)")
        )
        .selectExpr(
            *_DOCUMENT, "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )
    )


def _assign_bucket_leaders(ws: Workspace, nodes: DataFrame) -> DataFrame:
    """Pair each non-leader ``node`` in a shared ``bucket`` with that bucket's ``leader``.

    The leader is the member with the largest total size of shared buckets. Among variants of a
    document, the original tends to lead all its buckets, so few distinct pairs connect the cluster.
    """
    node_buckets = nodes.where("node IS NOT NULL").selectExpr(
        "node", "explode(buckets) AS bucket"
    )
    shared_buckets = ws.store(
        node_buckets.groupBy("bucket").agg(row_count()).where("n_rows > 1")
    )
    centrality = F.sum("n_rows").over(Window.partitionBy("node")).alias("centrality")
    members = join_salted(node_buckets, shared_buckets, "bucket", "node").select(
        "bucket", "node", centrality
    )
    members = ws.store(members).frame
    leader = expr("min_by(node, struct(-centrality, node)) AS leader")
    leaders = ws.store(members.groupBy("bucket").agg(leader, row_count()))
    members_with_leader = join_salted(members, leaders, "bucket", "node")
    return members_with_leader.where("node != leader").select(
        "bucket", "node", "leader"
    )


class _ComponentFinder:
    """Finds connected components among bucket members using their full shingle ``sets``."""

    def __init__(self, ws: Workspace, sets: MeasuredTable, threshold: Fraction) -> None:
        self._space = ws
        self._sets = sets
        self._threshold = threshold

    def connect(self, followers: DataFrame) -> MeasuredTable:
        """Return the ``root`` of every ``node`` connected to a node with a smaller ID."""
        leader_pairs = followers.selectExpr("node", "leader AS other")
        roots = find_roots(
            self._space, self._verified(self._space.store(leader_pairs.distinct()))
        )
        cross_component_pairs = self._space.store(
            self._bridges(self._unsettled(followers, roots))
        )
        if not cross_component_pairs.rows:
            return roots
        return find_roots(
            self._space, roots.frame.union(self._verified(cross_component_pairs))
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the overlap meets the Jaccard threshold, using exact integer arithmetic."""
        union_size = size.cast("bigint") + other_size - overlap
        return (
            overlap.cast("bigint") * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _verified(self, pairs: MeasuredTable) -> DataFrame:
        """Return the (``node``, ``other``) pairs whose full shingle sets meet the threshold."""
        endpoints = pairs.frame.selectExpr("explode(array(node, other)) AS node")
        endpoints = self._space.store(endpoints.groupBy("node").agg(row_count()))
        joined = join_salted(pairs.frame, self._sets, "node", "other", counts=endpoints)
        other_sets = self._sets.renamed("other", "other_shingles")
        other_endpoints = endpoints.renamed("other", "n_rows")
        joined = join_salted(
            joined, other_sets, "other", "node", counts=other_endpoints
        )
        overlap = F.size(array_intersect("shingles", "other_shingles"))
        pair_stats = joined.select(
            "node",
            "other",
            F.size("shingles").alias("size"),
            F.size("other_shingles").alias("other_size"),
            once(overlap).alias("overlap"),
        )
        is_similar = self._suffices(col("overlap"), col("size"), col("other_size"))
        return pair_stats.where(is_similar).select("node", "other")

    def _unsettled(self, followers: DataFrame, roots: MeasuredTable) -> MeasuredTable:
        """Return each ``node`` that shares a bucket with a follower in another ``component``."""
        labelled = followers.join(roots.for_join(), "node", "left")
        labelled = labelled.selectExpr(
            "bucket", "node", "coalesce(root, node) AS component"
        )
        unresolved_buckets = self._space.store(
            _find_cross_component_keys(labelled, "bucket")
        )
        members = join_salted(labelled, unresolved_buckets, "bucket", "node")
        return self._space.store(members.select("node", "component").distinct())

    def _prefixes(self, nodes: MeasuredTable) -> DataFrame:
        """Return the prefix (rarest shingles) of each set, for prefix filtering.

        Any similar set in another component must contain at least one prefix shingle. ``reach`` is
        an upper bound on the overlap with a set for which this is the rarest shared shingle.
        """
        shingles = self._sets.frame.join(nodes.for_join(), "node").selectExpr(
            "node",
            "component",
            "size(shingles) AS size",
            "explode(shingles) AS shingle",
        )
        shared_shingles = self._space.store(
            _find_cross_component_keys(shingles, "shingle")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("n_rows"), "shingle")
        ranked = join_salted(shingles, shared_shingles, "shingle", "node").withColumn(
            "reach", dense_rank().over(frequency_window)
        )
        in_prefix = self._suffices(col("reach"), col("size"), col("reach"))
        return self._space.store(ranked.where(in_prefix).drop("n_rows")).frame

    def _bridges(self, nodes: MeasuredTable) -> DataFrame:
        """Generate cross-component candidate pairs, with no false negatives.

        For each shingle, nodes in its most frequent component are never joined with each other.
        """
        prefixes = self._prefixes(nodes)
        component_stats = prefixes.groupBy("shingle", "component").agg(
            row_count(), F.min("size").alias("size")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            expr("max_by(component, struct(n_rows, component)) AS main"),
            expr("min(size) AS least_size"),
            expr("count(1) AS components"),
            expr("sum(n_rows) AS n_rows"),
        )
        shingle_stats = self._space.store(shingle_stats.where("components > 1"))
        postings = join_salted(prefixes, shingle_stats, "shingle", "node").where(
            self._suffices(col("reach"), col("size"), col("least_size"))
        )
        posting = expr(
            "struct(node, component, size, reach, component = main AS in_main)"
        )
        all_postings = postings.select("shingle", "n_rows", posting.alias("b"))
        non_main_postings = all_postings.where("NOT b.in_main").withColumnRenamed(
            "b", "a"
        )
        return (
            join_in_slices(
                non_main_postings,
                all_postings,
                ["shingle"],
                "n_rows",
                HOLDERS_PER_SLICE,
            )
            .where("b.in_main OR a.component < b.component")
            .where(
                self._suffices(
                    least("a.reach", "b.reach"), col("a.size"), col("b.size")
                )
            )
            .selectExpr("a.node", "b.node AS other")
            .distinct()
        )


def _find_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that occur in multiple components, with their ``n_rows`` counts."""
    spans_components = expr("min(component) < max(component) AS mixed")
    return (
        rows.groupBy(key)
        .agg(spans_components, row_count())
        .where("mixed")
        .drop("mixed")
    )
