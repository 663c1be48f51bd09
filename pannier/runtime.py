"""Fault-tolerant checkpointing, and join helpers that check table size before broadcasting."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from pannier.sources.storage import Folder

# Maximum measured size of a broadcast table.
BROADCAST_BYTES = 64 << 20
# Maximum rows to broadcast. The driver's hash table takes about 100 bytes even for a narrow row.
BROADCAST_ROWS = 2_000_000
# Divides the broadcast limits when both join sides have similar row counts, as the gain is small.
PEER_DIVISOR = 16
# A join key is hot if it has more than 1/N of all rows, so there are fewer than N hot keys.
HOT_KEY_DIVISOR = 1000
# Target number of rows per salt bucket when a group is self-joined.
SLICE_ROWS = 2048
MAX_SLICES = 256
# Lower bound on the target number of rows per salt bucket of a hot join key.
MIN_SLICE_ROWS = 64
# Size, in 64-bit words, of the Bloom filter used when there are too many keys to broadcast.
SIEVE_WORDS = 1 << 18
# Tuning for jobs with narrow rows and high-cardinality keys. It does not affect results.
SMALL_GROUP_SETTINGS = {
    # About 200,000 rows. With larger tasks, most cores sit idle waiting for each stage's stragglers.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    # Collect lists with one sort. Hash aggregation falls back after 128 groups and then sorts twice.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # The small first-level hash map would fill up immediately and only add lookup misses.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it then gets a
    temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pannier-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, otherwise a unique path under the shared directory."""
    return chosen or f"{shared_folder(spark)}/pannier-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute aggregates over it in the same pass."""
    observation = Observation()
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return checkpoint(frame.observe(observation, *agg_exprs)), dict(observation.get)


def checkpoint_to_parquet(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back. Use this for iterative joins.

    A regular checkpoint inherits the size estimate of its plan. Joins multiply those estimates,
    which dominates planning time after a dozen iterations. A Parquet table reports its actual size.
    """
    path = output_folder(frame.sparkSession, path)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with its row count and size in bytes."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any] = field(default_factory=dict)
    is_peer: bool = False

    @property
    def fits_broadcast(self) -> bool:
        weight = PEER_DIVISOR if self.is_peer else 1
        return (
            weight * self.size <= BROADCAST_BYTES
            and weight * self.rows <= BROADCAST_ROWS
        )

    def as_peer(self) -> MeasuredFrame:
        """Return a copy with lower broadcast limits, for joining to a table of similar row count."""
        return replace(self, is_peer=True)

    def where(self, condition: Column | str) -> MeasuredFrame:
        """Filter rows, keeping the existing statistics as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *expressions: str) -> MeasuredFrame:
        """Select or rename columns with SQL expressions, which must not increase the row size."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def renamed(self, *names: str) -> MeasuredFrame:
        """Rename all columns by position."""
        return replace(self, frame=self.frame.toDF(*names))

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, otherwise a sort-merge hint.

        Adaptive query execution (AQE) splits skewed partitions in the sort-merge join.
        """
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")


def measure(frame: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Checkpoint ``frame``, computing its size and any extra metrics in the same pass.

    If there is an ``n_rows`` column, its sum is recorded as the ``n_rows`` metric for ``join_salted``.
    """
    return _store_and_measure(frame, checkpoint, metrics)


def _store_and_measure(
    frame: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> MeasuredFrame:
    observation, metrics = Observation(), {
        "_rows": F.count("*"),
        "_size": _size_in_bytes(frame),
        **metrics,
    }
    if "n_rows" in frame.columns:
        metrics["n_rows"] = expr("coalesce(sum(n_rows), 0)")
    stored_df = materialize(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    stats = dict(observation.get)
    return MeasuredFrame(stored_df, stats.pop("_rows"), stats.pop("_size"), stats)


@dataclass(frozen=True)
class Workspace:
    """Temporary storage for the intermediate tables of one operator call."""

    folder: Folder

    def new_path(self) -> str:
        """Return a unique path in the workspace."""
        return self.folder.path(uuid.uuid4().hex)

    def store(self, frame: DataFrame, **metrics: Column) -> MeasuredFrame:
        """Like ``measure``, but via ``checkpoint_to_parquet`` to a table deleted with the workspace."""
        return _store_and_measure(
            frame, lambda rows: checkpoint_to_parquet(rows, self.new_path()), metrics
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace under the shared directory, deleting it and its tables on exit."""
    with Folder(spark, shared_folder(spark)).scratch() as folder:
        yield Workspace(folder)


def measure_with_subset(
    frame: DataFrame, condition: str, **metrics: Column
) -> tuple[MeasuredFrame, MeasuredFrame]:
    """Measure ``frame`` and the subset matching a SQL condition in a single pass."""
    subset_rows = count_if(expr(condition))
    subset_size = _size_in_bytes(frame, condition)
    measured = measure(frame, rows=subset_rows, size=subset_size, **metrics)
    subset = MeasuredFrame(
        measured.frame.where(condition),
        measured.metrics["rows"],
        measured.metrics["size"],
    )
    return measured, subset


def _size_in_bytes(frame: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate that estimates the size in bytes of the rows matching a SQL condition."""
    row_size = " + ".join(_size_sql(f"`{f.name}`", f.dataType) for f in frame.schema)
    return expr(f"coalesce(sum(if({condition}, {row_size}, 0)), 0)")


def _size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size, at eight bytes per slot."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"(8L + coalesce(octet_length({value}), 0))"
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, NumericType):
            return f"(24L + 8L * coalesce(array_size({value}), 0))"
        if isinstance(kind.elementType, StringType):
            text_size = f"octet_length(concat_ws('', {value}))"
            return f"(24L + 8L * coalesce(array_size({value}), 0) + {text_size})"
        element_size = _size_sql("_element", kind.elementType)
        return f"coalesce(aggregate({value}, 24L, (_bytes, _element) -> _bytes + {element_size}), 8L)"
    if isinstance(kind, StructType):
        return " + ".join(_size_sql(f"{value}.`{f.name}`", f.dataType) for f in kind)
    if isinstance(kind, MapType):
        keys_size = _size_sql(f"map_keys({value})", ArrayType(kind.keyType))
        return (
            keys_size
            + " + "
            + _size_sql(f"map_values({value})", ArrayType(kind.valueType))
        )
    return "8L"


def join_with_key_counts(
    rows: DataFrame,
    counts: MeasuredFrame,
    on: Sequence[str],
    count: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a table whose ``count`` column holds the row count per key.

    If that table is too large to broadcast, its few hot keys are still broadcast, and only the
    rows with other keys are shuffled.
    """
    on = list(on)
    if counts.fits_broadcast:
        return rows.join(counts.for_join(), on, how)
    total_rows = counts.frame.agg(F.sum(count)).first()[0] or 0
    hot_keys = measure(counts.frame.where(col(count) > total_rows // HOT_KEY_DIVISOR))
    non_skewed_df = rows.join(hot_keys.for_join(), on, "left_anti").join(
        counts.for_join(), on, how
    )
    return rows.join(hot_keys.for_join(), on).unionByName(non_skewed_df)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling it, into possible matches for ``keys_df`` and non-matches.

    Only a fixed-size Bloom filter is broadcast. Its false positive rate grows with the number of
    keys, so the possible matches still need an exact join.
    """
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in keys_df.columns)
    )
    word_index = f"pmod(shiftright(_hash, 18), {SIEVE_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    hashes_by_word = keys_df.select(key_hash.alias("_hash")).groupBy(
        expr(f"{word_index} AS _word")
    )
    bloom_df = broadcast(
        checkpoint(hashes_by_word.agg(expr(f"bit_or({bitmask}) AS _bits")))
    )
    might_match = expr(f"{word_index} = _word AND (_bits | {bitmask}) = _bits")
    rows = rows.withColumn("_hash", key_hash)
    candidates_df, unmatched_df = (
        rows.join(bloom_df, might_match, how).drop("_hash") for how in ("semi", "anti")
    )
    return candidates_df, unmatched_df


def row_count() -> Column:
    """Return the per-key ``n_rows`` aggregate that ``join_salted`` expects."""
    return expr("count(1) AS n_rows")


def join_salted(
    rows: DataFrame,
    lookup: MeasuredFrame,
    on: str | Sequence[str],
    salt_cols: str | Sequence[str],
    how: str = "inner",
    counts: MeasuredFrame | None = None,
) -> DataFrame:
    """Inner-, left- or semi-join ``rows`` to ``lookup``, salting hot keys to mitigate skew.

    The ``n_rows`` column of ``counts`` (default: ``lookup``) gives the workload for each value of
    the first join key. A value is hot if it exceeds a quarter of an average partition, so there
    are at most four hot values per partition. Their rows are salted with a hash of
    ``salt_cols``, and the matching ``lookup`` rows are replicated to every salt bucket.
    """
    on, salt_cols = (
        [cols] if isinstance(cols, str) else list(cols) for cols in (on, salt_cols)
    )
    if lookup.fits_broadcast:
        return rows.join(lookup.for_join(), on, how)
    n_buckets = _salt_buckets_by_key(counts or lookup, on[0])
    if n_buckets is None:
        return rows.join(lookup.for_join(), on, how)
    salted_df = rows.withColumn("_salt", pmod(F.hash(*salt_cols), n_buckets))
    replicated_df = lookup.frame.withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def join_skewed(
    rows: DataFrame, lookup: MeasuredFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Like ``join_salted``, but count rows per key to detect skew if ``lookup`` cannot be broadcast."""
    counts = (
        None if lookup.fits_broadcast else measure(rows.groupBy(key).agg(row_count()))
    )
    return join_salted(rows, lookup, key, salt_col, how, counts)


def _salt_buckets_by_key(counts: MeasuredFrame, key: str) -> Column | None:
    """Return the salt bucket count (a power of two) for each row's key, or ``None`` if no key is hot."""
    max_buckets = 4 * shuffle_partitions(counts.frame.sparkSession)
    rows_per_bucket = max(counts.metrics["n_rows"] / max_buckets, MIN_SLICE_ROWS)
    hash_sql = (
        f"xxhash64(CAST({key} AS {counts.frame.schema[key].dataType.simpleString()}))"
    )
    log2_buckets = ceil(log2(col("n_rows") / rows_per_bucket))
    hot_keys_df = counts.frame.where(col("n_rows") > rows_per_bucket).select(
        log2_buckets, expr(hash_sql)
    )
    n_buckets = lit(1)
    hot_keys = sorted(hot_keys_df.collect())
    for exponent, rows in groupby(hot_keys, itemgetter(0)):
        hash_literals = ", ".join(f"{value}L" for _, value in rows)
        n_buckets = when(
            expr(f"{hash_sql} IN ({hash_literals})"), 2**exponent
        ).otherwise(n_buckets)
    return n_buckets if hot_keys else None


def join_in_slices(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    count: str,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Run a many-to-many join, salting large groups to distribute each across many tasks.

    On both sides, the ``count`` column holds an upper bound on the group's row count. The right
    side is split into salt buckets and the left side is replicated to each. If the left side is
    small, lowering ``rows_per_bucket`` balances the load better at little cost.
    """
    n_buckets = f"least(ceil({count} / {rows_per_bucket or SLICE_ROWS}), {MAX_SLICES})"
    replicated_df = left.selectExpr(
        "*", f"explode(sequence(0L, {n_buckets} - 1)) AS _slice"
    )
    salted_df = right.selectExpr("*", f"pmod(xxhash64(*), {n_buckets}) AS _slice").drop(
        count
    )
    on = [*on, "_slice"]
    return (
        spread(replicated_df, *on)
        .join(spread(salted_df, *on).hint("merge"), on)
        .drop("_slice")
    )


def spread(frame: DataFrame, *by: str | Column) -> DataFrame:
    """Hash-repartition before a step that is expensive relative to its input size.

    AQE sizes partitions by bytes and would otherwise coalesce such a step into a few tasks.
    """
    return frame.repartition(shuffle_partitions(frame.sparkSession), *by)


@contextmanager
def many_small_groups(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``SMALL_GROUP_SETTINGS``, without overriding values set on the session."""
    unset_keys = [
        key for key in SMALL_GROUP_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, SMALL_GROUP_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of JSON-serializable rows as a plan literal, avoiding Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    rows_array = from_json(lit(rows_json), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to the cluster concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
