"""Distributed row numbering that avoids moving a whole table or group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pannier.runtime import checkpoint, measure


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add 1-based row numbers within each group in the given order. Group keys must not be null.

    Rows are range-partitioned, so a large group spans many partitions. Each partition is numbered
    locally, and only the per-partition row counts are combined to compute offsets.
    """
    return number_sorted(sort_and_checkpoint(df, [*by, *order_by]), by, name)


def sort_and_checkpoint(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort and checkpoint rows, adding an increasing ``_serial`` with gaps between partitions."""
    return checkpoint(with_serials(df.orderBy(*order_by)))


def with_serials(sorted_df: DataFrame) -> DataFrame:
    """Add partition ID ``_part`` and row ID ``_serial``, both stable across reads of a checkpoint."""
    id_exprs = (
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS _serial",
    )
    return sorted_df.selectExpr("*", *id_exprs)


def partition_run_stats(sorted_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count (``n``) and maximum ``_serial`` (``end``) per group and partition."""
    return sorted_df.groupBy(*by, "_part").agg(
        expr("count(1) AS n"), expr("max(_serial) AS end")
    )


def number_sorted(
    sorted_df: DataFrame,
    by: Sequence[str] = (),
    name: str = "place",
    runs: DataFrame | None = None,
) -> DataFrame:
    """Replace ``_serial`` with 1-based row numbers per group. Precomputed ``runs`` save a scan."""
    runs = partition_run_stats(sorted_df, by) if runs is None else runs
    # The window has only one row per partition and group.
    cumulative_count = F.sum("n").over(Window.partitionBy(*by).orderBy("_part"))
    offsets = measure(
        runs.select(*by, "_part", (cumulative_count - col("end")).alias("_offset"))
    )
    return sorted_df.join(offsets.for_join(), [*by, "_part"]).selectExpr(
        *sorted_df.drop("_part", "_serial").columns, f"_serial + _offset AS {name}"
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes the row number limit below the shuffle, so skewed groups are truncated map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {limit}")
