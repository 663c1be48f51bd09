"""Input tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The columns that the jobs use. Explicit schemas avoid reading file footers for schema inference.
SCHEMAS = {
    "visits": (
        "visit_id bigint, user_id string, business_id string, "
        "visited_at timestamp, received_at timestamp"
    ),
    "pair_lines": "file_id bigint, line_no bigint, line string",
    "businesses": "business_id string, town string, category string",
    "erasures": "erasure_id bigint, user_id string, business_id string",
    "user_labels": "user_id string, fake boolean",
    "watch_sets": "set_id bigint, members array<string>",
    "level_lists": "list_id bigint, k int, itemsets array<array<string>>",
    "baskets": "basket_id bigint, closed_at timestamp, members array<string>",
    "bundles": "bundle_id bigint, members array<string>",
    "chains": "chain_id string, category string",
    "categories": "category string, parent_category string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double",
    "part": "p_partkey bigint, p_brand string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
