"""Deterministic expressions for partitioning rows by ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, right, shiftrightunsigned, xxhash64


def last_code_point(text: Column | str) -> Column:
    """Return the last Unicode code point of a string, or 0 for an empty string."""
    return F.ascii(right(text, lit(1)))


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
