"""The support that an itemset needs to be frequent."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, map_from_arrays

from pannier.functions.arithmetic import require_positive_int


@dataclass(frozen=True, eq=False)
class Threshold:
    """One minimum support for all baskets, or one for each group of baskets.

    Attributes:
        lowest: No group needs less than this.
        by: The basket keys that form the groups. Groups are mined apart, in the same stages.
        per_group: Each group's minimum, as an expression over ``by``. ``lowest`` if not given.
    """

    lowest: int
    by: tuple[str, ...] = ()
    per_group: Column | None = None

    def __post_init__(self) -> None:
        require_positive_int("min_support", self.lowest)

    @classmethod
    def listed(cls, key: str, minimums: Mapping[object, int]) -> Threshold:
        """A threshold that lists the minimum for each value of one basket key."""
        if not minimums:
            return cls(1, (key,))
        lookup = map_from_arrays(lit(list(minimums)), lit(list(minimums.values())))
        return cls(min(minimums.values()), (key,), lookup[col(key)])

    @property
    def column(self) -> Column:
        return lit(self.lowest if self.per_group is None else self.per_group).cast(
            "bigint"
        )
