"""DuckDB reference queries for the analyses in ``given_sets``."""

from __future__ import annotations

from pannier.plans.inputs_sql import (
    REPORT_ENTRY_EXPR,
    USER_BASKETS,
    containing_baskets,
    itemset_support_counts,
    normalized_itemsets,
)

_WATCHED_SETS = normalized_itemsets("watch_sets")
_SUBMITTED_CANDIDATES = normalized_itemsets(
    "(SELECT list_id, k AS declared, unnest(itemsets) AS members FROM level_lists)"
)

BASKETS_CONTAINING_SETS = f"""
    SELECT itemset, len(itemset)::INT AS k, basket AS user_id
    FROM {containing_baskets(_WATCHED_SETS, USER_BASKETS)}
"""

WATCHED_SET_SUPPORT = f"SELECT *, support >= 5 AS frequent FROM {itemset_support_counts(_WATCHED_SETS, USER_BASKETS)}"

CANDIDATE_VERIFICATION = f"SELECT * FROM {itemset_support_counts(_SUBMITTED_CANDIDATES, USER_BASKETS)} WHERE support >= 5"

CANONICAL_ITEMSETS = f"""
    SELECT set_id, itemset, k, {REPORT_ENTRY_EXPR} AS entry,
           min(set_id) OVER (PARTITION BY itemset) AS first_set_id
    FROM {_WATCHED_SETS}
"""

ORDERED_ITEMSETS = f"""
    SELECT row_number() OVER (ORDER BY k, itemset) AS place, itemset, k
    FROM (SELECT itemset, k FROM {_WATCHED_SETS} UNION SELECT itemset, k FROM {_SUBMITTED_CANDIDATES})
"""

FLATTEN_LEVELS = f"""
    SELECT list_id, itemset, k, count(*) AS n_entries, bool_or(declared != k) AS misfiled
    FROM {_SUBMITTED_CANDIDATES} GROUP BY ALL
"""

SUBSETS_OF_SIZE = f"""
    WITH items AS (SELECT set_id, unnest(itemset) AS item FROM {_WATCHED_SETS})
    SELECT set_id, [a.item, b.item, c.item] AS itemset
    FROM items a JOIN items b USING (set_id) JOIN items c USING (set_id)
    WHERE a.item < b.item AND b.item < c.item
"""
