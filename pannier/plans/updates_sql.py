"""DuckDB SQL equivalents of the analyses in ``updates``."""

from __future__ import annotations

from pannier.plans.inputs_sql import (
    FREQUENT_BUSINESS_SETS,
    USER_BASKETS,
    itemset_support_counts,
    frequent,
)

_DATED_BASKETS = """(
    SELECT user_id AS basket, business_id AS item,
           min(received_at) >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AS recent
    FROM visits WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id
)"""

BASKET_TABLE_MERGE = f"""
    SELECT basket AS user_id, list(item ORDER BY item) AS members,
           count(*) FILTER (recent) AS n_added,
           if(bool_and(recent), 'inserted', if(bool_or(recent), 'updated', 'unchanged')) AS outcome
    FROM {_DATED_BASKETS} GROUP BY basket
"""

FREQUENT_SETS_REFRESH = f"""
    SELECT fresh.*, stored.support AS old_support
    FROM {FREQUENT_BUSINESS_SETS} fresh
    LEFT JOIN {frequent(f"(FROM {_DATED_BASKETS} WHERE NOT recent)", 5)} stored USING (itemset)
"""

ERASURE_UPDATE = f"""
    WITH stored AS MATERIALIZED {FREQUENT_BUSINESS_SETS}, remaining AS (
        SELECT * FROM {USER_BASKETS}
        ANTI JOIN erasures ON basket = user_id AND item = coalesce(business_id, item)
    )
    SELECT itemset, k, stored.support AS old_support, fresh.support, fresh.support >= 5 AS kept
    FROM stored JOIN {itemset_support_counts("stored", "remaining")} fresh USING (itemset, k)
"""
