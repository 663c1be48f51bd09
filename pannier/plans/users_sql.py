"""DuckDB SQL equivalents of the analyses in ``users``."""

from __future__ import annotations

from pannier.plans.inputs_sql import BUSINESS_BASKETS, VISIT_PAIRS, occurrences

_OVERLAPS = f"""(
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {VISIT_PAIRS})
    SELECT a.user_id AS user_a, b.user_id AS user_b, a.size AS size_a, b.size AS size_b,
           count(*) AS n_shared
    FROM sized a JOIN sized b USING (business_id) WHERE a.user_id != b.user_id GROUP BY ALL
)"""

_DEGREES = (
    "count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY business_id)"
)

USER_GROUPS = f"""
    SELECT * FROM (
        SELECT itemset AS user_ids, list(basket ORDER BY basket) AS business_ids,
               len(itemset)::INT AS k, count(*) AS support
        FROM {occurrences(BUSINESS_BASKETS, 5)} WHERE len(itemset) > 1 GROUP BY itemset
    ) QUALIFY k = max(k) OVER (PARTITION BY business_ids)
"""

USER_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT user_a, user_b FROM {_OVERLAPS} WHERE n_shared >= 5
    ), reachable(user_id, other) AS (
        SELECT user_a, user_a FROM links
        UNION SELECT user_id, user_b FROM reachable JOIN links ON other = user_a
    )
    SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
"""

SIMILAR_USERS = f"""
    SELECT user_a, user_b, n_shared, n_shared / (size_a + size_b - n_shared) AS jaccard
    FROM {_OVERLAPS}
    WHERE user_a < user_b AND least(size_a, size_b) >= 5
      AND 5 * n_shared >= 3 * (size_a + size_b - n_shared)
"""

PAIR_CORE = f"""
    WITH RECURSIVE peeled(step, user_id, business_id, user_degree, business_degree) AS (
        SELECT 0, user_id, business_id, {_DEGREES} FROM {VISIT_PAIRS}
        UNION ALL
        SELECT step + 1, user_id, business_id, {_DEGREES}
        FROM (FROM peeled QUALIFY min(least(user_degree, business_degree)) OVER () < 5)
        WHERE least(user_degree, business_degree) >= 5
    )
    SELECT * EXCLUDE (step) FROM peeled
    QUALIFY min(least(user_degree, business_degree)) OVER (PARTITION BY step) >= 5
"""
