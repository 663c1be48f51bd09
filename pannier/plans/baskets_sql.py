"""DuckDB reference queries for the analyses in ``baskets``."""

from __future__ import annotations

from pannier.plans.inputs_sql import VISIT_PAIRS

BASKETS_BY_USER = f"""
    SELECT user_id, list(business_id ORDER BY business_id) AS members, count(*) AS n_members
    FROM {VISIT_PAIRS} GROUP BY user_id
"""

BASKETS_BY_BUSINESS = f"""
    SELECT business_id, ((place - 1) // 1000 + 1)::INT AS page_no,
           list(user_id ORDER BY user_id) AS members, n_members
    FROM (
        SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) AS place,
               count(*) OVER (PARTITION BY business_id) AS n_members
        FROM {VISIT_PAIRS}
    ) GROUP BY ALL
"""

BASKET_SIZE_PROFILE = f"""
    SELECT case_no, n_members, count(*) AS n_baskets,
           (sum(count(*)) OVER (PARTITION BY case_no))::BIGINT AS total_baskets
    FROM (
        SELECT 1 AS case_no, count(*) AS n_members FROM {VISIT_PAIRS} GROUP BY user_id
        UNION ALL SELECT 2, count(*) FROM {VISIT_PAIRS} GROUP BY business_id
    ) GROUP BY case_no, n_members
"""
