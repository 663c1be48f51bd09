"""DuckDB reference queries for the analyses in ``businesses`` that can be expressed in SQL."""

from __future__ import annotations

from pannier.plans.inputs_sql import (
    FREQUENT_BUSINESS_SETS,
    USER_BASKETS,
    VISIT_PAIRS,
    containing_baskets,
    frequent,
    frequent_per_group,
    occurrences,
)

_USERS_PER_BUSINESS = (
    f"(SELECT item, count(*) AS n_users FROM {USER_BASKETS} GROUP BY item)"
)

_TIMED_VISITS = """(
    SELECT user_id, business_id, epoch_us(visited_at) AS micros FROM visits
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND visited_at IS NOT NULL
)"""

_SETS_AND_EXTENSIONS = f"""
    WITH common AS MATERIALIZED {FREQUENT_BUSINESS_SETS}, extensions AS (
        SELECT list_filter(itemset, lambda item: item != added) AS itemset, added, support
        FROM (SELECT *, unnest(itemset) AS added FROM common)
    )
"""

MAXIMAL_BUSINESS_SETS = f"""
    {_SETS_AND_EXTENSIONS} SELECT * FROM common ANTI JOIN extensions USING (itemset)
"""

CLOSED_BUSINESS_SETS = f"""
    {_SETS_AND_EXTENSIONS} SELECT * FROM common ANTI JOIN extensions USING (itemset, support)
"""

COHESIVE_BUSINESS_SETS = f"""
    SELECT itemset, k, support, support / max(n_users) AS cohesion
    FROM (SELECT *, unnest(itemset) AS item FROM {frequent(USER_BASKETS, 3)} WHERE k > 1)
    JOIN {_USERS_PER_BUSINESS} USING (item)
    GROUP BY itemset, k, support HAVING 2 * support >= max(n_users)
"""

RELATED_BUSINESSES = f"""
    WITH sized AS (SELECT * FROM {USER_BASKETS} JOIN {_USERS_PER_BUSINESS} USING (item))
    SELECT business_id, (row_number() OVER best_first)::INT AS place, other_id, support, jaccard
    FROM (
        SELECT a.item AS business_id, b.item AS other_id, count(*) AS support,
               count(*) / (max(a.n_users + b.n_users) - count(*)) AS jaccard
        FROM sized a JOIN sized b USING (basket) WHERE a.item != b.item
        GROUP BY a.item, b.item HAVING count(*) >= 5
    )
    WINDOW best_first AS (PARTITION BY business_id ORDER BY jaccard DESC, support DESC, other_id)
    QUALIFY place <= 10
"""

RULE_RECOMMENDATIONS = f"""
    {_SETS_AND_EXTENSIONS}, rules AS MATERIALIZED (
        SELECT itemset, added AS item, extensions.support / common.support AS confidence
        FROM extensions JOIN common USING (itemset) WHERE 2 * extensions.support >= common.support
    )
    SELECT basket AS user_id, (row_number() OVER best_first)::INT AS place, item AS business_id,
           confidence
    FROM (
        SELECT basket, item, max(confidence) AS confidence
        FROM {containing_baskets("rules", USER_BASKETS)} JOIN rules USING (itemset) GROUP BY ALL
    ) ANTI JOIN {USER_BASKETS} USING (basket, item)
    WINDOW best_first AS (PARTITION BY basket ORDER BY confidence DESC, item)
    QUALIFY place <= 3
"""

_TOWN_BASKETS = f"""(
    SELECT DISTINCT town, user_id AS basket, category AS item
    FROM {VISIT_PAIRS} JOIN businesses USING (business_id)
    WHERE town IS NOT NULL AND category IS NOT NULL
)"""

CATEGORY_SETS_BY_TOWN = f"SELECT * FROM {frequent_per_group(_TOWN_BASKETS, 'town')}"

OUTING_SETS = f"""
    WITH outings AS (
        SELECT DISTINCT business_id AS item, struct_pack(
            user_id,
            outing := count(*) FILTER (pause > 4 * 3600 * 1e6)
                      OVER (PARTITION BY user_id ORDER BY micros)
        ) AS basket
        FROM (SELECT *, micros - lag(micros) OVER (PARTITION BY user_id ORDER BY micros) AS pause
              FROM {_TIMED_VISITS})
    )
    SELECT itemset, len(itemset)::INT AS k, count(*) AS support,
           count(DISTINCT basket.user_id) AS n_users
    FROM {occurrences("outings", 5)} WHERE len(itemset) > 1 GROUP BY itemset
"""

VISIT_SEQUENCES = f"""
    WITH RECURSIVE firsts AS MATERIALIZED (
        SELECT user_id, business_id, min(micros) AS micros FROM {_TIMED_VISITS} GROUP BY ALL
    ), followed(user_id, route, reached) AS (
        SELECT user_id, [business_id], micros FROM firsts
        UNION ALL
        SELECT user_id, list_append(route, business_id), micros
        FROM followed JOIN firsts USING (user_id) WHERE micros > reached
        QUALIFY count(*) OVER (PARTITION BY route, business_id) >= 5
    )
    SELECT route, len(route)::INT AS k, count(*) AS support
    FROM followed WHERE len(route) > 1 GROUP BY route
"""
