"""DuckDB queries for the final results of the ``streams`` analyses that can be expressed in SQL."""

from __future__ import annotations

from pannier.plans.inputs_sql import (
    FILE_PAIRS,
    STATEMENT_BASKETS,
    USER_BASKETS,
    containing_baskets,
    frequent,
    frequent_per_group,
    normalized_itemsets,
)

STREAM_PAIR_FILES = f"""
    SELECT user_id, list_sort(list(DISTINCT business_id)) AS members, count(*) AS n_lines
    FROM {FILE_PAIRS} GROUP BY user_id
"""

STREAM_BUSINESS_PAIRS = f"""
    SELECT a.item AS business_a, b.item AS business_b, count(*) AS support
    FROM {USER_BASKETS} a JOIN {USER_BASKETS} b USING (basket) WHERE a.item < b.item
    GROUP BY ALL HAVING count(*) >= 5
"""

STREAM_WATCH_ALERTS = f"""
    WITH firsts AS (
        SELECT user_id, business_id, min(received_at) AS received_at FROM visits
        WHERE user_id IS NOT NULL GROUP BY ALL
    ), completions AS (
        SELECT itemset, max(received_at) AS completed_at
        FROM (SELECT DISTINCT itemset, unnest(itemset) AS business_id FROM {normalized_itemsets("watch_sets")})
        JOIN firsts USING (business_id) GROUP BY itemset, user_id HAVING count(*) = len(itemset)
    )
    SELECT itemset, list(completed_at ORDER BY completed_at)[5] AS reached_at, count(*) AS support
    FROM completions GROUP BY itemset HAVING count(*) >= 5
"""

STREAM_DAILY_SUPPORT = """
    SELECT make_timestamp(epoch_us(visited_at))::DATE AS visit_date, business_id,
           count(DISTINCT user_id) FILTER (NOT late) AS support,
           count(DISTINCT visit_id) FILTER (late) AS n_late
    FROM (SELECT *, epoch_us(received_at) - epoch_us(visited_at) > 86400e6 AS late FROM visits)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND visited_at IS NOT NULL GROUP BY ALL
"""

_DATED_STATEMENTS = f"""(
    SELECT *, date_trunc('week', closed_at)::DATE AS week_start,
           date_trunc('month', closed_at)::DATE AS month_start
    FROM {STATEMENT_BASKETS} WHERE closed_at IS NOT NULL
)"""

STREAM_BUNDLE_WINDOWS = f"""
    SELECT window_start, itemset, count(*) AS support, n_baskets
    FROM (
        SELECT *, count(*) OVER (PARTITION BY window_start) AS n_baskets
        FROM (SELECT DISTINCT basket, week_start - unnest([0, 7, 14, 21]) AS window_start
              FROM {_DATED_STATEMENTS})
    ) JOIN {containing_baskets(normalized_itemsets("bundles"), STATEMENT_BASKETS)} USING (basket)
    GROUP BY ALL
"""

STREAM_MONTHLY_ITEMSETS = (
    f"SELECT * FROM {frequent_per_group(_DATED_STATEMENTS, 'month_start')}"
)

STREAM_ERASURES = f"""
    WITH remaining AS MATERIALIZED (
        SELECT * FROM {USER_BASKETS}
        ANTI JOIN erasures ON basket = user_id AND item = coalesce(business_id, item)
    )
    SELECT 'basket' AS kind, basket AS user_id, list(item ORDER BY item) AS members,
           NULL::BIGINT AS support
    FROM remaining GROUP BY basket
    UNION ALL SELECT 'itemset', NULL, itemset, support FROM {frequent("remaining", 5)}
"""
