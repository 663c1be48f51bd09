"""DuckDB reference queries for the analyses in ``deliveries``."""

from __future__ import annotations

from pannier.plans.inputs_sql import (
    FREQUENT_BUSINESS_SETS,
    FREQUENT_CHAIN_SETS,
    FREQUENT_USER_SETS,
    STATEMENT_BASKETS,
    STATEMENT_CHUNKS,
    STATEMENT_SUPPORT,
    VISIT_PAIRS,
    frequent,
    report_entries,
)

BUSINESS_SETS_TABLE = f"SELECT * FROM {FREQUENT_BUSINESS_SETS}"

USER_SETS_TABLE = f"SELECT * FROM {FREQUENT_USER_SETS}"

MINING_ENTRY_POINT = f"""
    WITH requests(request_no, case_no, min_support, max_size) AS (
        VALUES (1, 1, 10, NULL), (2, 2, 6, NULL), (3, 1, 5, 2), (4, 1, 1000000000000, NULL)
    ), sets AS (
        SELECT 1 AS case_no, * FROM {FREQUENT_BUSINESS_SETS}
        UNION ALL SELECT 2, * FROM {FREQUENT_USER_SETS}
    ), totals AS (
        SELECT 1 AS case_no, count(DISTINCT user_id) AS n_baskets FROM {VISIT_PAIRS}
        UNION ALL SELECT 2, count(DISTINCT business_id) FROM {VISIT_PAIRS}
    )
    SELECT request_no, true AS accepted, n_baskets, count(k) AS n_itemsets,
           coalesce(max(k), 0) AS largest_k, coalesce(sum(support), 0)::BIGINT AS support_sum
    FROM requests JOIN totals USING (case_no)
    LEFT JOIN sets ON sets.case_no = requests.case_no AND support >= min_support
                  AND k <= coalesce(max_size, k)
    GROUP BY request_no, n_baskets
    UNION ALL SELECT unnest([5, 6, 7]), false, NULL, NULL, NULL, NULL
"""

MINING_RESTART = f"SELECT * FROM {FREQUENT_CHAIN_SETS}"

REPORT_PUBLISH = f"""
    WITH levels AS MATERIALIZED (
        SELECT heading, k, string_agg(entry, ',' ORDER BY place) AS line
        FROM {report_entries(STATEMENT_BASKETS, STATEMENT_CHUNKS, STATEMENT_SUPPORT)} GROUP BY ALL
    )
    SELECT row_number() OVER (ORDER BY heading, k, line DESC) AS line_no, line
    FROM (
        SELECT * FROM levels
        UNION ALL SELECT heading, k, '' FROM levels
        UNION ALL SELECT 'Candidates', 0, 'Candidates:'
        UNION ALL SELECT 'Frequent Itemsets', 0, 'Frequent Itemsets:'
    )
"""

ITEMSET_EXPORT = f"""
    SELECT unnest(['parquet', 'json', 'csv']) AS file_format, * FROM {FREQUENT_CHAIN_SETS}
"""


def _frequent_sets_for_period(time_condition: str) -> str:
    basket_items = f"""(
        SELECT DISTINCT user_id AS basket, business_id AS item FROM visits
        WHERE basket IS NOT NULL AND item IS NOT NULL AND received_at {time_condition}
    )"""
    return frequent(basket_items, 5)


REPORT_CHANGES = f"""
    SELECT itemset, k, a.support AS old_support, b.support AS new_support,
           CASE WHEN a.support IS NULL THEN 'appeared' WHEN b.support IS NULL THEN 'vanished'
                WHEN b.support > a.support THEN 'rose' ELSE 'fell' END AS outcome
    FROM {_frequent_sets_for_period("< TIMESTAMPTZ '2024-10-01 00:00:00+00'")} a
    FULL JOIN {_frequent_sets_for_period(">= TIMESTAMPTZ '2024-04-01 00:00:00+00'")} b USING (itemset, k)
    WHERE a.support IS DISTINCT FROM b.support
"""
