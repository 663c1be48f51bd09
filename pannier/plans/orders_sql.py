"""DuckDB SQL equivalents of the analyses in ``orders``."""

from __future__ import annotations

from pannier.plans.inputs_sql import frequent

_BRANDED_LINES = "lineitem JOIN part ON l_partkey = p_partkey AND p_brand IS NOT NULL"
_BRAND_BASKETS = (
    f"(SELECT DISTINCT l_orderkey AS basket, p_brand AS item FROM {_BRANDED_LINES})"
)


def _line_baskets(basket_col: str, item_col: str) -> str:
    return f"""(
        SELECT DISTINCT {basket_col} AS basket, {item_col}::VARCHAR AS item
        FROM lineitem WHERE l_partkey IS NOT NULL
    )"""


BRANDS_BOUGHT_TOGETHER = f"""
    SELECT * FROM {frequent(_BRAND_BASKETS, "(count(DISTINCT basket) OVER () + 249) // 250")}
"""

PARTS_BOUGHT_TOGETHER = (
    f"SELECT * FROM {frequent(_line_baskets('l_orderkey', 'l_partkey'), 2)}"
)

ORDERS_SHARING_PARTS = (
    f"SELECT * FROM {frequent(_line_baskets('l_partkey', 'l_orderkey'), 2)}"
)

HIGH_REVENUE_BRAND_SETS = f"""
    WITH RECURSIVE earnings AS MATERIALIZED (
        SELECT l_orderkey, p_brand, sum(floor(l_extendedprice * 100 + 0.5)::BIGINT) AS cents
        FROM {_BRANDED_LINES} WHERE l_extendedprice BETWEEN 0.01 AND 1e9 GROUP BY ALL
    ), subsets(l_orderkey, itemset, revenue) AS (
        SELECT l_orderkey, [p_brand], cents FROM earnings
        UNION ALL
        SELECT l_orderkey, list_append(itemset, p_brand), revenue + cents
        FROM subsets JOIN earnings USING (l_orderkey) WHERE p_brand > itemset[-1]
    )
    SELECT itemset, len(itemset)::INT AS k, count(*) AS support,
           sum(revenue)::BIGINT AS revenue_cents
    FROM subsets GROUP BY itemset HAVING 250 * sum(revenue) >= (SELECT sum(cents) FROM earnings)
"""
