"""DuckDB SQL equivalents of the analyses in ``statements`` that can be expressed in SQL."""

from __future__ import annotations

from pannier.plans.inputs_sql import (
    FREQUENT_CHAIN_SETS,
    N_STATEMENTS,
    STATEMENT_BASKETS,
    STATEMENT_SUPPORT,
    itemset_support_counts,
    frequent,
    frequent_per_group,
    occurrences,
)

_PAIR_SUPPORTS = f"""(
    SELECT a.item AS member_a, b.item AS member_b, count(*) AS support
    FROM {STATEMENT_BASKETS} a JOIN {STATEMENT_BASKETS} b USING (basket)
    WHERE a.item < b.item GROUP BY ALL
)"""

ITEMSET_LEVELS = f"""
    SELECT k, count(*) AS n_itemsets, list(itemset ORDER BY itemset) AS itemsets
    FROM {FREQUENT_CHAIN_SETS} GROUP BY k
"""

SUPPORT_SWEEP = f"""
    SELECT divisor, k, min_support, count(*) AS n_itemsets, sum(support)::BIGINT AS support_sum
    FROM (
        SELECT divisor, greatest(5, ({N_STATEMENTS} + divisor - 1) // divisor) AS min_support
        FROM unnest([10, 20, 50, 100, 250]) AS divisors(divisor)
    ) JOIN {frequent(STATEMENT_BASKETS, f"greatest(5, ({N_STATEMENTS} + 249) // 250)")}
    ON support >= min_support GROUP BY ALL
"""

_THOUSANDTH_PAIR_SUPPORT = (
    f"(SELECT support FROM {_PAIR_SUPPORTS} ORDER BY 1 DESC LIMIT 1 OFFSET 999)"
)

TOP_ITEMSETS = f"""
    SELECT (row_number() OVER (ORDER BY support DESC, k, itemset))::INT AS place, *
    FROM {frequent(STATEMENT_BASKETS, f"coalesce({_THOUSANDTH_PAIR_SUPPORT}, 1)")}
    WHERE k > 1 QUALIFY place <= 1000
"""

TAXONOMY_ITEMSETS = f"""
    WITH RECURSIVE lineage(category, ancestor) AS (
        SELECT category, category
        FROM (SELECT category FROM chains UNION SELECT category FROM categories)
        WHERE category IS NOT NULL
        UNION
        SELECT lineage.category, parent_category
        FROM lineage JOIN categories ON ancestor = categories.category
        WHERE parent_category IS NOT NULL
    ), families AS (
        SELECT item, list(relative) AS relatives
        FROM (FROM lineage UNION SELECT ancestor, category FROM lineage) AS kin(item, relative)
        GROUP BY item
    ), lifted AS (
        SELECT basket, list(DISTINCT ancestor) AS members
        FROM {STATEMENT_BASKETS} JOIN chains ON item = chain_id JOIN lineage USING (category)
        GROUP BY basket
    ), items AS MATERIALIZED (
        SELECT item, relatives, (
            SELECT string_agg(if(list_contains(members, item), '1', '0'), '' ORDER BY basket)
            FROM lifted
        )::BITSTRING AS holders
        FROM families
    ), sets(itemset, shared) AS (
        SELECT [item], holders FROM items
        UNION ALL
        SELECT list_append(itemset, item), shared & holders
        FROM sets JOIN items ON item > itemset[-1] AND NOT list_has_any(itemset, relatives)
        WHERE 20 * bit_count(shared) >= {N_STATEMENTS}
    )
    SELECT itemset, len(itemset)::INT AS k, bit_count(shared) AS support
    FROM sets WHERE 20 * support >= {N_STATEMENTS}
"""

EMERGING_ITEMSETS = f"""
    WITH dated AS MATERIALIZED (
        SELECT *, closed_at >= '2024-07-01' AS later FROM {STATEMENT_BASKETS}
        WHERE closed_at IS NOT NULL
    ), common AS MATERIALIZED (
        SELECT *, (SELECT count(DISTINCT basket) FROM dated) - n_baskets AS n_others
        FROM {frequent_per_group("dated", "later")}
    )
    SELECT itemset, common.k, early.support AS support_before, late.support AS support_after,
           if(later, 'rising', 'fading') AS trend
    FROM common
    JOIN {itemset_support_counts("common", "(FROM dated WHERE NOT later)")} early USING (itemset)
    JOIN {itemset_support_counts("common", "(FROM dated WHERE later)")} late USING (itemset)
    WHERE n_others > 0
      AND common.support * n_others >= 2 * if(later, early.support, late.support) * n_baskets
"""

NEGATIVE_BORDER = f"""
    WITH common AS MATERIALIZED {FREQUENT_CHAIN_SETS}, unions AS (
        SELECT list_append(a.itemset, b.itemset[-1]) AS candidate
        FROM common a JOIN common b ON a.itemset[:a.k - 1] = b.itemset[:b.k - 1]
        WHERE a.k > 1 AND a.itemset < b.itemset
    ), longer AS MATERIALIZED (
        SELECT candidate AS itemset
        FROM (SELECT candidate, unnest(candidate) AS dropped FROM unions)
        JOIN common ON common.itemset = list_filter(candidate, lambda item: item != dropped)
        GROUP BY candidate HAVING count(*) = len(candidate)
    )
    SELECT * FROM (
        SELECT [item] AS itemset, 1 AS k, count(*) AS support FROM {STATEMENT_BASKETS} GROUP BY item
        UNION ALL
        SELECT list_concat(a.itemset, b.itemset), 2, coalesce(pairs.support, 0)
        FROM common a JOIN common b ON a.k = 1 AND b.k = 1 AND a.itemset < b.itemset
        LEFT JOIN {_PAIR_SUPPORTS} pairs ON member_a = a.itemset[1] AND member_b = b.itemset[1]
        UNION ALL
        SELECT * FROM {itemset_support_counts("longer", STATEMENT_BASKETS)}
    ) WHERE support < {STATEMENT_SUPPORT}
"""

ASSOCIATION_RULES = f"""
    WITH common AS MATERIALIZED {FREQUENT_CHAIN_SETS}
    SELECT a.itemset AS antecedent, c.itemset AS consequent, whole.support,
           whole.support / a.support AS confidence,
           whole.support / a.support * {N_STATEMENTS} / c.support AS lift
    FROM common whole
    JOIN common a ON a.k < whole.k AND list_has_all(whole.itemset, a.itemset)
    JOIN common c
      ON c.itemset = list_filter(whole.itemset, lambda item: NOT list_contains(a.itemset, item))
    WHERE 2 * whole.support >= a.support
"""

PRODUCTIVE_RULES = f"""
    WITH common AS MATERIALIZED (
        SELECT itemset, support FROM {FREQUENT_CHAIN_SETS} UNION ALL SELECT [], {N_STATEMENTS}
    ), rules AS MATERIALIZED (
        SELECT common.itemset AS antecedent, consequent, whole.support, common.support AS cases
        FROM (SELECT *, unnest(itemset) AS consequent FROM common) whole
        JOIN common ON common.itemset = list_filter(whole.itemset, lambda item: item != consequent)
    )
    SELECT r.antecedent, consequent, r.support, r.support / r.cases AS confidence,
           confidence - max(s.support / s.cases) AS improvement
    FROM rules r JOIN rules s USING (consequent)
    WHERE 2 * r.support >= r.cases
      AND s.antecedent != r.antecedent AND list_has_all(r.antecedent, s.antecedent)
    GROUP BY r.antecedent, consequent, r.support, r.cases
    HAVING bool_and(20 * (r.support * s.cases - s.support * r.cases) >= r.cases * s.cases)
"""

RIVAL_PAIRS = f"""
    WITH common AS MATERIALIZED (
        SELECT item, count(*) AS n, {N_STATEMENTS} AS total FROM {STATEMENT_BASKETS}
        GROUP BY item HAVING count(*) >= {STATEMENT_SUPPORT}
    )
    SELECT a.item AS member_a, b.item AS member_b, coalesce(pairs.support, 0) AS support,
           a.n * b.n / a.total AS expected, coalesce(pairs.support, 0) / expected AS lift
    FROM common a JOIN common b ON a.item < b.item
    LEFT JOIN {_PAIR_SUPPORTS} pairs ON pairs.member_a = a.item AND pairs.member_b = b.item
    WHERE a.n * b.n >= a.total * greatest(10, 2 * coalesce(pairs.support, 0))
"""

BASKET_TYPICALITY = f"""
    WITH common AS MATERIALIZED {FREQUENT_CHAIN_SETS}
    SELECT basket AS basket_id, count(k) AS n_itemsets, coalesce(max(k), 0) AS largest_k,
           coalesce(sum(support) / (SELECT sum(support) FROM common), 0) AS typicality
    FROM (SELECT DISTINCT basket FROM {STATEMENT_BASKETS})
    LEFT JOIN {occurrences(STATEMENT_BASKETS, STATEMENT_SUPPORT)} USING (basket)
    LEFT JOIN common USING (itemset) GROUP BY basket
"""

_FIRST_HALF = f"(FROM {STATEMENT_BASKETS} WHERE closed_at < TIMESTAMP '2024-07-01')"
_SECOND_HALF = f"(FROM {STATEMENT_BASKETS} WHERE closed_at >= TIMESTAMP '2024-07-01')"
_FIRST_HALF_SUPPORT = f"""(
    SELECT greatest(5, (count(DISTINCT basket) + 99) // 100) FROM {_FIRST_HALF}
)"""

RULE_BACKTEST = f"""
    WITH common AS MATERIALIZED {frequent(_FIRST_HALF, _FIRST_HALF_SUPPORT)},
    tested AS MATERIALIZED (
        SELECT common.*, later.support AS n_later
        FROM common JOIN {itemset_support_counts("common", _SECOND_HALF)} later USING (itemset)
    )
    SELECT a.itemset AS antecedent,
           list_filter(whole.itemset, lambda x: NOT list_contains(a.itemset, x)) AS consequent,
           whole.support / a.support AS confidence, a.n_later AS n_applied,
           whole.n_later AS n_right, whole.n_later / nullif(a.n_later, 0) AS later_confidence
    FROM tested whole JOIN tested a ON a.k < whole.k AND list_has_all(whole.itemset, a.itemset)
    WHERE 2 * whole.support >= a.support
"""
