"""DuckDB SQL equivalents of the analyses in ``sites``."""

from __future__ import annotations

from pannier.plans.inputs_sql import (
    FREQUENT_CHAIN_SETS,
    N_STATEMENTS,
    STATEMENT_BASKETS,
    STATEMENT_CHUNKS,
    STATEMENT_SUPPORT,
    chunked,
    containing_baskets,
    itemset_support_counts,
    locally_frequent,
    normalized_itemsets,
)

CHUNK_THRESHOLDS = f"""
    SELECT chunk, count(*) AS n_baskets, {N_STATEMENTS} AS total_baskets,
           {STATEMENT_SUPPORT} AS min_support, threshold, max(size)::INT AS widest
    FROM (SELECT chunk, threshold, basket, count(*) AS size FROM {STATEMENT_CHUNKS} GROUP BY ALL)
    GROUP BY chunk, threshold
"""

BUNDLE_SUPPORT_BY_CHUNK = f"""
    WITH placed AS MATERIALIZED (SELECT DISTINCT basket, chunk, threshold FROM {STATEMENT_CHUNKS})
    SELECT chunk, itemset, k, count(basket) AS support, threshold,
           count(basket) >= threshold AS qualifies
    FROM (SELECT DISTINCT itemset, k, unnest([0, 1, 2, 3]) AS chunk FROM {normalized_itemsets("bundles")})
    JOIN (SELECT DISTINCT chunk, threshold FROM placed) USING (chunk)
    LEFT JOIN (
        SELECT chunk, itemset, basket
        FROM {containing_baskets(normalized_itemsets("bundles"), STATEMENT_BASKETS)} JOIN placed USING (basket)
    ) USING (chunk, itemset)
    GROUP BY chunk, itemset, k, threshold
"""

LOCAL_FREQUENT_ITEMSETS = f"SELECT * FROM {locally_frequent(STATEMENT_CHUNKS)}"

MERGED_CANDIDATES = f"""
    SELECT itemset, k, count(*)::INT AS n_chunks FROM ({LOCAL_FREQUENT_ITEMSETS}) GROUP BY ALL
"""

FALSE_CANDIDATES = f"""
    WITH candidates AS MATERIALIZED (
        SELECT itemset FROM ({MERGED_CANDIDATES}) EXCEPT SELECT itemset FROM {FREQUENT_CHAIN_SETS}
    )
    SELECT *, {STATEMENT_SUPPORT} - support AS shortfall
    FROM {itemset_support_counts("candidates", STATEMENT_BASKETS)}
"""

SURVIVING_MEMBERS = f"""
    SELECT chunk, 0 AS k, item AS member_id FROM {STATEMENT_CHUNKS}
    UNION SELECT chunk, k, unnest(itemset) FROM ({LOCAL_FREQUENT_ITEMSETS})
"""

_CANDIDATES_BY_CHUNK_COUNT = " UNION ".join(
    f"""SELECT {n} AS n_chunks, itemset, k
        FROM {locally_frequent(chunked(STATEMENT_BASKETS, "basket", n, STATEMENT_SUPPORT))}"""
    for n in (1, 2, 4)
)

CHUNK_COUNT_TRADEOFF = f"""
    SELECT n_chunks, k, count(*) AS n_candidates, count(support) AS n_frequent,
           count(*) - count(support) AS n_false
    FROM ({_CANDIDATES_BY_CHUNK_COUNT}) LEFT JOIN {FREQUENT_CHAIN_SETS} USING (itemset, k)
    GROUP BY n_chunks, k
"""
