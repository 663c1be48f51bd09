"""Subqueries shared by the DuckDB reference queries, written for readability over performance."""

from __future__ import annotations

VISIT_PAIRS = """(
    SELECT DISTINCT user_id, business_id FROM visits
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)"""

USER_BASKETS = f"(SELECT user_id AS basket, business_id AS item FROM {VISIT_PAIRS})"

BUSINESS_BASKETS = f"(SELECT business_id AS basket, user_id AS item FROM {VISIT_PAIRS})"

FILE_PAIRS = """(
    SELECT split_part(line, ',', 1) AS user_id, split_part(line, ',', 2) AS business_id
    FROM pair_lines WHERE line != 'user_id,business_id' AND len(string_split(line, ',')) = 2
)"""

STATEMENT_BASKETS = """(
    SELECT DISTINCT * FROM (
        SELECT basket_id AS basket, make_timestamp(epoch_us(closed_at)) AS closed_at,
               unnest(members) AS item
        FROM baskets
    ) WHERE item IS NOT NULL
)"""

N_STATEMENTS = f"(SELECT count(DISTINCT basket) FROM {STATEMENT_BASKETS})"

STATEMENT_SUPPORT = f"(({N_STATEMENTS} + 99) // 100)"

REPORT_ENTRY_EXPR = """'(''' || array_to_string(itemset, ''', ''') || ''')'"""


def occurrences(basket_items: str, min_support: object, group_key: str = "0") -> str:
    """Return SQL with one row per ``grp``, frequent ``itemset`` and containing ``basket``."""
    return f"""(
        WITH RECURSIVE members AS MATERIALIZED (
            SELECT {group_key} AS grp, basket, item, {min_support} AS needed FROM {basket_items}
        ), held(grp, basket, itemset) AS (
            SELECT grp, basket, [item] FROM members
            QUALIFY count(*) OVER (PARTITION BY grp, item) >= needed
            UNION ALL
            SELECT grp, basket, list_append(itemset, item)
            FROM held JOIN members USING (grp, basket) WHERE item > itemset[-1]
            QUALIFY count(*) OVER (PARTITION BY grp, itemset, item) >= needed
        ) SELECT * FROM held
    )"""


def frequent(basket_items: str, min_support: object) -> str:
    """Return SQL for each frequent ``itemset`` in (basket, item) rows, with ``k`` and ``support``."""
    return f"""(
        SELECT itemset, len(itemset)::INT AS k, count(*) AS support
        FROM {occurrences(basket_items, min_support)} GROUP BY itemset
    )"""


def frequent_per_group(basket_items: str, group_key: str) -> str:
    """Return SQL for itemsets with support of at least 5 and 1% of their group's ``n_baskets``."""
    with_counts = f"(SELECT *, count(DISTINCT basket) OVER (PARTITION BY {group_key}) AS n FROM {basket_items})"
    return f"""(
        SELECT grp AS {group_key}, itemset, len(itemset)::INT AS k, count(*) AS support, n_baskets
        FROM {occurrences(with_counts, "greatest(5, (n + 99) // 100)", group_key)}
        JOIN (SELECT DISTINCT {group_key} AS grp, n AS n_baskets FROM {with_counts}) USING (grp)
        GROUP BY grp, itemset, n_baskets
    )"""


def chunked(
    basket_items: str, chunk_key: str, n_chunks: int, min_support: object
) -> str:
    """Return SQL that adds each row's ``chunk`` and that chunk's local support ``threshold``."""
    return f"""(
        SELECT *, ({min_support} * count(DISTINCT basket) OVER (PARTITION BY chunk) - 1)
                  // count(DISTINCT basket) OVER () + 1 AS threshold
        FROM (SELECT *, (({chunk_key} % {n_chunks} + {n_chunks}) % {n_chunks})::INT AS chunk
              FROM {basket_items})
    )"""


def locally_frequent(chunks: str) -> str:
    """Return SQL for each locally frequent ``itemset`` per ``chunk``, with ``k`` and ``support``."""
    return f"""(
        SELECT grp AS chunk, itemset, len(itemset)::INT AS k, count(*) AS support
        FROM {occurrences(chunks, "threshold", "chunk")} GROUP BY grp, itemset
    )"""


def normalized_itemsets(source: str) -> str:
    """Return SQL that sorts and deduplicates ``members`` into an ``itemset`` of size ``k``.

    Rows with no non-null members are dropped.
    """
    return f"""(
        SELECT *, list_sort(list_distinct(members)) AS itemset, len(itemset)::INT AS k
        FROM {source} WHERE len(list_distinct(members)) > 0
    )"""


def containing_baskets(itemsets: str, basket_items: str) -> str:
    """Return SQL that joins each distinct ``itemset`` to every ``basket`` containing it."""
    return f"""(
        SELECT itemset, basket
        FROM (SELECT DISTINCT itemset, unnest(itemset) AS item FROM {itemsets})
        JOIN {basket_items} USING (item) GROUP BY itemset, basket HAVING count(*) = len(itemset)
    )"""


def itemset_support_counts(itemsets: str, basket_items: str) -> str:
    """Return SQL for each distinct ``itemset`` with ``k`` and ``support``, including zero counts."""
    return f"""(
        SELECT itemset, len(itemset)::INT AS k, count(basket) AS support
        FROM (SELECT DISTINCT itemset FROM {itemsets})
        LEFT JOIN {containing_baskets(itemsets, basket_items)} USING (itemset) GROUP BY itemset
    )"""


def report_entries(basket_items: str, chunks: str, min_support: object) -> str:
    """Return SQL for the ``heading``, ``k``, ``place`` and ``entry`` of each reported itemset."""
    return f"""(
        SELECT heading, k, row_number() OVER (PARTITION BY heading, k ORDER BY itemset) AS place,
               {REPORT_ENTRY_EXPR} AS entry
        FROM (
            SELECT DISTINCT 'Candidates' AS heading, k, itemset FROM {locally_frequent(chunks)}
            UNION ALL
            SELECT 'Frequent Itemsets', k, itemset FROM {frequent(basket_items, min_support)}
        )
    )"""


STATEMENT_CHUNKS = chunked(STATEMENT_BASKETS, "basket", 4, STATEMENT_SUPPORT)

FREQUENT_CHAIN_SETS = frequent(STATEMENT_BASKETS, STATEMENT_SUPPORT)

FREQUENT_BUSINESS_SETS = frequent(USER_BASKETS, 5)

FREQUENT_USER_SETS = frequent(BUSINESS_BASKETS, 5)
