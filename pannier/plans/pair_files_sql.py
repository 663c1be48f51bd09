"""DuckDB SQL equivalents of the analyses in ``pair_files``."""

from __future__ import annotations

from pannier.plans.inputs_sql import (
    FILE_PAIRS,
    chunked,
    itemset_support_counts,
    frequent,
    locally_frequent,
    report_entries,
)

PAIR_FILE_VALIDATION = """
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (is_header) AS n_headers,
           count(*) FILTER (NOT is_header AND NOT is_bad) AS n_pairs,
           count(*) FILTER (is_bad) AS n_malformed, min(line_no) FILTER (is_bad) AS first_bad_line,
           NOT bool_or(is_bad) AS accepted
    FROM (SELECT *, line = 'user_id,business_id' AS is_header,
                 len(string_split(line, ',')) != 2 AS is_bad FROM pair_lines)
    GROUP BY file_id
"""

PAIR_FILE_INGEST = f"SELECT *, count(*) AS n_lines FROM {FILE_PAIRS} GROUP BY ALL"


def _basket_entries(basket_col: str, item_col: str, pairs: str = FILE_PAIRS) -> str:
    return f"(SELECT DISTINCT {basket_col} AS basket, {item_col} AS item FROM {pairs})"


def _chunks(entries: str) -> str:
    return chunked(entries, "greatest(unicode(right(basket, 1)), 0)", 2, 5)


def _report(entries: str) -> str:
    return f"SELECT * FROM {report_entries(entries, _chunks(entries), 5)}"


def _section_sizes(entries: str) -> str:
    return f"""(
        SELECT count(*) FILTER (heading = 'Candidates') AS n_candidates,
               count(*) FILTER (heading != 'Candidates') AS n_frequent
        FROM ({_report(entries)})
    )"""


_BY_USER = _basket_entries("user_id", "business_id")
_BY_BUSINESS = _basket_entries("business_id", "user_id")
_CLEAN_PAIRS = FILE_PAIRS.replace(
    "pair_lines", "pair_lines ANTI JOIN malformed USING (file_id)"
)

BUSINESS_SETS_REPORT = _report(_BY_USER)

USER_SETS_REPORT = _report(_BY_BUSINESS)

PAIR_FILES_TO_TABLE = f"""
    SELECT 1 AS case_no, * FROM {frequent(_BY_USER, 5)}
    UNION ALL SELECT 2, * FROM {frequent(_BY_BUSINESS, 5)}
"""

STRICT_REPORT_JOB = f"""
    WITH malformed AS (SELECT file_id FROM pair_lines WHERE len(string_split(line, ',')) != 2)
    SELECT run_no, run_no = 1 OR n_malformed = 0 AS succeeded, n_malformed, n_candidates, n_frequent
    FROM (VALUES (1), (2)) runs(run_no), (SELECT count(*) AS n_malformed FROM malformed),
         {_section_sizes(_BY_USER)}
    UNION ALL
    SELECT 3, true, 0, * FROM {_section_sizes(_basket_entries("user_id", "business_id", _CLEAN_PAIRS))}
"""

REPORT_IMPORT = f"""
    WITH listed AS MATERIALIZED {locally_frequent(_chunks(_BY_USER))}
    SELECT itemset, k, support >= 5 AS frequent, support FROM {itemset_support_counts("listed", _BY_USER)}
"""
