"""Exact frequent-itemset mining on Spark: find which items co-occur and how often."""

from pannier.jobs.mining import (
    MiningRequest,
    frequent_itemsets,
    mine_pair_files,
    run_mining,
)
from pannier.jobs.reporting import import_report, publish_report, report_on_pair_files
from pannier.operators.baskets import Baskets, orient_pairs
from pannier.operators.chunks import son_candidates, son_verify, split_into_chunks
from pannier.operators.closed import closed_itemsets, maximal_itemsets
from pannier.operators.containment import containment_join, itemset_support
from pannier.operators.mining import mine, mine_groups, mine_pairs
from pannier.session import get_session
from pannier.sources.itemset_tables import read_itemsets, write_itemsets
from pannier.sources.pair_files import MalformedLineError, read_pairs
from pannier.sources.report import BrokenReportError, parse_report, write_report

__all__ = [
    "Baskets",
    "BrokenReportError",
    "MalformedLineError",
    "MiningRequest",
    "closed_itemsets",
    "containment_join",
    "frequent_itemsets",
    "get_session",
    "import_report",
    "itemset_support",
    "maximal_itemsets",
    "mine",
    "mine_groups",
    "mine_pair_files",
    "mine_pairs",
    "orient_pairs",
    "parse_report",
    "publish_report",
    "read_itemsets",
    "read_pairs",
    "report_on_pair_files",
    "run_mining",
    "son_candidates",
    "son_verify",
    "split_into_chunks",
    "write_itemsets",
    "write_report",
]
