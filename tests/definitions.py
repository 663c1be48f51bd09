"""Pure Python reference implementations of the analyses, over tables given as lists of tuples.

Each public function is named after its analysis and yields the expected rows.
"""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from math import ceil, floor

from tests.support import subsets

HALF = Fraction(1, 2)


def _group_by_key(pairs):
    groups = defaultdict(set)
    for key, member in pairs:
        if key is not None and member is not None:
            groups[key].add(member)
    return groups


def _invert_baskets(baskets):
    return _group_by_key(
        (member, key) for key, members in baskets.items() for member in members
    )


def _user_baskets(tables):
    return _group_by_key(visit[1:3] for visit in tables["visits"])


def _statement_baskets(tables, time_filter=lambda _: True):
    rows = tables["baskets"]
    return _group_by_key(
        (key, item)
        for key, ts, members in rows
        if time_filter(ts)
        for item in members or ()
    )


def _basket_keys_by_itemset(baskets, min_support):
    """Map each frequent itemset to the keys of the baskets that contain it."""
    keys_by_item = {
        item: keys
        for item, keys in _invert_baskets(baskets).items()
        if len(keys) >= min_support
    }
    frequent, level = {}, {(item,): keys for item, keys in keys_by_item.items()}
    while level:
        frequent |= level
        level = {
            (*items, item): keys & item_keys
            for items, keys in level.items()
            for item, item_keys in keys_by_item.items()
            if item > items[-1] and len(keys & item_keys) >= min_support
        }
    return frequent


def _frequent_supports(baskets, min_support):
    return {
        items: len(keys)
        for items, keys in _basket_keys_by_itemset(baskets, min_support).items()
    }


def _frequent_at_one_percent(baskets):
    return _frequent_supports(baskets, ceil(len(baskets) / 100))


def _support(baskets, items):
    return sum(members.issuperset(items) for members in baskets.values())


def _without(items, part):
    return tuple(item for item in items if item not in part)


def _chunks(baskets, n_chunks):
    """Yield each non-empty chunk's index, baskets and locally frequent itemsets."""
    for chunk in range(n_chunks):
        if chunk_baskets := {
            key: members for key, members in baskets.items() if key % n_chunks == chunk
        }:
            local_threshold = Fraction(
                ceil(len(baskets) / 100) * len(chunk_baskets), len(baskets)
            )
            yield chunk, chunk_baskets, _frequent_supports(
                chunk_baskets, ceil(local_threshold)
            )


def association_rules(tables):
    baskets = _statement_baskets(tables)
    supports = _frequent_at_one_percent(baskets)
    for items, support in supports.items():
        for lhs in subsets(items):
            if (rhs := _without(items, lhs)) and Fraction(
                support, supports[lhs]
            ) >= HALF:
                confidence = support / supports[lhs]
                yield lhs, rhs, support, confidence, confidence * len(
                    baskets
                ) / supports[rhs]


def productive_rules(tables):
    baskets = _statement_baskets(tables)
    supports = _frequent_at_one_percent(baskets) | {(): len(baskets)}

    def get_confidence(lhs, item):
        return Fraction(supports[tuple(sorted((*lhs, item)))], supports[lhs])

    for lhs, rhs, support, confidence, _ in association_rules(tables):
        if len(rhs) == 1:
            baseline = max(
                get_confidence(subset, *rhs) for subset in [(), *subsets(lhs)][:-1]
            )
            if get_confidence(lhs, *rhs) - baseline >= Fraction(5, 100):
                yield lhs, *rhs, support, confidence, confidence - float(baseline)


def rule_backtest(tables):
    cutoff = datetime(2024, 7, 1, tzinfo=UTC)
    train_baskets = _statement_baskets(tables, lambda ts: ts and ts < cutoff)
    test_baskets = _statement_baskets(tables, lambda ts: ts and ts >= cutoff)
    supports = _frequent_supports(train_baskets, max(5, ceil(len(train_baskets) / 100)))
    for items, support in supports.items():
        for lhs in subsets(items):
            if (rhs := _without(items, lhs)) and Fraction(
                support, supports[lhs]
            ) >= HALF:
                lhs_matches = _support(test_baskets, lhs)
                hits = _support(test_baskets, items)
                hit_rate = hits / lhs_matches if lhs_matches else None
                yield lhs, rhs, support / supports[lhs], lhs_matches, hits, hit_rate


def rule_recommendations(tables):
    baskets = _user_baskets(tables)
    supports = _frequent_supports(baskets, 5)
    for user, visited in baskets.items():
        scores = Counter()
        for items, support in supports.items():
            if len(items) > 1 and len(missing := _without(items, visited)) == 1:
                confidence = Fraction(support, supports[_without(items, missing)])
                scores[missing[0]] = max(scores[missing[0]], confidence)
        ranked = sorted(
            (-score, item) for item, score in scores.items() if score >= HALF
        )
        for rank, (neg_score, item) in enumerate(ranked[:3], 1):
            yield user, rank, item, float(-neg_score)


def negative_border(tables):
    baskets = _statement_baskets(tables)
    frequent = _frequent_at_one_percent(baskets) | {(): len(baskets)}
    items = _invert_baskets(baskets)
    candidates = {
        tuple(sorted({*itemset, item})) for itemset in frequent for item in items
    } - set(frequent)
    for candidate in candidates:
        if all(
            subset in frequent for subset in combinations(candidate, len(candidate) - 1)
        ):
            yield candidate, len(candidate), _support(baskets, candidate)


def maximal_business_sets(tables):
    supports = _frequent_supports(_user_baskets(tables), 5)
    for items, support in supports.items():
        if not any(set(items) < set(other) for other in supports):
            yield items, len(items), support


def closed_business_sets(tables):
    supports = _frequent_supports(_user_baskets(tables), 5)
    for items, support in supports.items():
        if not any(
            set(items) < set(other) and n == support for other, n in supports.items()
        ):
            yield items, len(items), support


def user_groups(tables):
    visitors = _invert_baskets(_user_baskets(tables))
    for group, businesses in _basket_keys_by_itemset(visitors, 5).items():
        if len(group) > 1 and set.intersection(
            *(visitors[b] for b in businesses)
        ) == set(group):
            yield group, tuple(sorted(businesses)), len(group), len(businesses)


def cohesive_business_sets(tables):
    supports = _frequent_supports(_user_baskets(tables), 3)
    for items, support in supports.items():
        all_confidence = Fraction(support, max(supports[item,] for item in items))
        if len(items) > 1 and all_confidence >= HALF:
            yield items, len(items), support, float(all_confidence)


def related_businesses(tables):
    visitors = _invert_baskets(_user_baskets(tables))
    for business, users in visitors.items():
        candidates = [
            (
                -Fraction(len(users & other_users), len(users | other_users)),
                -len(users & other_users),
                other,
            )
            for other, other_users in visitors.items()
            if other != business and len(users & other_users) >= 5
        ]
        for rank, (neg_jaccard, neg_support, other) in enumerate(
            sorted(candidates)[:10], 1
        ):
            yield business, rank, other, -neg_support, float(-neg_jaccard)


def rival_pairs(tables):
    baskets = _statement_baskets(tables)
    item_supports = sorted(
        (items[0], n)
        for items, n in _frequent_at_one_percent(baskets).items()
        if len(items) == 1
    )
    for (a, n_a), (b, n_b) in combinations(item_supports, 2):
        support = _support(baskets, (a, b))
        expected = Fraction(n_a * n_b, len(baskets))
        if expected >= 10 and support / expected <= HALF:
            yield a, b, support, float(expected), float(support / expected)


def basket_typicality(tables):
    baskets = _statement_baskets(tables)
    supports = _frequent_at_one_percent(baskets)
    for key, members in baskets.items():
        contained = [items for items in supports if members.issuperset(items)]
        typicality = sum(supports[items] for items in contained) / sum(
            supports.values()
        )
        yield key, len(contained), max(map(len, contained), default=0), typicality


def taxonomy_itemsets(tables):
    baskets = _statement_baskets(tables)
    chain_categories = dict(tables["chains"])
    parents = dict(tables["categories"])

    def get_lineage(category):
        seen = []
        while category is not None and category not in seen:
            seen.append(category)
            category = parents.get(category)
        return seen

    category_baskets = _group_by_key(
        (key, category)
        for key, chains in baskets.items()
        for c in chains
        for category in get_lineage(chain_categories.get(c))
    )
    for items, support in _frequent_supports(
        category_baskets, ceil(len(baskets) / 20)
    ).items():
        if not any(
            a in get_lineage(b) or b in get_lineage(a)
            for a, b in combinations(items, 2)
        ):
            yield items, len(items), support


def emerging_itemsets(tables):
    cutoff = datetime(2024, 7, 1, tzinfo=UTC)
    earlier = _statement_baskets(tables, lambda ts: ts and ts < cutoff)
    later = _statement_baskets(tables, lambda ts: ts and ts >= cutoff)
    for target, baseline, trend in (
        (earlier, later, "fading"),
        (later, earlier, "rising"),
    ):
        for items, support in _frequent_supports(
            target, max(5, ceil(len(target) / 100))
        ).items():
            if baseline and support * len(baseline) >= 2 * _support(
                baseline, items
            ) * len(target):
                yield items, len(items), _support(earlier, items), _support(
                    later, items
                ), trend


def support_sweep(tables):
    baskets = _statement_baskets(tables)
    for divisor in (10, 20, 50, 100, 250):
        min_support = max(5, ceil(len(baskets) / divisor))
        for k, level in groupby(
            _frequent_supports(baskets, min_support).items(),
            lambda entry: len(entry[0]),
        ):
            supports = [support for _, support in level]
            yield divisor, k, min_support, len(supports), sum(supports)


def _visits_by_user(tables):
    valid_visits = (visit for visit in tables["visits"] if None not in visit)
    visits = _group_by_key(
        (user, (ts, business)) for _, user, business, ts, _ in valid_visits
    )
    return {user: sorted(user_visits) for user, user_visits in visits.items()}


def outing_sets(tables):
    sessions = defaultdict(set)
    for user, visits in _visits_by_user(tables).items():
        session_id = 0
        for (prev_ts, _), (ts, business) in pairwise([visits[0], *visits]):
            session_id += ts - prev_ts > timedelta(hours=4)
            sessions[user, session_id].add(business)
    for items, keys in _basket_keys_by_itemset(sessions, 5).items():
        if len(items) > 1:
            yield items, len(items), len(keys), len({user for user, _ in keys})


def visit_sequences(tables):
    first_visits = [
        {b: ts for ts, b in reversed(visits)}
        for visits in _visits_by_user(tables).values()
    ]

    def extend_prefix(prefix, supporting_users):
        candidates = defaultdict(list)
        for visit_times in supporting_users:
            for business, ts in visit_times.items():
                if not prefix or ts > visit_times[prefix[-1]]:
                    candidates[*prefix, business].append(visit_times)
        for sequence, users in candidates.items():
            if len(users) >= 5:
                yield sequence, len(sequence), len(users)
                yield from extend_prefix(sequence, users)

    return (row for row in extend_prefix((), first_visits) if row[1] > 1)


def high_revenue_brand_sets(tables):
    brands = dict(tables["part"])
    orders = defaultdict(Counter)
    for order, part, price in tables["lineitem"]:
        if brands.get(part) is not None and price is not None and 0.01 <= price <= 1e9:
            orders[order][brands[part]] += floor(price * 100 + 0.5)
    revenues = defaultdict(list)
    for cents in orders.values():
        for items in subsets(cents):
            revenues[items].append(sum(cents[brand] for brand in items))
    total = sum(cents.total() for cents in orders.values())
    for items, amounts in revenues.items():
        if 250 * sum(amounts) >= total:
            yield items, len(items), len(amounts), sum(amounts)


def chunk_count_tradeoff(tables):
    baskets = _statement_baskets(tables)
    frequent = _frequent_at_one_percent(baskets)
    for n_chunks in (1, 2, 4):
        candidates = {
            items for _, _, itemsets in _chunks(baskets, n_chunks) for items in itemsets
        }
        for k, count in Counter(map(len, candidates)).items():
            true_positives = sum(
                len(items) == k and items in frequent for items in candidates
            )
            yield n_chunks, k, count, true_positives, count - true_positives


def surviving_members(tables):
    for chunk, chunk_baskets, itemsets in _chunks(_statement_baskets(tables), 4):
        yield from ((chunk, 0, item) for item in _invert_baskets(chunk_baskets))
        yield from {(chunk, len(items), item) for items in itemsets for item in items}


def false_candidates(tables):
    baskets = _statement_baskets(tables)
    candidates = {items for _, _, itemsets in _chunks(baskets, 4) for items in itemsets}
    for items in candidates - set(_frequent_at_one_percent(baskets)):
        support = _support(baskets, items)
        yield items, len(items), support, ceil(len(baskets) / 100) - support


def basket_size_profile(tables):
    for case, baskets in enumerate(
        (_user_baskets(tables), _invert_baskets(_user_baskets(tables))), 1
    ):
        for size, count in Counter(map(len, baskets.values())).items():
            yield case, size, count, len(baskets)


def pair_file_validation(tables):
    for file_id, lines in _group_by_key(
        (row[0], row[1:]) for row in tables["pair_lines"]
    ).items():
        n_headers = sum(line == "user_id,business_id" for _, line in lines)
        malformed = [line_number for line_number, line in lines if line.count(",") != 1]
        n_pairs = len(lines) - n_headers - len(malformed)
        yield file_id, len(lines), n_headers, n_pairs, len(malformed), min(
            malformed, default=None
        ), not malformed


def stream_business_pairs(tables):
    return (
        (*items, n)
        for items, n in _frequent_supports(_user_baskets(tables), 5).items()
        if len(items) == 2
    )
