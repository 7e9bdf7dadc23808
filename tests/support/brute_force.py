"""Brute-force reference implementations for results that SQL can't express."""

from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean


def find_root_and_depth(parents: dict, node):
    """Return the root and depth of a node, or (None, None) if its parent chain contains a cycle."""
    visited = set()
    while node in parents:
        if node in visited:
            return None, None
        visited.add(node)
        node = parents[node]
    return node, len(visited)


def _distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def _neighbours(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def compute_reachability(edges) -> dict:
    """Return (descendant count, depth, leaf count) for each root of a directed graph."""
    successors, result = _neighbours(edges), {}
    for root in successors.keys() - {node for _, node in edges}:
        distances = _distances(successors, root)
        result[root] = (
            len(distances) - 1,
            max(distances.values()),
            sum(node not in successors for node in distances),
        )
    return result


def components(edges) -> dict:
    """Map each node of an undirected graph to the set of nodes in its connected component."""
    adjacency = _neighbours([*edges, *(edge[::-1] for edge in edges)])
    result = {}
    for node in adjacency:
        if node not in result:
            members = set(_distances(adjacency, node))
            result |= dict.fromkeys(members, members)
    return result


def pair_counts(basket_items) -> Counter:
    """Count the baskets in which each pair of items co-occurs, given (basket, item) rows."""
    return Counter(
        pair
        for items in _neighbours(basket_items).values()
        for pair in combinations(sorted(items), 2)
    )


def score_unpurchased_products(purchases: dict, activity) -> dict:
    """Return each buyer's next-purchase probabilities for the products they have not bought."""
    sales = Counter(item for items in purchases.values() for item in items)
    activity_sales = Counter(map(activity, sales.elements()))
    chance_agreement = sum(
        (count / sales.total()) ** 2 for count in activity_sales.values()
    )
    multi_item_sets = (items for items in purchases.values() if len(items) > 1)
    agreement = mean(
        mean(activity(a) == activity(b) for a, b in combinations(items, 2))
        for items in multi_item_sets
    )
    prior = (1 - agreement) / (agreement - chance_agreement)

    def score(items: set, item) -> float:
        n_matching = sum(activity(other) == activity(item) for other in items)
        return (
            sales[item]
            * (n_matching / activity_sales[activity(item)] + prior / sales.total())
            / (len(items) + prior)
        )

    return {
        buyer: [score(items, item) for item in sales.keys() - items]
        for buyer, items in purchases.items()
    }
