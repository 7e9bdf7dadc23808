"""Tests for graph operators and the jobs built on them, checked against brute-force implementations."""

import random
from itertools import pairwise
from unittest.mock import patch

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.frames import create_df
from tillhouse.audits.lineage import document_flow_reach, reversal_chains
from tillhouse.customers.identity import customer_identity_clusters
from tillhouse.operators.graphs import (
    connected_components,
    find_roots,
    summarize_reachability,
)
from tillhouse.statements import load_statement
from tillhouse.storage.scratch import MaterializationScope


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def long_chain(length: int = 3000) -> list[tuple[int, int]]:
    return list(pairwise(random.Random(3).sample(range(length), length)))


def multi_root_chain(length: int) -> list[tuple[int, int]]:
    """Return the edges of a chain of merge nodes, each with an incoming edge from its own root."""
    return [
        edge for node in range(1, length) for edge in ((node, node + 1), (-node, node))
    ]


GRAPH_CASES = {
    "sparse": random_edges(1, 400, 330),
    "tangled": random_edges(2, 120, 220),
    "long chain": long_chain(),
    "hub": [(root, 0) for root in range(1, 300)]
    + [(0, -leaf) for leaf in range(1, 300)],
    "diamonds in a row": [
        (3 * i + a, 3 * i + b)
        for i in range(12)
        for a, b in ((0, 1), (0, 2), (1, 3), (2, 3))
    ],
    "fed chain": multi_root_chain(1000),
    "fed chain into a circle": [*multi_root_chain(70), (70, 67)],
    "fed circle with a way out": [
        *multi_root_chain(9),
        (9, 4),
        (9, 20),
        (21, 20),
        (20, 22),
    ],
    "short cut found late": [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 9),
        (0, 5),
        (6, 5),
        (5, 9),
        (9, 10),
        (10, 9),
        (7, 7),
    ],
}


@pytest.fixture(params=GRAPH_CASES)
def links(request):
    return GRAPH_CASES[request.param]


def create_scoped_edges(spark, schema: str, edges):
    """Create a DataFrame with the given edges in scope 1, plus edges in scope 2 that reuse their node IDs."""
    return create_df(
        spark,
        f"{schema}, scope int",
        [(*edge, 1) for edge in edges] + [(0, 1, 2), (1, 2, 2)],
    )


def test_find_roots(spark, links):
    parents = dict(links)
    actual = find_roots(
        create_scoped_edges(spark, "node int, parent int", parents.items()), ["scope"]
    ).filter("scope = 1")
    assert_rows(
        actual.select("node", "root", "depth"),
        [(node, *brute_force.find_root_and_depth(parents, node)) for node in parents],
    )


def test_connected_components(spark, links):
    actual = connected_components(
        create_scoped_edges(spark, "node int, other int", links), ["scope"]
    ).filter("scope = 1")
    labels = {
        node: min(members) for node, members in brute_force.components(links).items()
    }
    assert_rows(
        actual.select("node", "component"),
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_summarize_reachability(spark, links):
    actual = summarize_reachability(
        create_scoped_edges(spark, "parent int, node int", links), ["scope"]
    ).filter("scope = 1")
    assert_rows(
        actual.drop("scope"),
        [
            (root, *summary)
            for root, summary in brute_force.compute_reachability(links).items()
        ],
    )


def test_multi_root_chain_converges_in_few_iterations(spark):
    with patch.object(
        MaterializationScope,
        "write",
        autospec=True,
        side_effect=MaterializationScope.write,
    ) as write_spy:
        summarize_reachability(
            create_df(spark, "parent int, node int", multi_root_chain(1000)), []
        )
    assert write_spy.call_count < 50


@pytest.fixture(params=["sample", "soiled"])
def extract(request):
    return request.getfixturevalue(request.param)


def test_document_flow_reach(spark, extract):
    flow = extract.rows(
        f"SELECT src, vbelv, vbeln FROM ({load_statement('live_flow')})"
    )
    expected = brute_force.compute_reachability(
        [((src, parent), (src, child)) for src, parent, child in flow]
    )
    assert_rows(
        document_flow_reach(spark, extract.folder),
        [(*root, *summary) for root, summary in expected.items()],
    )


def test_reversal_chains(spark, extract):
    rows = extract.rows(
        f"SELECT src, vbeln, sfakn, sale_date FROM ({load_statement('live_headers')})"
    )
    headers = {
        (src, doc): (reversed_doc, sale_date)
        for src, doc, reversed_doc, sale_date in rows
    }
    parents = {
        (src, doc): (src, reversed_doc)
        for src, doc, reversed_doc, _ in rows
        if (src, reversed_doc) in headers
    }
    expected = []
    for header in headers:
        root, depth = brute_force.find_root_and_depth(parents, header)
        if root is None:
            expected.append((*header, None, None, None, "CYCLE"))
        else:
            reversed_doc, sale_date = headers[root]
            expected.append(
                (
                    *header,
                    root[1],
                    depth,
                    sale_date,
                    "BROKEN" if reversed_doc else "COMPLETE",
                )
            )
    assert_rows(reversal_chains(spark, extract.folder), expected)


def test_customer_identity_clusters(spark, extract):
    customers_sql = (
        f"(SELECT * FROM ({load_statement('live_partners')}) WHERE kind = 'CUSTOMER')"
    )
    decrypted_sql = f"(SELECT src, partner_no, ktokd, nullif(clear_text(COLUMNS('tax_id|email|phone')), '') FROM {customers_sql})"
    matches = extract.rows(f"""
        SELECT src, a.partner_no AS one, b.partner_no AS other FROM {decrypted_sql} a JOIN {decrypted_sql} b USING (src)
        WHERE one = other OR (a.tax_id = b.tax_id OR a.email = b.email OR a.phone = b.phone)
            AND a.ktokd IS DISTINCT FROM 'ZCDT' AND b.ktokd IS DISTINCT FROM 'ZCDT'
    """)
    clusters = brute_force.components(
        [((src, left), (src, right)) for src, left, right in matches]
    )
    actual = customer_identity_clusters(spark, extract.folder)
    assert_rows(
        actual,
        [
            (*record, min(members)[1], len(members))
            for record, members in clusters.items()
        ],
    )
