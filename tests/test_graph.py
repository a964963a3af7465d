"""Reachability and ranks on small graphs, against direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.operators.graph import link_ranks, reach_summary

# A chain into a cycle, a loop on itself, and a node (9) that links to nothing.
LINKS = [(1, 2, 3), (2, 3, 1), (3, 4, 1), (4, 2, 5), (4, 9, 1), (5, 5, 2), (3, 9, 2)]


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(LINKS, "src int, dst int, weight int")


def test_reach_counts_other_nodes_and_longest_shortest_path(links):
    found = {r.node: (r.reachable, r.max_hops) for r in reach_summary(links).collect()}
    assert found == {1: (4, 3), 2: (3, 2), 3: (3, 2), 4: (3, 2), 5: (0, None)}
    assert reach_summary(links.limit(0)).count() == 0


def test_ranks_solve_the_linear_system(links):
    nodes = sorted({n for s, d, _ in LINKS for n in (s, d)})
    flow = np.zeros((len(nodes), len(nodes)))
    for s, d, w in LINKS:
        flow[nodes.index(d), nodes.index(s)] += w
    sums = flow.sum(axis=0)
    flow = np.where(sums > 0, flow / np.where(sums > 0, sums, 1), 1 / len(nodes))
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * flow, np.full(len(nodes), 0.15 / len(nodes)))
    found = {r["node"]: r["rank"] for r in link_ranks(links).collect()}
    assert [found[n] for n in nodes] == pytest.approx(want, rel=1e-4)
    doubled = {r["node"]: r["rank"] for r in link_ranks(links.union(links)).collect()}
    assert doubled == pytest.approx(found)
    assert link_ranks(links.limit(0)).count() == 0
