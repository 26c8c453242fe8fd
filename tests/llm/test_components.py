"""Connected components against a plain walk through the links."""

from __future__ import annotations

import random

from weekline.llm.components import connected_components


def reached(links) -> dict[int, int]:
    """Each node with the smallest one that links lead to."""
    beside = {}
    for a, b in links:
        beside.setdefault(a, set()).add(b)
        beside.setdefault(b, set()).add(a)
    least = {}
    for start in sorted(beside):
        waiting = [start] if start not in least else []
        while waiting:
            node = waiting.pop()
            if node not in least:
                least[node] = start
                waiting += beside[node]
    return least


def test_components_with_hot_nodes_chains_and_repeated_links(spark):
    chosen = random.Random(3)
    star = [(5000, n) for n in range(5001, 7200)]  # one node with most links, in the middle of a chain
    chain = [(n, n + 1) for n in range(4990, 5000)] + [(7199, 9000), (9000, 8000)]
    pairs = [(-2 * n, -2 * n - 1) for n in range(1, 900)]
    loose = [(chosen.randrange(10_000, 10_900), chosen.randrange(10_000, 10_900)) for _ in range(500)]
    links = [(a, b) for a, b in [*star, *chain, *pairs, *loose, *loose] if a != b]
    chosen.shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long").repartition(3)).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == reached(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
