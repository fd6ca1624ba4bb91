"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from marketlens.operators.components import connected_components

NODES = random.Random(3).sample(range(64), 64)
GRAPHS = {
    "sparse": [(random.Random(i).randrange(200), random.Random(-i - 1).randrange(200)) for i in range(150)],
    "chain in random order": list(zip(NODES, NODES[1:], strict=False)),
    "hub with the largest id": [(49, i) for i in range(49)],
    "only loops": [(1, 1), (2, 2)],
    "repeated edges both ways": [(1, 2), (2, 1), (1, 2)],
    "no edges": [],
}


def union_find(edges: list[tuple[int, int]]) -> dict[int, int]:
    parent = {x: x for edge in edges for x in edge}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for a, b in edges if a != b for x in (a, b)}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_union_find(spark, name):
    rows = connected_components(spark.createDataFrame(GRAPHS[name], "a long, b long"), "a", "b").collect()
    expected = union_find(GRAPHS[name])
    assert len(rows) == len(expected)
    assert {r.node: r.component for r in rows} == expected
