"""Test connected components against a set-based Python reference implementation."""

import random

import pytest

from ledgerloom.operators.frames import from_rows
from ledgerloom.operators.graph import connected_components


def reference_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize(
    "kind, named, batch",
    [("bigint", lambda n: 2**62 + n, 2), ("string", "é{}".format, 10_000)],
)
def test_components_match_reference_for_path_star_and_random_graphs(
    spark, settings, kind, named, batch
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    rng = random.Random(0)
    path_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1000, n) for n in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges = [
        (named(a), named(b))
        for a, b in [
            *path_edges,
            *path_edges[:9],
            *star_edges,
            *random_edges,
            (5000, 5000),
        ]
    ]
    rng.shuffle(edges)

    actual = {}
    for node, component in connected_components(
        from_rows(spark, edges, f"a {kind}, b {kind}")
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(component in nodes for component, nodes in actual.items())
