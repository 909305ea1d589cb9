"""Connected components against a plain search."""

from __future__ import annotations

import random

from hingewatch.llm.components import connected_components


def _searched(edges):
    least = {i: i for edge in edges if None not in edge and edge[0] != edge[1] for i in edge}
    while True:
        before = dict(least)
        for a, b in edges:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_components_of_chains_stars_and_random_graphs(spark):
    dice = random.Random(5)
    chain = [(i, i + 1) for i in range(40)]
    dice.shuffle(chain)
    stars = [(100, i) for i in range(101, 110)] + [(i, 130) for i in range(120, 130)]
    sparse = [(dice.randrange(200, 260), dice.randrange(200, 260)) for _ in range(35)]
    for edges in (chain + stars + sparse + [(7, 7), (None, 3), (150, None), (300, 300)], stars[:9], [(5, 5)]):
        found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
        assert len(found) == len({r.id for r in found})
        assert {r.id: r.component for r in found} == _searched(edges)
