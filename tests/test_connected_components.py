"""Components of chains, stars, loops and cliques against a plain union-find."""

import random

from turnstile.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_a_long_chain_a_hub_a_loop_and_random_links(spark):
    rng = random.Random(5)
    order = rng.sample(range(300), 300)
    edges = list(zip(order, order[1:]))
    edges += [(1000, 1000 + n) for n in range(1, 50)] + [(2000, 2000), (2001, 2002), (2002, 2001)]
    edges += [(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(90)]
    found = connected_components(spark.createDataFrame(edges + [(None, 5)], "src long, dst long"))
    assert {r.node: r.component for r in found.collect()} == _expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
