"""Team components by label propagation, checked against union-find on invented games."""

from __future__ import annotations

from turnstile.operators import teams as tm


def brute_force(pairs, singles):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for s in singles:
        find(s)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    # Made-up leagues: a chain a-b-c-d (long diameter), a pair, a team seen only beside a NULL opponent.
    games = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "c"), ("Xy", "Xz"), ("solo", None), (None, "Xz")]
    df = spark.createDataFrame(games, "home_team string, away_team string")
    got = {r.team: (r.component, r.component_size) for r in tm.team_matchup_components(df).collect()}
    pairs = [(h, a) for h, a in games if h and a]
    singles = [t for g in games for t in g if t]
    assert got == brute_force(pairs, singles)
