"""Components of keys linked by shared names, against a union-find over the same pairs."""

from __future__ import annotations

import random

from keyledger.operators.graph import components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for k, v in pairs:
        find(k)
        if v in by_value:
            a, b = find(k), find(by_value[v])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_value[v] = k
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_long_chains_and_shared_names(spark):
    rnd = random.Random(3)
    # A chain k000 - k001 - ... linked by names n0, n1, ...; a star sharing one name; loners.
    pairs = [(f"k{i:03d}", f"n{i}") for i in range(60)] + [(f"k{i + 1:03d}", f"n{i}") for i in range(59)]
    pairs += [(f"s{i}", "shared") for i in range(25)] + [(f"z{i}", f"own{i}") for i in range(5)]
    pairs += [(f"r{rnd.randint(0, 30)}", f"m{rnd.randint(0, 20)}") for _ in range(40)]
    rnd.shuffle(pairs)
    df = spark.createDataFrame(pairs, "key string, value string").repartition(4)
    got = {r.key: (r.group_id, r.group_size) for r in components(df).collect()}
    assert got == union_find(pairs)
