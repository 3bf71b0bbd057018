import random

import pytest

from tierflow.llm import components


def least_reachable(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("large", [1, 20, 1000])
def test_parts_equal_union_find_whatever_counts_as_large(spark, monkeypatch, large):
    monkeypatch.setattr(components, "LARGE", large)
    pick = random.Random(large)
    links = [(pick.randrange(400), pick.randrange(400)) for _ in range(230)]
    links += [(i, i + 1) for i in range(1000, 1100)]  # a chain
    links += [(3000, i) for i in range(2000, 2900)]  # a star around its greatest node
    links += [(5, 5), (7000, 7000), (None, 3), (4, None), links[0]]
    rows = components.linked_parts(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.label for r in rows} == least_reachable(links)


def test_no_links_have_no_parts(spark):
    assert components.linked_parts(spark.createDataFrame([], "a binary, b binary")).count() == 0
