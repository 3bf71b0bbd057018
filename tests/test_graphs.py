import random

from tierflow.operators.graphs import chain_tops, connected_components


def brute_chain(parents):
    out = {}
    for n in parents:
        seen, cur, depth = {n}, n, 0
        while parents.get(cur) is not None:
            cur = parents[cur]
            if cur in seen:
                out[n] = (None, None, True)
                break
            seen.add(cur)
            depth += 1
        else:
            out[n] = (depth, cur, False)
    return out


def test_chain_tops_match_a_walk_including_cycles(spark):
    rng = random.Random(3)
    for _ in range(3):
        n = 40
        parents = {i: (rng.randrange(n) if rng.random() < 0.8 else None) for i in range(n)}
        parents[0] = 0  # a self-loop
        df = spark.createDataFrame(list(parents.items()), "node int, parent int")
        got = {r.node: (r.depth, r.top, r.in_cycle) for r in chain_tops(df).collect()}
        assert got == brute_chain(parents)


def test_long_chain(spark):
    n = 300
    df = spark.createDataFrame([(i, i + 1 if i + 1 < n else None) for i in range(n)], "node int, parent int")
    got = {r.node: (r.depth, r.top) for r in chain_tops(df).collect()}
    assert got[0] == (n - 1, n - 1) and got[n - 1] == (0, n - 1)


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    pairs = [(i, f"k{rng.randrange(25)}") for i in range(60) for _ in range(rng.randrange(0, 3))]
    pairs += [(100, "solo")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for item, key in pairs:
        a, b = find(("i", item)), find(("k", key))
        if a != b:
            parent[a] = b
    labels = {r.item: r.label for r in connected_components(spark.createDataFrame(pairs, "item int, key string")).collect()}
    items = {i for i, _ in pairs}
    for i in items:
        same = {j for j in items if find(("i", j)) == find(("i", i))}
        assert labels[i] == min(same)


def test_a_chain_of_a_thousand_links_is_one_group(spark):
    pairs = spark.range(1000).selectExpr("id AS item", "explode(array(id, id + 1)) AS key")
    assert {r.label for r in connected_components(pairs).collect()} == {0}
