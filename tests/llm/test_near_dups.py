import re
from collections import defaultdict

import numpy as np

from tierflow.llm import near_dups


def expected(rows, size=4):
    """Sets compared pair by pair through the shingles they share."""
    sets, holders, parent = [], defaultdict(list), list(range(len(rows)))
    for i, (_, text) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[k: k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
        for s in sets[-1]:
            holders[s].append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        shared = defaultdict(int)
        for s in own:
            for j in holders[s]:
                shared[j] += 1
        for j, n in shared.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(sets[i]), least[root(i)], doc == least[root(i)]) for i, (doc, _) in enumerate(rows))


def result(df):
    return sorted(map(tuple, df.select("doc_id", "n_shingles", "component_id", "kept").collect()))


def edited(words, places):
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


def test_chains_copies_and_short_texts(docs):
    words = [f"w{i}" for i in range(200)]
    rows = [(i + 10, edited(words, set(range(0, 7 * i, 7)))) for i in range(12)]  # each close to the next, the ends far apart
    rows += [(1, "One two"), (2, "one TWO"), (3, "one"), (4, ""), (5, None), (6, "  \n"), (7, rows[5][1]), (7, rows[5][1])]
    assert result(near_dups.near_duplicates(docs(rows))) == expected(rows)


def test_documents_match_exact_sets(sample):
    df = sample("sf0.01")
    assert result(near_dups.near_duplicates(df)) == expected([tuple(r) for r in df.select("doc_id", "text").collect()])


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK", 5)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, edited(words, {i})) for i in range(40)]
    assert {r.component_id for r in near_dups.near_duplicates(docs(rows)).collect()} == {0}


def test_one_document_of_each_group_stays(docs, sample):
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (2, "other words stand here now"), (None, "text without an id"), (9, None)]
    kept = near_dups.without_near_duplicates(docs(rows))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 9]
    assert kept.columns == docs(rows).columns
    assert near_dups.near_duplicates(docs(rows).limit(0)).count() == 0
    assert near_dups.near_duplicates(sample("odd")).count() == sample("odd").count()


def test_one_row_stays_of_copies_without_an_id_and_of_repeated_rows(docs):
    def kept(rows):
        return sorted(map(tuple, near_dups.without_near_duplicates(docs(rows)).select("doc_id", "text").collect()), key=str)

    words = [f"w{i}" for i in range(100)]
    text, near = " ".join(words), edited(words, {99})
    assert kept([(0, text), (None, text)]) == [(0, text)]
    assert kept([(None, text), (None, text), (None, near)]) in ([(None, text)], [(None, near)])
    assert kept([(4, text), (4, text), (7, text)]) == [(4, text)]
    assert kept([(4, text), (4, near)]) in ([(4, text)], [(4, near)])
    assert kept([(4, None), (4, None), (None, " "), (None, " ")]) == [(4, None), (4, None), (None, " "), (None, " ")]


def test_walk_reaches_every_connected_part():
    links = np.zeros((9, 9), bool)
    for a, b in [(0, 4), (4, 8), (8, 1), (2, 6), (3, 5)]:
        links[a, b] = links[b, a] = True
    found = [(a, int(b)) for a, reached in near_dups._walk(9, lambda m, others: links[m, others]) for b in reached]
    assert sorted(map(sorted, found)) == [[0, 4], [1, 8], [2, 6], [3, 5], [4, 8]]


def test_a_document_repeated_very_often_is_compared_once(docs, spark):
    words = [f"w{i}" for i in range(40)]
    often = spark.range(100_000).selectExpr("1L AS doc_id", f"'{' '.join(words)}' AS text")
    other = docs([(2, edited(words, {39})), (3, "something else is written here")]).select("doc_id", "text")
    found = near_dups.near_duplicates(often.union(other)).groupBy("doc_id", "component_id").count()
    assert sorted(map(tuple, found.collect())) == [(1, 1, 100_000), (2, 1, 1), (3, 3, 1)]
