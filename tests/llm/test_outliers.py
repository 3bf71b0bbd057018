import re
from collections import Counter

import numpy as np

from tierflow.llm import outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


def test_counts(docs, sample):
    texts = ["", None, "a b c a b c", "a a a a", "x\nx\n\n \nx", "é#ü |<>&", "a b c d " * 300, "one two three"]
    df = docs(list(enumerate(texts))).select("doc_id", "text").union(sample("odd").select("doc_id", "text"))
    got = sorted(tuple(r) for r in outliers.text_counts(df).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    assert got == sorted(counted(r.text) for r in df.collect())


def test_a_few_bits_of_hash_make_no_false_repeats(docs, monkeypatch):
    # With positions that take up all but a few bits, most windows seem to repeat at first.
    shift = outliers.F.expr
    monkeypatch.setattr(outliers.F, "expr", lambda sql: shift("shiftleft(1L, 58) - 1" if sql.startswith("shiftleft") else sql))
    texts = [" ".join(f"w{i}" for i in range(2000)), " ".join(f"w{i % 700}" for i in range(1500)), "a b c a b c"]
    got = {r.doc_id: r.n_repeat_words for r in outliers.text_counts(docs(list(enumerate(texts)))).collect()}
    assert got == {i: counted(t)[-1] for i, t in enumerate(texts)}


def plain_distances(rows):
    """The same estimate for one group in numpy."""
    spread = np.array(list(outliers.STATISTICS.values()))

    def at(values, share):
        return np.sort(values, axis=0)[max(0, int(np.ceil(share * len(values))) - 1)]

    def fitted(core, scale):
        return core.mean(axis=0), np.cov(core.T, bias=True) * scale + np.diag(spread**2)

    def apart(fit):
        return np.einsum("ij,jk,ik->i", rows - fit[0], np.linalg.inv(fit[1]), rows - fit[0])

    found = []
    for fit in ((at(rows, 0.5), np.diag(spread**2)), (at(rows, 0.25), np.diag(spread**2)), fitted(rows, 1.0)):
        for _ in range(outliers.STEPS):
            distance = apart(fit)
            fit = fitted(rows[distance <= at(distance, outliers.CORE)], outliers.CORE_SCALE)
        found.append((np.linalg.det(fit[1]), fit))
    return apart(min(found, key=lambda f: f[0])[1])


def test_distances_equal_a_plain_estimate(spark):
    random = np.random.default_rng(6)
    # Two clusters, so that the starting points lead to different estimates.
    rows = np.concatenate([random.normal(0, 1, (60, 4)), random.normal(4, 0.2, (50, 4)), random.normal(0, 9, (8, 4))])
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{s} double" for s in outliers.STATISTICS)
    df = spark.createDataFrame([(i, "en", None, *map(float, r)) for i, r in enumerate(rows)], schema)
    got = [r.distance for r in outliers.with_distance(df).orderBy("doc_id").collect()]
    assert np.allclose(got, plain_distances(rows))


def test_sound_documents_stay_and_junk_goes(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    judged = outliers.document_rules(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").where("NOT base_failed")
    found = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert found.get((1, False), 0) <= 0.002 * found[1, True]
    assert found[0, False] > 0.5 * (found[0, False] + found.get((0, True), 0))


def test_one_outlier_in_a_hot_group_and_no_rows(docs):
    plain = " ".join(f"word{i} of text" for i in range(40))
    df = docs([(i, plain + f" row{i}") for i in range(200)] + [(900, plain.replace(" of ", " ##$$%% ")), (901, None)])
    kept = {r.doc_id: r.kept for r in outliers.judged(df).collect()}
    assert not kept[900] and not kept[901] and all(kept[i] for i in range(200))
    assert outliers.judged(df.limit(0)).count() == 0
