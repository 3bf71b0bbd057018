import hashlib
import re

import pytest

from tierflow.llm.repeats import without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, size):
    """Every window compared with the first place of its words."""
    cut = sorted({(i, t or "") for i, t in rows})
    first, out = {}, set()
    for i, t in cut:
        words = WORD.findall(t)
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at: at + size]), (i, at))
    for i, t in cut:
        words = WORD.findall(t)
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at: at + size])] != (i, at) for k in range(size)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.add((i, kept, hashlib.sha256(kept.encode()).hexdigest(), len(words), len(gone)))
    return out


def result(df):
    return set(map(tuple, df.select("doc_id", "text", "kept_sha256", "n_words", "n_removed").collect()))


@pytest.mark.parametrize("size", [4, 7, 20])
def test_made_up_texts_match_a_search_of_all_windows(docs, size):
    import random
    pick = random.Random(size)
    rows = [(i, " ".join(pick.choice("abcü") for _ in range(pick.randint(0, 60)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n \t"), (103, "a " * 500), (3, rows[3][1])]
    assert result(without_repeats(docs(rows), size)) == expected(rows, size)


def test_documents_match_a_search_of_all_windows(sample):
    df = sample("sf0.001")
    rows = [tuple(r) for r in df.select("doc_id", "text").collect()]
    assert result(without_repeats(df)) == expected(rows, 20)


def test_row_count_and_empty_table(docs, sample):
    df = sample("odd")
    assert without_repeats(df).count() == df.count()
    assert without_repeats(docs([]).limit(0)).count() == 0
