import hashlib
import random

import pytest
import tiktoken

from tierflow.llm import bpe

# Made-up parts of texts: long runs, odd white space, several scripts.
PARTS = ["a", "the", " ", "  ", "\n", "\x1c", "\x85", "é", "漢", "🙂", "1", "'s", "!", "\t", "ab" * 700, " " * 1500, "\n ", "²"]


@pytest.fixture(scope="module")
def known():
    tokens = bpe.read_ranks(bpe.ranks_file())
    return tokens, tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_same_ids_as_tiktoken(known, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 100_000)
    encoder, pick = bpe.Encoder(known[0], bpe.SPLIT_PATTERN), random.Random(1)
    for _ in range(300):
        texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 25))) for _ in range(4)]
        ids, bounds = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [known[1].encode_ordinary(t) for t in texts]


def test_documents_round_trip(known, sample):
    df = sample("odd").withColumnRenamed("lang", "decoded_text")
    coded = bpe.decode(bpe.encode(df, bpe.ranks_file()), bpe.ranks_file())
    rows = coded.collect()
    assert len(rows) == df.count() and coded.columns[: len(df.columns)] == df.columns
    for r in rows:
        assert bytes(r.decoded) == (r.text or "").encode()
        assert r.token_ids == known[1].encode_ordinary(r.text or "")


def test_clashing_names_and_no_rows(docs):
    df = docs([(1, "a")])
    with pytest.raises(ValueError, match="already"):
        bpe.encode(df, bpe.ranks_file(), into="score")
    assert bpe.token_digests(df.limit(0), bpe.ranks_file()).count() == 0


def test_digests_of_ids_and_decoded_bytes(known, docs):
    texts = {1: "Two words, 漢字 too", 2: "", 3: None}
    for r in bpe.token_digests(docs(list(texts.items())), bpe.ranks_file()).collect():
        text = texts[r.doc_id] or ""
        ids = known[1].encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
