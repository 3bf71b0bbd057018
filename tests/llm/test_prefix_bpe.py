import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierflow.llm import batches
from tierflow.llm import prefix_bpe as bpe

# Made-up parts of texts: long runs, odd white space, several scripts, and the vocabulary's own mark.
PARTS = ["a", "the", " ", "  ", "\n", "\x1c", "\x85", "é", "漢", "🙂", "1", "'s", "!", "\t", "ab" * 70, " " * 150, "\n ", "²", "<|endoftext|>", "<|endoftext|"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.tokenizer_file(), encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


@pytest.mark.parametrize("long_piece", [20, 10_000])
def test_same_ids_as_the_library(library, vocabulary, monkeypatch, long_piece):
    monkeypatch.setattr(bpe, "LONG_PIECE", long_piece)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(bpe, "PAIR_BITS", 6)  # pairs share places in the table
    encoder, pick = bpe.Encoder(vocabulary), random.Random(1)
    for _ in range(200):
        texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 25))) for _ in range(4)]
        packed = encoder.encode(texts)
        ids = [np.frombuffer(p, "<u4").tolist() for p in packed]
        assert ids == [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert [encoder.decode(p) for p in packed] == [library.decode(i, skip_special_tokens=False) for i in ids] == texts


def test_random_letters_meet_every_kind_of_seam(library, vocabulary):
    encoder, pick = bpe.Encoder(vocabulary), random.Random(2)
    texts = ["".join(pick.choice("aeinorst") for _ in range(pick.randint(1, 40))) for _ in range(3000)]
    assert [np.frombuffer(p, "<u4").tolist() for p in encoder.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_documents_round_trip(library, sample, monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 5000)
    df = sample("odd").withColumnRenamed("lang", "decoded_text")
    both = bpe.round_trip(df, bpe.tokenizer_file())
    rows = both.collect()
    assert len(rows) == df.count() and both.columns[: len(df.columns)] == df.columns
    for r in rows:
        assert r.decoded == (r.text or "")
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids
    apart = bpe.decode(bpe.encode(df, bpe.tokenizer_file()), bpe.tokenizer_file())
    assert sorted(map(str, apart.collect())) == sorted(map(str, rows))


def test_clashing_names_missing_ids_and_no_rows(docs, spark):
    df = docs([(1, "a")])
    with pytest.raises(ValueError, match="already"):
        bpe.encode(df, bpe.tokenizer_file(), into="score")
    assert bpe.round_trip(df.limit(0), bpe.tokenizer_file()).count() == 0
    assert bpe.decode(spark.createDataFrame([(None,)], "token_ids binary"), bpe.tokenizer_file()).first().decoded == ""
