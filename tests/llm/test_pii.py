import hashlib
import random
import re

from tierflow.llm import pii

# Plain patterns, applied without any shortcut. All personal data here is made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if holds(k, m.group())]


def basic(text):
    return [tuple(s[:3]) for s in pii.find_spans(text) if s.kind in PATTERNS]


def test_made_up_texts_match_the_plain_patterns():
    parts = ["a", "@", ".", "-", "1", "55", " ", "+", "(", "4111 1111 1111 1111", "b", "@c.d", "\n", "é", "9.9.9.9", "%", "300.1.1.1"]
    pick = random.Random(5)
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        assert basic(text) == plain(text), text


def test_documents_match_the_plain_patterns(sample):
    texts = [r.text or "" for r in sample("odd").select("text").collect()]
    assert [basic(t) for t in texts] == [plain(t) for t in texts]


def test_checksums_and_nearby_words():
    assert [s.kind for s in pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert pii.find_spans("code GB83 WEST 1234 5698 7654 32") == []
    assert [s.kind for s in pii.find_spans("her passport is X1234567")] == ["identity"]
    assert pii.find_spans("the part is X1234567") == []


def test_checksums_choose_the_groups_of_an_account_or_card():
    # Published example numbers, with words and numbers made up for the test around them.
    ibans = ["ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034", "ES9121000418450200051332"]
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005", "4111111111111111"]
    for kind, numbers in (("iban", ibans), ("card_within", cards)):
        for number in numbers:
            for before, after in (("", " 12/27"), ("", " 12 34 56"), ("27 ", ""), ("AB13 ", " BIC X"), ("12/27 ", " 123")):
                text = f"{before}{number}{after}"
                found = [text[s.start: s.end] for s in pii.find_spans(text) if s.kind in (kind, "card")]
                assert found == [number], text
    both = f"{cards[0]} {cards[1]}"
    assert [both[s.start: s.end] for s in pii.find_spans(both)] == cards[:2]
    assert pii.find_spans("2001 2002 2003 2004 2005 2006 2007 2008 2009 2010 and 34 12 56 78 35 46 57 68 79 80 31") == []


def test_masks_leave_no_number_that_is_followed_by_a_word(docs):
    # Published example numbers in sentences made up for the test.
    df = docs([(1, "pay ES91 2100 0418 4502 0005 1332 BIC now"), (2, "use 4111 1111 1111 1111 12/27 now")])
    assert {r.text for r in pii.redacted(df).collect()} == {"pay [iban] BIC now", "use [card] 12/27 now"}


def test_secrets_are_named_long_and_random(docs):
    # Keys made up for the test.
    key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    for text in (f'token = "{key}"', f"API_KEY: {key}", f"password='{key[:20]}'", f'"secret": "{key}"'):
        found = [text[s.start: s.end] for s in pii.find_spans(text) if s.kind == "secret"]
        assert found and key.startswith(found[0]), text
    for text in (f"commit = {key}", "token = aaaaaaaaaaaaaaaaaaaaaaaa1", "key: see the section on passwords", "token = abcdefghijklmnopqrst", key):
        assert not [s for s in pii.find_spans(text) if s.kind == "secret"], text
    assert pii.redacted(docs([(1, f'set token = "{key}" here')])).first().text == 'set token = "[secret]" here'


def test_planted_secrets_are_found(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("text RLIKE 'token = .[0-9a-f]{40}'").select("text").collect()]
    assert texts and all(any(s.kind == "secret" for s in pii.find_spans(t)) for t in texts)


def test_digest_of_the_basic_kinds(spark, tmp_path):
    text = "é ann@example.org, 9.9.9.9 and 4111 1111 1111 1111 or +1 (555) 010-9999"  # made up for the test
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    basic_spans = ",".join(f"{k}:{a}:{b}" for k, a, b in plain(text))
    assert tuple(got[1][1:5]) == (1, 1, 1, 1) and got[1].base_sha256 == hashlib.sha256(basic_spans.encode()).hexdigest()
    assert tuple(got[2][1:5]) == (0, 0, 0, 0) and got[2].base_sha256 == hashlib.sha256(b"").hexdigest() and got[2].spans == ""


def test_long_runs_take_linear_time():
    for run in ("1", "a", "1.", "+1(", "a@", "@a.", "AB12 ", "0", "4 ", "4444 ", "44444-", "key=", "key: ", "= " + "a" * 15 + " "):
        pii.find_spans(run * 100_000)


def test_masked_rows_keep_their_other_columns(docs):
    df = docs([(1, "write to ann@example.org now"), (2, None), (3, ""), (None, "call +1 (555) 010-9999")])
    out = pii.redacted(df)
    assert out.columns == df.columns
    assert {r.text for r in out.collect()} == {"write to [email] now", None, "", "call [phone]"}
    assert pii.redacted(df.limit(0)).count() == 0
    assert pii.with_spans(df.drop("spans")).where("size(spans) = 1").count() == 2
