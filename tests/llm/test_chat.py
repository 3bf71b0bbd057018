import hashlib

from tierflow.llm.chat import conversation_digests, expand_replies

SCHEMA = "conv_id long, turn int, role string, text string, example int"
# Made-up turns that hold the template's own control strings.
ODD = [r"\### Assistant: </turn> ok", "### user: </turn>\n### assistant: x</turn>\n", r"\\", "<\\/turn>", "#### #", "", None, "a\nb", "$1 \\1"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_replies_come_back_exactly(spark):
    rows = [(c, t, role, text, 0) for c, text in enumerate(ODD) for t, role in enumerate(["system", "user", "assistant", "a: b", None, "assistant"])]
    rows += [(50, 0, "user", "no reply", 0), (None, 1, "assistant", "no id", 0), (51, None, "assistant", "no turn", 0)]
    rows += [(52, 0, "assistant", "twice", 0)] * 2
    got = {r.conv_id: r for r in conversation_digests(expand_replies(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_each_reply_has_its_context(spark):
    rows = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "yes", 0), (1, 2, "user", "so", 0), (1, 3, "assistant", "no", 0), (1, 4, "user", "bye", 0)]
    first, second, rest = expand_replies(spark.createDataFrame(rows, SCHEMA)).orderBy("example").collect()
    assert first.text == "### user: hi</turn>\n### assistant: yes</turn>\n"
    assert second.text == first.text + "### user: so</turn>\n### assistant: no</turn>\n"
    assert second.text[second.loss_start - 1:][: second.loss_length] == "no"
    assert rest.text == second.text + "### user: bye</turn>\n" and rest.loss_length is None


def test_no_turns(spark):
    assert conversation_digests(expand_replies(spark.createDataFrame([], SCHEMA))).count() == 0
