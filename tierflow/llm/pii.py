"""Personal data in texts: patterns propose spans, checksums confirm them, and nearby words settle the rest.

Patterns propose e-mail addresses, IP addresses, card numbers, phone numbers,
bank accounts (IBAN), plain identity numbers and secrets, which are keys and passwords named as such. A card must pass the Luhn check, an IBAN the
mod-97 check, and a secret must be long and look random. Where a pattern takes in neighbouring words or numbers, the checksum chooses which
groups belong to the account or card; a card found so is of the kind "card_within" and masked
as a card. Every proposed span has a score: a confirmed one starts
high, an identity number without a checksum starts low and counts only if words such as
"passport" stand nearby. Spans scoring `LEAST_SCORE` or more are personal data.

Spans of one kind never overlap; those of different kinds may. Positions count
code points, and the end is exclusive. Texts are read whole, in linear time.
NULL texts count as empty. Extra columns pass through `with_spans` and `redacted`, and the name of a new column must be free.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone", "iban", "identity", "card_within", "secret")
LEAST_SCORE = 0.5
NEARBY = 40  # characters before and after a span whose words are looked at

# An address is found from its @ sign: what stands before belongs to it as far as it can.
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SHORTEST_IBAN = 15
_DIGIT_GROUP = re.compile(r"[0-9]+")
# First digits of payment cards; years do not begin like this.
_CARD_START = re.compile(r"[3-6]|2[2-7]")
_IDENTITY = re.compile(r"(?<![A-Za-z0-9.+-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9})(?![A-Za-z0-9-])")
# A value given to something, and the words for a secret that may stand right before it.
_VALUE = re.compile(r"""[=:] {0,2}["']?([A-Za-z0-9_+-]{16,})""")
_SECRET_NAME = re.compile(r"""(?:token|secret|key|password|passwd|pwd|credentials?)["']? {0,2}$""", re.I)
_RANDOM_BITS = 3.0  # least information in a character of a secret, as counted in the secret itself
# Words that make personal data likelier, by what they speak of.
_CONTEXT = {
    "email": re.compile(r"e-?mail|contact|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|server|login|host", re.I),
    "card": re.compile(r"card|visa|karte|tarjeta|carte|credit", re.I),
    "phone": re.compile(r"phone|call|tel\b|mobile|fax|anruf|tel[eé]fono", re.I),
    "iban": re.compile(r"iban|bank|account|konto|cuenta|compte", re.I),
    "identity": re.compile(r"passport|social security|\bssn\b|identity|licen[cs]e no|ausweis|pasaporte|passeport", re.I),
}
_CONTEXT["card_within"] = _CONTEXT["card"]
_CONTEXT["secret"] = _SECRET_NAME
_BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "identity": 0.3, "card_within": 0.8, "secret": 0.8}
_NEARBY_SCORE = 0.3
_MASKED_AS = {"card_within": "card"}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = at = 0
    while found := _AT_DOMAIN.search(text, at):
        start = found.start()
        while start > free and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        if start < found.start():
            yield start, found.end()
            free = at = found.end()
        else:
            at = found.start() + 1


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield m.span()


def _is_card(number: str) -> bool:
    digits = number.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and luhn(digits)


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 13 and _is_card(m.group()):
            yield m.span()


def _cards_within(text: str) -> Iterator[tuple[int, int]]:
    """Cards among the groups of a longer run of digits: groups of four or more digits, of which the last may be shorter."""
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() < 15 or _is_card(m.group()):
            continue
        groups = [g.span() for g in _DIGIT_GROUP.finditer(text, *m.span())]
        free = 0
        for first, (start, _) in enumerate(groups):
            if first < free or not _CARD_START.match(text, start):
                continue
            ends, n_digits = [], 0
            for last in range(first, len(groups)):
                size = groups[last][1] - groups[last][0]
                n_digits += size
                if n_digits > 19:
                    break
                ends.append(last)
                if size < 4:
                    break
            for last in reversed(ends):
                if _is_card(text[start: groups[last][1]]):
                    yield start, groups[last][1]
                    free = last + 1
                    break


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            yield m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 1
        account, end = m.group(), m.end()
        while account:
            joined = account.replace(" ", "")
            if end < m.end() and len(joined) < _SHORTEST_IBAN:
                break
            if mod_97(joined):
                yield m.start(), end
                at = end
                break
            account = account.rpartition(" ")[0]
            end = m.start() + len(account)


def _identities(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _IDENTITY.finditer(text))


def _looks_random(value: str) -> bool:
    """Whether letters and digits are mixed and no character is frequent."""
    counts = Counter(value)
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    return bits >= _RANDOM_BITS and any(c.isdigit() for c in counts) and any(c.isalpha() for c in counts)


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    for m in _VALUE.finditer(text):
        if _SECRET_NAME.search(text, max(0, m.start() - 16), m.start()) and _looks_random(m[1]):
            yield m.span(1)


_FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "iban": _ibans, "identity": _identities,
            "card_within": _cards_within, "secret": _secrets}


def find_spans(text: str | None) -> list[Span]:
    """Personal data in a text, by kind in the order of `KINDS`, then by start."""
    out: list[Span] = []
    if not text:
        return out
    has_digit = _ANY_DIGIT.search(text) is not None
    for kind in KINDS:
        if not ("@" in text if kind == "email" else has_digit):
            continue
        for start, end in _FINDERS[kind](text):
            near = text[max(0, start - NEARBY): start] + " " + text[end: end + NEARBY]
            score = min(1.0, _BASE_SCORE[kind] + _NEARBY_SCORE * bool(_CONTEXT[kind].search(near)))
            if score >= LEAST_SCORE:
                out.append(Span(kind, start, end, round(score, 2)))
    return out


_ANY_DIGIT = re.compile("[0-9]")

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("score", FloatType())]))
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float32())]))


def _masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind; overlapping spans are replaced together."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            out += [text[at: span.start], f"[{_MASKED_AS.get(span.kind, span.kind)}]"]
        at = max(at, span.end)
    return "".join(out) + text[at:]


def with_spans(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """`df` with the personal data of its text column as an array of (kind, start, end, score)."""
    if into in df.columns:
        raise ValueError(f"the table already has a column {into}")
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_spans(t)] for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _SPANS_ARROW)], names=[*batch.schema.names, into])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(into, SPANS)]))


def redacted(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` with its personal data replaced by `[kind]`; NULL texts stay NULL."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_masked(t, find_spans(t)) if t else t for t in batch.column(at).to_pylist()]
            columns = [*batch.columns]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return df.mapInArrow(run, df.schema)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the basic kinds, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_spans(docs).drop("text")
    basic = KINDS[:4]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in basic],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
