"""Text normalization for matching names and addresses typed by hand."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table(first: int = 0x00C0, last: int = 0x024F) -> tuple[str, str]:
    """Letters with diacritics in the Latin ranges and their base letters, by decomposition."""
    src, dst = [], []
    for cp in range(first, last + 1):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()

# Street words written in several forms, with the form used for matching.
STREET_WORDS = {
    "street": "st",
    "avenue": "ave",
    "road": "rd",
    "boulevard": "blvd",
    "drive": "dr",
    "lane": "ln",
}


def fold(c: Column) -> Column:
    """Lower case, diacritics removed, punctuation to blanks, blanks collapsed and trimmed."""
    plain = F.lower(F.translate(c, _ACCENTED, _PLAIN))
    spaced = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")
    return F.trim(spaced)


def sorted_tokens(c: Column) -> Column:
    """The folded words in alphabetical order, so word order does not matter."""
    return F.array_join(F.array_sort(F.split(fold(c), " ")), " ")


def sounds_like(c: Column) -> Column:
    """Soundex code of every folded word, in alphabetical order of the codes."""
    words = F.split(fold(c), " ")
    return F.array_join(F.array_sort(F.transform(words, lambda w: F.soundex(w))), " ")


def address_form(c: Column) -> Column:
    """An address with street words in one form."""
    words = F.split(fold(c), " ")
    mapping = F.create_map(*[x for k, v in STREET_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.array_join(F.transform(words, lambda w: F.coalesce(mapping[w], w)), " ")
