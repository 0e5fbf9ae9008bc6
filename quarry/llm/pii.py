"""Find and mask personal data in whole texts.

Patterns propose spans, validators confirm them (number ranges, the Luhn sum of
payment cards, the mod-97 sum of bank accounts) and words close by raise or
lower the score.  Kinds whose pattern and validator are conclusive are always
reported; the others need the score that their surroundings give them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# In order of precedence where spans start together.
CONCLUSIVE = ("email", "ip", "card", "phone")
CONTEXTUAL = ("iban", "ssn", "local_phone")
KINDS = CONCLUSIVE + CONTEXTUAL

# Characters of an address before its "@".
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are taken whole, so a long run costs one pass.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])([0-9]{3})-([0-9]{2})-([0-9]{4})(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")

# Characters of an account number by its country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

# Score without any context, and the words that raise it.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "ssn": 0.4, "local_phone": 0.4}
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "client"),
    "card": ("card", "visa", "mastercard", "payment", "credit"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social", "security"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax"),
}
# Words that say a number is something else.
OTHERWISE = ("version", "order", "invoice", "isbn", "serial", "ticket")
REACH = 40
WORD = re.compile(r"[a-z]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """The account-number check: country and check digits last, letters as 10 to 35."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # nothing before it can belong to the next address
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, without the words or numbers in capitals that follow them."""
    m = IBAN.search(text)
    while m:
        ends = [m.start() + k for k, c in enumerate(m[0], 1) if c != " "]
        length = IBAN_LENGTHS.get(m[0][:2], len(ends))
        after = m.start() + 1
        for n in dict.fromkeys((length, len(ends))):
            if 15 <= n <= min(34, len(ends)) and not text[ends[n - 1] : ends[n - 1] + 1].isalnum():
                if mod97(text[m.start() : ends[n - 1]].replace(" ", "")):
                    after = ends[n - 1]
                    yield m.start(), after
                    break
        m = IBAN.search(text, after)


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that their pattern proposes and their validator confirms."""
    yield from (("email", *span) for span in _emails(text))
    for m in IP.finditer(text):
        if all(map(_small, m.groups())):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", *span) for span in _ibans(text))
    for m in SSN.finditer(text):
        if m[1] not in ("000", "666") and m[1] < "900" and m[2] != "00" and m[3] != "0000":
            yield "ssn", *m.span()
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - REACH) : start] + " " + text[end : end + REACH]
    words = set(WORD.findall(near.lower()))
    return min(1.0, PRIOR[kind] + 0.3 * (not words.isdisjoint(CONTEXT[kind])) - 0.3 * (not words.isdisjoint(OTHERWISE)))


def find_spans(text: str, min_score: float = 0.6) -> list[Span]:
    """Personal data in ``text`` by start, then kind; offsets count code points.

    Conclusive kinds are kept at any score.  Contextual kinds need
    ``min_score`` and must not lie within a conclusive span.
    """
    found = [Span(k, s, e, _score(text, k, s, e)) for k, s, e in _proposals(text)]
    sure = [x for x in found if x.kind in CONCLUSIVE]
    added = [x for x in found if x.kind in CONTEXTUAL and x.score >= min_score]
    if sure and added:
        added = [x for x in added if not any(s.start <= x.start and x.end <= s.end for s in sure)]
    return sorted(sure + added, key=lambda x: (x.start, KINDS.index(x.kind), x.end))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for s in spans:
        if s.start >= done:
            out += [text[done : s.start], f"<{s.kind.upper()}>"]
        done = max(done, s.end)
    return "".join(out) + text[done:]


_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row: an array of kind, start, end and score.

    Null and empty texts give an empty array.  Repeated rows are all returned,
    null ids too; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [s._asdict() for s in find_spans((t.as_py() or b"").decode("utf-8", "replace"))]
                for t in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, _SPANS)], [id_col, "spans"])

    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, spans array<struct<kind:string,start:int,end:int,score:double>>")


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


@F.pandas_udf(StringType())
def masked(texts: pd.Series) -> pd.Series:
    """Texts with their personal data masked; null stays null."""
    return texts.map(lambda t: None if t is None else mask(t, find_spans(t)))
