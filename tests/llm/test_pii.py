import random
import re

import pytest

from quarry.llm import pii

# All personal data below is made up for the test.
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(d):
    total = 0
    for i, c in enumerate(reversed(d)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text):
    """The patterns applied as they are written."""
    out = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and plain_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((m.start(), rank, kind, m.end()))
    return [(k, s, e) for s, _, k, e in sorted(out)]


def test_conclusive_spans_match_the_plain_patterns():
    rng = random.Random(4)
    pieces = ["a@b.c", "@", ".", "_x", "4111 1111 1111 1111", "4111-1111", "1.2.3.4", "256.1.1.1", "+1 (555) 010-9999",
              "+", "é", " ", "-", "0", "12", "..", "a@b", "\n", "(", "x1@y-2.z.q", "007.08.9.255", "%", "5"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        got = [(s.kind, s.start, s.end) for s in pii.find_spans(text) if s.kind in pii.CONCLUSIVE]
        assert got == plain_spans(text), text


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("pay to DE89 3704 0044 0532 0130 00 today", ["iban"]),
        ("pay to DE88 3704 0044 0532 0130 00 today", []),
        ("her social security number 123-45-6789", ["ssn"]),
        ("part 123-45-6789 fits", []),
        ("call (555) 010-9999 now", ["local_phone"]),
        ("order (555) 010-9999 now", []),
    ],
)
def test_context_and_checksums_decide_the_other_kinds(text, kinds):
    assert [s.kind for s in pii.find_spans(text)] == kinds


@pytest.mark.parametrize("number", ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00"])
@pytest.mark.parametrize("after", ["", " BIC CAIXESBB", " CAIXESBB", " 12", " EUR 2500", " AT61 1904 3002 3457 3201"])
def test_account_numbers_end_where_their_country_says(number, after):
    spans = pii.find_spans(f"XY12 3456 7890 {number}{after}")
    assert [(s.kind, s.start, s.end) for s in spans if s.kind == "iban"][0] == ("iban", 15, 15 + len(number))
    assert sum(s.kind == "iban" for s in spans) == 1 + after.startswith(" AT61")


def test_long_runs_take_linear_time():
    for text in ("7" * 400_000, "a" * 400_000 + "@", "1." * 200_000, "+" + "(" * 400_000, "@" * 400_000, "A1" * 200_000):
        pii.find_spans(text)


def test_rows_and_masking(spark):
    rows = [(1, "mail é a@b.co or 10.0.0.1", "x"), (2, None, "y"), (3, "", None), (None, "a@b.co", "z"), (1, "none", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = pii.personal_data(docs).select("doc_id", pii.joined_spans("spans").alias("s")).collect()
    assert sorted((r.doc_id or 0, r.s) for r in got) == [
        (0, "email:0:6"), (1, ""), (1, "email:7:13,ip:17:25"), (2, ""), (3, ""),
    ]
    texts = [r[0] for r in docs.select(pii.masked("text")).collect()]
    assert texts == ["mail é <EMAIL> or <IP>", None, "", "<EMAIL>", "none"]
    assert pii.personal_data(docs.limit(0)).count() == 0
