"""Column functions on small hand-built rows, odd ones included."""

import gzip
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import accesslog as L
from quarry.functions import text as T
from quarry.sources.text import file_lines

TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\t", ["a\tb\t"]),
    ("A a a,", ["A", "a", "a,"]),
    ("数据 数据", ["数据", "数据"]),
    (None, None),
]


def test_split_words(spark):
    df = spark.createDataFrame([(c,) for c, _ in TOKEN_CASES], "line string")
    got = [r[0] for r in df.select(T.split_words(F.col("line"))).collect()]
    assert got == [t for _, t in TOKEN_CASES]


def test_file_lines_rules(spark):
    # Made-up file contents covering every line-end and decoding rule.
    files = [
        ("/c/crlf.txt", b"one\r\ntwo\rthree\nfour"),
        ("/c/bom.txt", b"\xef\xbb\xbfhead\n\n"),
        ("/c/bad.txt", b"ok\xff\xfe\xc0\xafend\n"),
        ("/c/empty.txt", b""),
        ("/c/nl.txt", b"\n"),
        ("/c/z.txt.gz", gzip.compress(b"gz 1\r\ngz 2\n")),
        ("/c/.hidden", b"x\n"),
        ("/c/_SUCCESS", b""),
    ]
    df = spark.createDataFrame(files, "path string, content binary")
    got = sorted(tuple(r) for r in file_lines(df).collect())
    assert got == sorted([
        ("/c/crlf.txt", 1, "one"), ("/c/crlf.txt", 2, "two"), ("/c/crlf.txt", 3, "three"),
        ("/c/crlf.txt", 4, "four"), ("/c/bom.txt", 1, "head"), ("/c/bom.txt", 2, ""),
        ("/c/bad.txt", 1, "ok����end"), ("/c/nl.txt", 1, ""),
        ("/c/z.txt.gz", 1, "gz 1"), ("/c/z.txt.gz", 2, "gz 2"),
    ])


# Made-up access-log lines (documentation address ranges), odd ones included.
PARSE_CASES = [
    ("192.0.2.10 GET /home.html 2048 0.125", ["192.0.2.10", "GET", "/home.html", "2048", "0.125"]),
    ("198.51.100.7 POST /api/items?id=3&v=a%20b 0 12", ["198.51.100.7", "POST", "/api/items?id=3&v=a%20b", "0", "12"]),
    ("2001:db8::1 GET / 10 .5", ["2001:db8::1", "GET", "/", "10", ".5"]),
    ("::ffff:192.0.2.1 GET /m 1 2", ["::ffff:192.0.2.1", "GET", "/m", "1", "2"]),
    ("pre 192.0.2.10 get /a -1.5 +2 post", ["192.0.2.10", "get", "/a", "-1.5", "+2"]),
    ("192.0.2.10 GET /a 10 1e3", ["192.0.2.10", "GET", "/a", "10", "1"]),
    ("192.0.2.10 GET /a - 0.1", None),
    ("192.0.2.10  GET /a 1 2", None),
    ("999.0.2.10 GET /a 1 2", None),
    ("192.0.2.10 M-SEARCH /a 1 2", None),
    ("192.0.2.10 GET a 1 2", None),
    ("192.0.2.10 GET /a 1", None),
    ("", None),
    (None, None),
    ("2026-03-03T14:10:07.537Z 10.100.0.64 POST /login 15514 0.019\r", ["10.100.0.64", "POST", "/login", "15514", "0.019"]),
]


def _parse(spark, messages):
    df = spark.createDataFrame([(m,) for m in messages], "m string")
    rows = df.select(L.parse_access_log(F.col("m")).alias("p")).collect()
    return [None if r.p.clientIP is None else list(r.p) for r in rows]


def test_parse_access_log(spark):
    assert _parse(spark, [m for m, _ in PARSE_CASES]) == [c for _, c in PARSE_CASES]


def test_single_field_extraction_agrees(spark):
    df = spark.createDataFrame([(m,) for m, _ in PARSE_CASES], "m string")
    rows = df.select(*[L.extract_field(F.col("m"), f) for f in L.FIELDS]).collect()
    assert [None if r[0] is None else list(r) for r in rows] == [c for _, c in PARSE_CASES]


octet = st.integers(0, 255).map(str)
ipv4 = st.tuples(octet, octet, octet, octet).map(".".join)
word = st.text("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_", min_size=1, max_size=8)
path = st.text("abcxyz0123456789._~-/%", max_size=12).map(lambda s: "/" + s)
number = st.one_of(st.integers(-10**6, 10**6).map(str), st.decimals(0, 1000, places=3).map(str))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(ipv4, word, path, number, number), min_size=1, max_size=20))
def test_rendered_lines_parse_back(spark, fields):
    lines = [" ".join(f) for f in fields]
    assert _parse(spark, lines) == [list(f) for f in fields]


def test_address_search_passes_over_clock_times():
    # Made-up lines.  The time must be refused without trying the address patterns on it.
    time = "2026-03-02T00:00:03.491Z "
    assert not [i for i in range(len(time)) if re.compile(f"{L.IPV6_AHEAD}|{L.IPV4_AHEAD}").match(time, i)]
    plain = re.compile(L.expand(L.ACCESS_LOG)[0])
    for address in ("10.1.2.3", "fd00::1", "::", "::ffff:10.0.0.1", "1:2:3:4:5:6:7.8.9.10", "a:b:c:d:e:f:1:2"):
        for line in (f"{time}{address} GET /a?b=c 10 .5", f"x{address} GET /a 1 2", f"{address}, {address} GET /a 1 2"):
            found = re.search(L.ACCESS_LOG_REGEX, line)
            assert found and found.groups() == plain.search(line).groups()


def test_event_time(spark):
    df = spark.createDataFrame(
        [("2026-03-03T14:10:07.537Z x",), ("2026-02-30T00:00:00.000Z x",), ("x 2026-03-03T14:10:07.537Z ",), ("2026-03-03T14:10:07.537Z",)],
        "m string",
    )
    got = [r[0] for r in df.select(F.date_format(L.event_time(F.col("m")), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == ["2026-03-03 14:10:07.537", None, None, None]


def test_fold_words():
    assert T.fold_line_words("Hello,  World!\tdon't (Café) café e-mail ...") == [
        "hello", "world", "don't", "café", "café", "e-mail",
    ]


def test_jdbc_range_count():
    from quarry.sources.jdbc import range_count

    assert range_count(0, 1000) == 1
    assert range_count(1, 1000) == 1
    assert range_count(1000, 1000) == 1
    assert range_count(1001, 1000) == 2
    assert range_count(2410, 100_000) == 1


def test_read_text_tree_paths_and_rules(spark, workdir):
    import os

    from quarry.sources.text import read_text_tree

    # Made-up files whose names hold characters that URIs escape.
    files = {
        "/a b/x+y%z.txt": b"one\r\ntwo",
        "/données/数据.txt": "﻿bom\n".encode(),
        "/c/z.txt.gz": gzip.compress(b"g1\ng2\n"),
        "/c/_tmp": b"skip\n",
        "/c/.hidden": b"skip\n",
        "/c/empty": b"",
    }
    for rel, data in files.items():
        path = workdir + rel
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    got = sorted(tuple(r) for r in read_text_tree(spark, workdir).collect())
    assert got == sorted([
        ("/a b/x+y%z.txt", "one"), ("/a b/x+y%z.txt", "two"), ("/données/数据.txt", "bom"),
        ("/c/z.txt.gz", "g1"), ("/c/z.txt.gz", "g2"),
    ])


def test_fold_words_matches_python_helper(spark):
    # Made-up lines: ASCII and non-ASCII, odd white space and punctuation.
    lines = ["Hello,  World!\tdon't", "  (x) ...  ", "", "Café café ÉTÉ", "a b c", "--", "A1 b2\x0bC3", None]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [r[0] for r in df.select(T.fold_words(F.col("line"))).collect()]
    assert got == [T.fold_line_words(l) for l in lines]


def test_document_keys_and_envelope(spark):
    import pytest

    from quarry.operators import events as E

    rows = spark.createDataFrame([(1, "a"), (None, "b")], "ID bigint, Msg string")
    env = E.envelope(rows, source_type="jdbc")
    assert env.columns[:2] == ["id", "msg"] and {"@timestamp", "@version", "type"} <= set(env.columns)
    keyed = E.address(env, "test-1-11", "form", "doc-%{id}", on_missing="literal")
    assert sorted(r._id for r in keyed.collect()) == ["doc-%{id}", "doc-1"]
    with pytest.raises(Exception):
        E.address(env, "test-1-11", "form", "%{id}", on_missing="error").collect()
    # A field the rows do not have at all stays literal too.
    assert {r._id for r in E.address(env, "i", "t", "%{nope}", on_missing="literal").collect()} == {"%{nope}"}
