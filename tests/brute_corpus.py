"""Plain-Python statement of the corpus reading and counting rules, used to
check the Spark queries row for row on small tables."""

from __future__ import annotations

import gzip
import math
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

_BREAK = re.compile(r"\r\n|\r|\n")


def hidden(path: str) -> bool:
    return path.rsplit("/", 1)[-1][:1] in (".", "_")


def raw_bytes(path: str, content: bytes) -> bytes:
    if path.endswith(".gz"):
        try:
            return gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            return zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(content)
    return content


def text_of(path: str, content: bytes) -> str:
    text = raw_bytes(path, content).decode("utf-8", "replace")
    return text[1:] if text.startswith("﻿") else text


def lines_of(text: str) -> list[str]:
    if text == "":
        return []
    parts = _BREAK.split(text)
    if text.endswith(("\n", "\r")):
        parts = parts[:-1]
    return parts


def tokens_of(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def files(table_path: str) -> list[tuple[str, bytes]]:
    rows = pq.read_table(table_path, columns=["path", "content"]).to_pylist()
    return [(r["path"], r["content"]) for r in rows]


def corpus(table_path: str) -> dict[str, list[str]]:
    """path -> lines, for every readable file."""
    return {p: lines_of(text_of(p, c)) for p, c in files(table_path) if not hidden(p)}


def word_counts(corp) -> Counter:
    c = Counter()
    for lines in corp.values():
        for line in lines:
            c.update(tokens_of(line))
    return c


def per_file_counts(corp) -> dict[str, Counter]:
    out = {}
    for p, lines in corp.items():
        c = Counter()
        for line in lines:
            c.update(tokens_of(line))
        out[p] = c
    return out


def split_tokens(corp):
    return [(p, n, i, t) for p, lines in corp.items() for n, l in enumerate(lines, 1)
            for i, t in enumerate(tokens_of(l), 1)]


def top_words(corp, n=100):
    ranked = sorted(word_counts(corp).items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:n]
    return [(i, w, c) for i, (w, c) in enumerate(ranked, 1)]


def tfidf(corp, k=10):
    per = {p: Counter({w: c for w, c in cnt.items() if w != ""}) for p, cnt in per_file_counts(corp).items()}
    per = {p: c for p, c in per.items() if c}
    n = len(per)
    df = Counter(w for c in per.values() for w in c)
    out = []
    for p, c in per.items():
        total = sum(c.values())
        scored = sorted(((cnt / total * math.log(n / df[w]), w) for w, cnt in c.items()),
                        key=lambda sw: (-sw[0], sw[1].encode("utf-8")))
        out += [(p, r, w, s) for r, (s, w) in enumerate(scored[:k], 1)]
    return out


WS = re.compile("[\t\n\x0b\x0c\r \x85\xa0  -     　]+")


def fold(word: str) -> str:
    w = unicodedata.normalize("NFC", word).lower()
    is_ln = lambda ch: unicodedata.category(ch)[0] in "LN"
    i, j = 0, len(w)
    while i < j and not is_ln(w[i]):
        i += 1
    while j > i and not is_ln(w[j - 1]):
        j -= 1
    return w[i:j]


def folded_counts(corp) -> Counter:
    c = Counter()
    for lines in corp.values():
        for line in lines:
            for piece in WS.split(line):
                if piece:
                    f = fold(piece)
                    if f:
                        c[f] += 1
    return c


def file_stats(table_path: str):
    out = []
    for p, content in files(table_path):
        if hidden(p):
            continue
        data = raw_bytes(p, content)
        bom = data.startswith(b"\xef\xbb\xbf")
        try:
            data.decode("utf-8")
            invalid = False
        except UnicodeDecodeError:
            invalid = True
        text = text_of(p, content)
        crlf = len(re.findall("\r\n", text))
        cr = len(re.findall("\r(?!\n)", text))
        lf = len(re.findall("(?<!\r)\n", text))
        kinds = [k for k, n in (("CRLF", crlf), ("CR", cr), ("LF", lf)) if n]
        ending = "none" if not kinds else ("mixed" if len(kinds) > 1 else kinds[0])
        lines = lines_of(text)
        out.append((p, p.endswith(".gz"), bom, ending, len(lines), sum(len(tokens_of(l)) for l in lines),
                    invalid, max((len(l) for l in lines), default=0)))
    return out


def invalid_lines(table_path: str):
    out = []
    for p, content in files(table_path):
        if hidden(p):
            continue
        data = raw_bytes(p, content)
        if data.startswith(b"\xef\xbb\xbf"):
            data = data[3:]
        if not data:
            continue
        parts = re.split(rb"\r\n|\r|\n", data)
        if data.endswith((b"\n", b"\r")):
            parts = parts[:-1]
        for n, raw in enumerate(parts, 1):
            try:
                raw.decode("utf-8")
            except UnicodeDecodeError:
                out.append((p, n, raw.decode("utf-8", "replace")))
    return out


def repeated(corp):
    occ, where = Counter(), defaultdict(set)
    for p, lines in corp.items():
        for l in lines:
            if WS.sub("", l) == "":
                continue
            occ[l] += 1
            where[l].add(p)
    return [(v, n, len(where[v])) for v, n in occ.items() if n >= 2]


def bigrams(corp) -> Counter:
    c = Counter()
    for lines in corp.values():
        for l in lines:
            t = tokens_of(l)
            c.update(zip(t, t[1:]))
    return c
