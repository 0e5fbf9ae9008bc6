import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import quality

RNG = random.Random(11)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_counts_match_their_definition():
    for _ in range(1500):
        text = "".join(RNG.choices(["a", "b ", "b\n", "é ", "# ", "\r\n", "\x0b", "日 ", " ", "c "], k=RNG.randint(0, 60)))
        assert quality.measure(text.encode())[0] == plain_counts(text), repr(text)


def test_repeats_in_very_long_texts():
    words = [str(i).encode() for i in range(120_000)]
    assert quality.repeated_words(words) == 0
    assert quality.repeated_words(words + words[:7]) == 14


def test_distance_is_a_bounded_metric():
    p, q = np.array([1.0, 0.0]), np.array([0.0, 1.0])
    assert quality.distance(p, p) == 0 and abs(quality.distance(p, q) - 1) < 1e-12


def prose(language, n):
    common = quality.COMMON_WORDS[language].split()
    rare = ["".join(RNG.choices("aeinrst", k=7)) for _ in range(n)]
    return " ".join(RNG.choice(common) if RNG.random() < 0.45 else r for r in rare)


def plain_histograms(text):
    """Shares of the character classes and of the common words, and how many there are of both."""
    chars = Counter()
    for c in text:
        kinds = [c in "abcdefghijklmnopqrstuvwxyz", c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ", c in " \t", c in "\n\r\x0b\x0c", c in ".,;:!?'\"()-", c > "\x7f"]
        if not c.isascii() or not c.isdigit():
            chars[["lower", "upper", "blank", "line end", "punctuation", "beyond ASCII"][kinds.index(True)] if any(kinds) else "symbol"] += 1
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    bare = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub(r"""[.,;:!?'"()-]""", "", lowered)) if w]
    words = Counter(w if w in quality.WORDS else "" for w in bare)
    return [{k: n / sum(h.values()) for k, n in h.items()} for h in (chars, words)], sum(chars.values()), len(bare)


def plain_distance(p, q):
    total = 0
    for k in p.keys() | q.keys():
        a, b = p.get(k, 0), q.get(k, 0)
        total += sum(x * np.log2(2 * x / (a + b)) / 2 for x in (a, b) if x)
    return max(0, total) ** 0.5


def plain_verdicts(rows, least):
    """Whether to keep each text, by counting and comparing one at a time."""
    found = [(lang, plain_counts(t or ""), *plain_histograms(t or "")) for t, lang in rows]
    failed = [c[0] < 10 or 100 * c[4] > 20 * c[0] for _, c, *_ in found]
    sums = {}
    for (lang, counts, shares, *_), bad in zip(found, failed, strict=True):
        if lang is not None and not bad and counts[0] >= 50 and counts[2] <= 0.1 * counts[0]:
            n, *both = sums.setdefault(lang, [0, Counter(), Counter()])
            sums[lang][0] = n + 1
            for total, share in zip(both, shares, strict=True):
                total.update(share)
    references = {lang: [{k: v / n for k, v in h.items()} for h in both] for lang, (n, *both) in sums.items() if n >= least}

    def foreign(chars):
        return chars.get("beyond ASCII", 0) > chars.get("lower", 0) + chars.get("upper", 0)

    out = []
    for (lang, _, shares, n_chars, n_words), bad in zip(found, failed, strict=True):
        enough = n_chars >= 200, n_words >= 50
        each = {k: [plain_distance(*pq) * e for *pq, e in zip(shares, r, enough, strict=True)] for k, r in references.items()}
        a, b = each[lang] if lang in each else min(each.values(), key=sum)
        if lang not in each and foreign(shares[0]) and not any(foreign(r[0]) for r in references.values()):
            a = b = 0
        out.append(not bad and a <= quality.MAX_CHAR_DISTANCE and a + b <= quality.MAX_DISTANCE)
    return out


def check(spark, rows, least=10):
    """Expected verdicts hold, and so do those of the plain version."""
    docs = spark.createDataFrame(rows, "text string, lang string, want boolean").withColumn("quality", F.lit("replaced"))
    got = {(r.text, r.lang): (r.want, r.quality.kept) for r in quality.judged(docs, least=least).collect()}
    for (text, lang, want), plain in zip(rows, plain_verdicts([r[:2] for r in rows], least), strict=True):
        assert got[text, lang] == (want, want) and plain == want, (text, lang)


def test_unusual_texts_are_rejected_and_clean_ones_stay(spark):
    rows = [(prose(lang, 300), lang, True) for lang in ["en", "de", "fr", "es"] * 15]
    rows += [(prose("en", 200), None, True), (" | ".join(prose("en", 200).split()), "en", False)]
    rows += [(prose("en", 200).replace(" ", "$$$ "), "en", False), (None, None, False), ("", "xx", False)]
    rows += [("one two three four five six seven eight nine ten", "en", True), ("too short", "en", False)]
    check(spark, [*rows, ("spam and eggs are sold here today " * 20, "en", False)])


def test_odd_labels_save_no_junk(spark):
    def junk():
        return " ".join("".join(RNG.choices("QXZ#", k=6)) for _ in range(150))

    rows = [(prose("en", 300), "en", True) for _ in range(12)]
    rows += [(junk(), lang, False) for lang in ("en", "en", None, "zz", "zz", "yy")]
    check(spark, rows)


def test_clean_texts_of_any_script_stay(spark):
    def text(letters):
        return " ".join("".join(RNG.choices(letters, k=RNG.randint(2, 9))) for _ in range(200)) + "."

    greek, russian = "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщыэюя"
    english = [(prose("en", 300), "en", True) for _ in range(10)]
    check(spark, [*english, (text(greek), "el", True), (text(greek), None, True), (text(russian), "ru", True)])
    rows = [*english, *((text(russian), "ru", True) for _ in range(10)), (text(russian).replace(" ", "$$$$$$ "), "ru", False)]
    check(spark, [*rows, (text(greek), "el", True)])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.judged(docs).count() == 0
