"""Corpus queries against a plain-Python statement of the same rules."""

import math
from collections import Counter

import pytest

from quarry.plans import corpus as Q
from tests import brute_corpus as B
from tests.conftest import data_dir

SCALES = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    d = data_dir(request.param)
    return d, B.corpus(f"{d}/text_files.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_tokens(spark, scale):
    d, corp = scale
    assert _rows(Q.split_tokens(spark, d)) == sorted(B.split_tokens(corp))


def test_word_count_per_file_sums_to_corpus(spark, scale):
    d, corp = scale
    per = Q.word_count_per_file(spark, d)
    expected = sorted((p, w, c) for p, cnt in B.per_file_counts(corp).items() for w, c in cnt.items())
    assert _rows(per) == expected
    total = Counter()
    for p, w, c in expected:
        total[w] += c
    assert total == B.word_counts(corp)


def test_corpus_word_count(spark, scale):
    d, corp = scale
    got = dict(_rows(Q.corpus_word_count(spark, d)))
    assert got == dict(B.word_counts(corp))
    assert 0 not in got.values()


def test_top_words(spark, scale):
    d, corp = scale
    assert _rows(Q.top_words(spark, d)) == B.top_words(corp)


def test_word_count_folded(spark, scale):
    d, corp = scale
    assert dict(_rows(Q.word_count_folded(spark, d))) == dict(B.folded_counts(corp))


def test_corpus_summary(spark, scale):
    d, corp = scale
    (row,) = Q.corpus_summary(spark, d).collect()
    wc = B.word_counts(corp)
    all_files = B.files(f"{d}/text_files.parquet")
    assert tuple(row) == (
        len(corp),
        sum(len(l) for l in corp.values()),
        sum(wc.values()),
        wc.get("", 0),
        len(wc),
        sum(1 for p, _ in all_files if B.hidden(p)),
    )


def test_document_frequency_and_index(spark, scale):
    d, corp = scale
    per = B.per_file_counts(corp)
    df = Counter()
    paths = {}
    for p, c in per.items():
        for w in c:
            if w:
                df[w] += 1
                paths.setdefault(w, []).append(p)
    wc = B.word_counts(corp)
    got = {w: (f, c) for w, f, c in Q.word_document_frequency(spark, d).collect()}
    assert got == {w: (df[w], wc[w]) for w in df}
    idx = {w: (tuple(p), c) for w, p, c in Q.inverted_index(spark, d).collect()}
    assert idx == {w: (tuple(sorted(ps, key=lambda s: s.encode())), wc[w]) for w, ps in paths.items()}


def test_tfidf_top_terms(spark, scale):
    d, corp = scale
    got = sorted((p, r, w, round(s, 12)) for p, r, w, s in Q.tfidf_top_terms(spark, d).collect())
    exp = sorted((p, r, w, round(s, 12)) for p, r, w, s in B.tfidf(corp))
    assert [g[:3] for g in got] == [e[:3] for e in exp]
    assert all(math.isclose(g[3], e[3], abs_tol=1e-12) for g, e in zip(got, exp))


def test_bigrams(spark, scale):
    d, corp = scale
    got = {(a, b): c for a, b, c in Q.bigram_count(spark, d).collect()}
    assert got == dict(B.bigrams(corp))
    assert sum(got.values()) == sum(max(len(B.tokens_of(l)) - 1, 0) for ls in corp.values() for l in ls)


def test_text_file_stats(spark, scale):
    d, _ = scale
    assert _rows(Q.text_file_stats(spark, d)) == sorted(B.file_stats(f"{d}/text_files.parquet"))


def test_invalid_utf8_lines(spark, scale):
    d, _ = scale
    assert _rows(Q.invalid_utf8_lines(spark, d)) == sorted(B.invalid_lines(f"{d}/text_files.parquet"))


def test_repeated_lines(spark, scale):
    d, corp = scale
    assert _rows(Q.repeated_lines(spark, d)) == sorted(B.repeated(corp))


def test_word_length_histogram(spark, scale):
    d, corp = scale
    exp = Counter()
    for w, c in B.word_counts(corp).items():
        exp[len(w)] += c
    assert dict(_rows(Q.word_length_histogram(spark, d))) == dict(exp)


def test_approx_distinct_words(spark, scale):
    d, corp = scale
    got = {r[0]: r[1] for r in Q.approx_distinct_words(spark, d).collect()}
    per = B.per_file_counts(corp)
    for p, c in per.items():
        if c:
            assert abs(got[p] - len(c)) <= 0.05 * len(c)
    exact = len(B.word_counts(corp))
    assert abs(got[None] - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, scale):
    d, corp = scale
    wc = B.word_counts(corp)
    total = sum(wc.values())
    got = {r[0]: r[1] for r in Q.approx_top_words(spark, d).collect()}
    for w, c in wc.items():
        if c >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert wc[w] >= 0.0005 * total
        assert wc[w] <= est <= wc[w] + 0.0005 * total
