import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import ngram_lm
from quarry.llm.elias_fano import EliasFano


@pytest.mark.parametrize("top", [5, 3000, 1 << 40, (1 << 64) - 1])
def test_elias_fano_matches_binary_search(top):
    rng = random.Random(top)
    for n in (0, 1, 2, 700):
        values = np.array(sorted(rng.randint(0, top) for _ in range(n)), np.uint64)
        coded = EliasFano.build(values)
        coded = EliasFano(n, *coded.buffers())
        assert (coded[np.arange(n)] == values).all()
        asked = np.array([rng.randint(0, top) for _ in range(300)] + values.tolist() + [0, top], np.uint64)
        at, found = coded.successor(asked)
        assert (at == np.searchsorted(values, asked)).all()
        assert (found == np.isin(asked, values)).all()


def plain_scores(rows):
    """The model's formula over plain counters."""
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for k, (_, t, _) in enumerate(rows)}
    words, pairs = Counter(), Counter()
    for k, (_, _, training) in enumerate(rows):
        if training:
            words.update(tokens[k])
            pairs.update(zip(["\t", *tokens[k]], tokens[k], strict=False))
    n, v, m = sum(words.values()), len(words), ngram_lm.PRIOR
    contexts = words | {"\t": words["\n"]}
    own = lambda w: (words[w] + 1) / (n + v + 1)
    for k, (i, _, training) in enumerate(rows):
        mine = tokens[k]
        model = sum(
            math.log10((pairs[u, w] + m * own(w)) / (contexts.get(u, 0) + m)) for u, w in zip(["\t", *mine], mine, strict=False)
        )
        yield i, training, len(mine), sum(words[w] > 0 for w in mine), n, sum(math.log10(own(w)) for w in mine), model


@pytest.mark.parametrize("shard_tokens", [10**9, 700])
def test_scores_match_plain_counting(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(ngram_lm, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(ngram_lm, "CHUNK_DOCS", 90)
    monkeypatch.setattr(ngram_lm, "HOT_SHARE", 0.05)
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "é", *(f"w{i}" for i in range(200))]
    weights = [200, 5, 80, 30, *(1 + 50 // (i + 1) for i in range(200))]
    rows = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 60))), i % 7 != 2) for i in range(500)]
    rows += [(900, None, True), (901, "", False), (None, "the of", True), (902, "same same " * 3000, True), (1, rows[1][1], True)]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, training boolean, score double")
    got = ngram_lm.language_scores(docs, F.col("training")).collect()
    order = lambda r: (r[0] or -1, r[2], round(r[6], 3))
    rows = [(r.doc_id, r.training, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got]
    want = sorted(plain_scores([(r.doc_id, r.text, r.training) for r in docs.collect()]), key=order)
    for a, b in zip(sorted(rows, key=order), want, strict=True):
        assert a[:5] == b[:5]
        assert abs(a[5] - b[5]) < 1e-6 * (1 + abs(b[5]))
        assert abs(a[6] - b[6]) <= a[2] * ngram_lm.STEP


def test_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = ngram_lm.language_scores(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert ngram_lm.language_scores(docs.limit(0), F.lit(True)).count() == 0
