"""Queries whose output is shaped by their purpose, checked by properties."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from quarry.plans import access_log as A
from quarry.plans import corpus as C
from tests import brute_corpus as B
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def d(request):
    return data_dir(request.param)


def test_log_templates_cover_every_delivery(spark, d):
    rows = A.log_template_mining(spark, d).collect()
    # a line delivered again is still one line
    total = pq.read_table(f"{d}/log_lines.parquet", columns=["path", "byte_offset"]).group_by(["path", "byte_offset"]).aggregate([]).num_rows
    assert sum(r.lines for r in rows) == total
    assert len({r.template for r in rows}) == len(rows)
    # Lines that differ only in variable parts share a template.
    assert len(rows) < total


def test_client_clusters_assign_each_client_once(spark, d):
    rows = A.client_clusters(spark, d).collect()
    clients = [r.clientIP for r in rows]
    assert len(clients) == len(set(clients))
    assert set(clients) == {r.clientIP for r in A.traffic_by_client(spark, d).collect()}
    assert {r.cluster for r in rows} <= {0, 1, 2}


def test_word_embeddings_vocabulary(spark, d):
    corp = B.corpus(f"{d}/text_files.parquet")
    counts = Counter(t for ls in corp.values() for l in ls for t in B.tokens_of(l) if t != "")
    rows = C.word_embeddings(spark, d).collect()
    assert {r.word for r in rows} == {w for w, c in counts.items() if c >= 5}
    assert all(len(r.vector) == 32 for r in rows)


def test_partition_profile_totals(spark, d):
    corp = B.corpus(f"{d}/text_files.parquet")
    rows = C.partition_profile(spark, d).collect()
    per_stage = Counter()
    for r in rows:
        per_stage[r.stage] += r.rows
    assert per_stage["input"] == sum(len(ls) for ls in corp.values())
    assert per_stage["result"] == len(B.word_counts(corp))
