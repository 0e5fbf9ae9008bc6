"""Approximate, sampled and model-based log queries against exact values
computed from the same requests (DuckDB for the request set, Python on top)."""

import datetime
import ipaddress
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.plans import access_log as A
from tests.compare import duck
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def reqs(request):
    d = data_dir(request.param)
    con = duck(d)
    rows = con.sql(A.REQUESTS_CTE_SQL + """
        SELECT clientIP, method, req_path, bytes_num, duration_num, event_time, path, byte_offset, host
        FROM reqs""").fetchall()
    lines = con.sql("SELECT DISTINCT path, byte_offset, host FROM log_lines").fetchall()
    return d, rows, lines


def _nearest(sorted_vals, p):
    return sorted_vals[max(math.ceil(p * len(sorted_vals) / 100), 1) - 1]


def test_approx_latency_percentiles(spark, reqs):
    d, rows, _ = reqs
    by_path = defaultdict(list)
    for r in rows:
        by_path[r[2]].append(r[4])
    got = {r.path: r for r in A.approx_latency_percentiles(spark, d).collect()}
    assert set(got) == set(by_path)
    for path, vals in by_path.items():
        vals.sort()
        n = len(vals)
        assert got[path].requests == n
        for p in (50, 95, 99):
            est = getattr(got[path], f"p{p}")
            k = max(math.ceil(p * n / 100), 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (path, p, est)
            assert min(abs(rk - k) for rk in ranks) <= 0.01 * n
            if n <= 100:
                assert est == _nearest(vals, p)


def test_approx_distinct_clients(spark, reqs):
    d, rows, _ = reqs
    timed = [r for r in rows if r[5] is not None]
    per_hour = defaultdict(set)
    for r in timed:
        per_hour[r[5].replace(minute=0, second=0, microsecond=0)].add(r[0])
    got = A.approx_distinct_clients(spark, d).collect()
    overall = [g for g in got if g.hour is None]
    assert len(overall) == 1 and overall[0].requests == len(timed)
    exact_all = len({r[0] for r in timed})
    assert abs(overall[0].est - exact_all) <= 0.05 * exact_all
    hours = {g.hour.replace(tzinfo=None): g for g in got if g.hour is not None}
    assert len(hours) == len(per_hour)
    for h, clients in per_hour.items():
        g = hours[h.astimezone(datetime.timezone.utc).replace(tzinfo=None)]
        assert abs(g.est - len(clients)) <= 0.05 * len(clients)


def test_approx_top_clients(spark, reqs):
    d, rows, _ = reqs
    c = Counter(r[0] for r in rows)
    n = len(rows)
    got = dict((r.clientIP, r.est) for r in A.approx_top_clients(spark, d).collect())
    for client, cnt in c.items():
        if cnt >= 0.01 * n:
            assert client in got
    for client, est in got.items():
        assert c[client] >= 0.005 * n
        assert c[client] <= est <= c[client] + 0.005 * n
    top = c.most_common(1)[0][0]
    assert top in got


def test_sample_log_lines(spark, reqs):
    d, _, lines = reqs
    a = A.sample_log_lines(spark, d, 0.01, 7).collect()
    b = A.sample_log_lines(spark, d, 0.01, 7).collect()
    assert sorted(a) == sorted(b)
    keys = [(r.path, r.byte_offset) for r in a]
    assert len(keys) == len(set(keys))
    universe = {(p, o) for p, o, _ in lines}
    assert set(keys) <= universe
    per_host = Counter()
    first_host = {}
    for p, o, h in sorted(lines):
        first_host.setdefault((p, o), h)
    for p, o in universe:
        per_host[first_host[(p, o)]] += 0
    hosts = Counter(r.host for r in a)
    distinct_per_host = Counter()
    for r in A.log_dedupe(spark, d).select("host").collect():
        distinct_per_host[r.host] += 1
    for h, n in distinct_per_host.items():
        assert abs(hosts[h] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_duration_regression(spark, reqs):
    d, rows, _ = reqs
    use = [r for r in rows if r[3] is not None and r[3] >= 0]
    methods = sorted({r[1] for r in use} - {"GET"})
    X = np.array([[1.0, math.log1p(r[3])] + [1.0 if r[1] == m else 0.0 for m in methods] for r in use])
    y = np.array([r[4] for r in use])
    want = dict(zip(["intercept", "log1p_bytes"] + [f"method={m}" for m in methods], np.linalg.lstsq(X, y, rcond=None)[0]))
    got = {r.feature: r.coefficient for r in A.duration_regression(spark, d).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k]))


def test_request_transition_rank(spark, reqs):
    d, rows, _ = reqs
    timed = [r for r in rows if r[5] is not None]
    per_client = defaultdict(list)
    for r in timed:
        per_client[r[0]].append((r[5], r[6], r[7], r[2]))
    edges = Counter()
    for seq in per_client.values():
        seq.sort(key=lambda t: (t[0], t[1].encode(), t[2]))
        for a, b in zip(seq, seq[1:]):
            edges[(a[3], b[3])] += 1
    nodes = sorted({r[2] for r in timed})
    idx = {n: i for i, n in enumerate(nodes)}
    out = Counter()
    for (s, _), w in edges.items():
        out[s] += w
    n = len(nodes)
    M = np.zeros((n, n))
    for (s, t), w in edges.items():
        M[idx[t], idx[s]] += w / out[s]
    dangling = np.array([1.0 if nodes[i] not in out else 0.0 for i in range(n)])
    r = np.full(n, 1 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (M @ r + (dangling @ r) / n)
    got = {row.path: row.rank for row in A.request_transition_rank(spark, d).collect()}
    assert abs(sum(got.values()) - 1) < 1e-6
    assert set(got) == set(nodes)
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-7


def canonical_address(text):
    """The standard library's text of an address, which reads no octets with leading zeros."""
    head, colon, tail = text.rpartition(":")
    if "." in tail:
        tail = ".".join(str(int(octet)) for octet in tail.split("."))
    address = ipaddress.ip_address(head + colon + tail)
    address = getattr(address, "ipv4_mapped", None) or address
    return address.compressed, f"ipv{address.version}"


def test_client_address_canonical(spark, reqs):
    d, rows, _ = reqs
    req = Counter()
    spell = defaultdict(set)
    fam = {}
    for r in rows:
        canon, family = canonical_address(r[0])
        req[canon] += 1
        spell[canon].add(r[0])
        fam[canon] = family
    got = {r.client: (r.family, r.requests, r.spellings) for r in A.client_address_canonical(spark, d).collect()}
    assert got == {c: (fam[c], req[c], len(spell[c])) for c in req}
