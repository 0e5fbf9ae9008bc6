"""Heavy networks, step funnels, stored percentiles and client addresses against plain Python."""

import ipaddress
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from quarry.operators.funnel import followed_steps
from quarry.operators.networks import heavy_networks
from quarry.sinks.latency import HourlyLatency

START = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)


def spellings(rng, number):
    """Made-up ways to write an IPv6 address."""
    address = ipaddress.IPv6Address(number)
    tail = ipaddress.IPv4Address(number % 2**32)
    return rng.choice([address.compressed, address.exploded.upper(), f"{address.exploded[:30]}{tail}"])


def slow_heavy_networks(clients, one_in):
    total, found = len(clients), set()
    left = Counter(ipaddress.ip_address(c) for c in clients)
    everything = dict(left)
    for length in range(128, -1, -1):
        inside, whole = Counter(), Counter()
        for table, sums in ((left, inside), (everything, whole)):
            for address, n in table.items():
                if length <= address.max_prefixlen:
                    sums[ipaddress.ip_network((address, length), strict=False)] += n
        for network, n in inside.items():
            if n * one_in >= total and n:
                found.add((str(network), f"ipv{network.version}", whole[network], n))
                for address in [a for a in left if a in network]:
                    del left[address]
    return found


def test_heavy_networks_match_counting_from_the_longest_prefix(spark):
    rng = random.Random(5)
    hosts = ["10.0.0.%d" % rng.randrange(256) for _ in range(300)] + ["10.%d.%d.1" % (rng.randrange(9), rng.randrange(99)) for _ in range(200)]
    hosts += ["10.9.8.7"] * 200 + [f"2001:db8:{rng.randrange(4):x}::{rng.randrange(30):x}" for _ in range(150)] + ["9.9.9.9"] * 3
    for clients in (hosts, hosts[:40], ["::1"], []):
        for one_in in (100, 7):
            got = heavy_networks(spark.createDataFrame([(c,) for c in clients], "clientIP string"), one_in)
            assert {tuple(r) for r in got.collect()} == slow_heavy_networks(clients, one_in)


def test_funnel_matches_following_every_request(spark):
    rng = random.Random(7)
    rows = [
        ("f", i, rng.choice("aab"), START + timedelta(seconds=rng.randrange(0, 20000, 20)), rng.choice(["in", "cart", "order", "pay", "other"]))
        for i in range(500)
    ]
    steps = ["in", "cart", "order", "pay"]
    span = timedelta(minutes=10)

    def slow(row):
        reached, ends = {row[3]}, []
        for step in steps[1:]:
            reached = {r[3] for r in rows if r[2] == row[2] and r[4] == step and any(t < r[3] <= t + span for t in reached)}
            ends.append(min(reached, default=None))
        return row[1], row[2], row[3], *ends

    table = spark.createDataFrame(rows, "path string, byte_offset long, clientIP string, event_time timestamp, req_path string")
    got = followed_steps(table, {s: F.col("req_path") == s for s in steps}, minutes=10)
    assert got.columns == ["path", "byte_offset", "clientIP", "in_at", "cart_at", "order_at", "pay_at"]
    seconds = [F.unix_seconds(c) for c in got.columns[3:]]
    plain = lambda t: t and round(t.timestamp())
    want = {(i, client, *map(plain, times)) for i, client, *times in (slow(r) for r in rows if r[4] == "in")}
    assert {tuple(r) for r in got.select("byte_offset", "clientIP", *seconds).collect()} == want


def test_stored_percentiles_of_any_span(spark, workdir):
    rng = random.Random(9)
    rows = [(rng.choice("aaaab"), START + timedelta(seconds=rng.randrange(40 * 3600)), round(rng.expovariate(1), 2)) for _ in range(6000)]
    table = spark.createDataFrame(rows, "req_path string, event_time timestamp, duration_num double")
    late = F.xxhash64("event_time") % 3 == 0
    HourlyLatency(spark, workdir).add(table.where(~late), 0)
    HourlyLatency(spark, workdir).add(table.where(late), 1)
    assert not HourlyLatency(spark, workdir).add(table, 1)
    for hours in (1, 24):
        got = HourlyLatency(spark, workdir).percentiles(hours).select("path", F.unix_seconds("hour"), "requests", "p50", "p95", "p99").collect()
        assert len(got) == len({(p, t.replace(minute=0, second=0)) for p, t, _ in rows})
        for path, hour, n, *quantiles in got:
            values = sorted(d for p, t, d in rows if p == path and hour - 3600 * (hours - 1) <= t.timestamp() < hour + 3600)
            assert n == len(values)
            for q, value in zip((50, 95, 99), quantiles, strict=True):
                slack = 0 if n < 100 else 0.01 * n
                rank = -(-q * n // 100)
                below = sum(v < value for v in values)
                assert value in values and below + 1 - slack <= rank <= below + values.count(value) + slack


def test_steps_are_looked_up_in_stored_requests(spark):
    rows = [("p", 0, "c", START, "in"), ("p", 1, "c", START + timedelta(minutes=1), "out"), ("p", 2, "c", START, "other")]
    table = spark.createDataFrame(rows, "path string, byte_offset long, clientIP string, event_time timestamp, req_path string")
    found = followed_steps(table, {s: F.col("req_path") == s for s in ("in", "out")})
    assert found.count() == 1
    assert found.inputFiles() and all("/step-requests-" in f for f in found.inputFiles())
