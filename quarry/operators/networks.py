"""Networks that send much of the traffic, whatever their size.

Every prefix of an address is a network.  A network counts as heavy for what its
addresses send outside the heavy networks inside it, so a busy address does not
make all networks around it heavy too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ipaddr import address_bits, address_family, address_text
from quarry.session import staged

# Hexadecimal digits by which prefixes are lengthened in the first search.
STRIDE = 4


def _binary(digits):
    """Hexadecimal digits as text of zeros and ones."""
    return F.regexp_replace(
        F.array_join(F.transform(F.split(digits, ""), lambda d: F.when(d != "", F.lpad(F.conv(d, 16, 2), 4, "0")).otherwise("")), ""), " ", ""
    )


def _busy_prefixes(counts: DataFrame, least: int) -> dict[tuple[str, str], int]:
    """``(family, bits)`` of all prefixes with at least ``least`` requests, and their number.

    There are at most total / least of them for each length.  First only lengths of
    whole strides are counted.  Each address is then cut one stride below its longest busy
    prefix, which leaves few distinct ones to be counted for every length.
    """
    lengths = F.sequence(F.lit(STRIDE), F.length("bits"), F.lit(STRIDE))
    prefixes = F.transform(lengths, lambda n: F.concat("family", F.left("bits", n)))
    strides = counts.select(F.explode(prefixes).alias("prefix"), "requests").groupBy("prefix").agg(F.sum("requests").alias("n"))
    busy = [r.prefix for r in strides.where(F.col("n") >= least).collect()]
    kept = F.size(F.filter(prefixes, lambda p: p.isin(busy))) if busy else F.lit(0)
    cut = counts.select("family", F.left("bits", (kept + 1) * STRIDE).alias("bits"), "requests")
    few = cut.groupBy("family", "bits").agg(F.sum("requests").alias("requests")).withColumn("bits", _binary(F.col("bits")))
    every = few.select("family", F.explode(F.sequence(F.lit(0), F.length("bits"))).alias("n"), "bits", "requests")
    totals = every.groupBy("family", F.left("bits", F.col("n")).alias("bits")).agg(F.sum("requests").alias("requests"))
    return {(r.family, r.bits): r.requests for r in totals.where(F.col("requests") >= least).collect()}


def heavy_networks(reqs: DataFrame, one_in: int = 100) -> DataFrame:
    """``network``, ``family``, ``requests`` and ``own_requests`` of each heavy network.

    ``own_requests`` are those of its addresses outside the heavy networks inside
    it: at least one in ``one_in`` of all requests.  Requests without a readable
    ``clientIP`` count in the total only.
    """
    spelled = reqs.groupBy("clientIP").agg(F.count(F.lit(1)).alias("requests"))
    bits = address_bits(F.col("clientIP"))
    counts = staged(spelled.select(bits.alias("bits"), "requests").groupBy("bits").agg(F.sum("requests").alias("requests")), "addresses")
    total = counts.agg(F.coalesce(F.sum("requests"), F.lit(0))).first()[0]
    least = max(1, -(-total // one_in))
    busy = _busy_prefixes(counts.where("bits is not null").withColumn("family", address_family(F.col("bits"))), least)

    found, taken = [], {}
    for (family, prefix), requests in sorted(busy.items(), key=lambda x: -len(x[0][1])):
        inside = taken.get((family, prefix), 0)
        heavy = requests - inside >= least
        if heavy:
            width = 32 if family == "ipv4" else 128
            found.append((f"{int(prefix.ljust(width, '0'), 2):0{width // 4}x}", len(prefix), family, requests, requests - inside))
        if prefix:
            around = family, prefix[:-1]
            taken[around] = taken.get(around, 0) + (requests if heavy else inside)
    networks = reqs.sparkSession.createDataFrame(found, "bits string, length int, family string, requests bigint, own_requests bigint")
    name = F.concat(address_text(F.col("bits")), F.lit("/"), F.col("length").cast("string"))
    return networks.select(name.alias("network"), "family", "requests", "own_requests")
