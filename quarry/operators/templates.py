"""Log template mining: mask the variable parts of lines and count templates.

Masks are applied in order, most specific first, all as JVM regex rewrites:
timestamps, IPv6 and IPv4 addresses, quoted strings, hex identifiers, numbers
inside paths and query values, then any remaining number.  Lines that differ
only in masked parts share a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (pattern, replacement) in application order.
MASKS = [
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z?", "<TS>"),
    (r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}(?:[0-9A-Fa-f]{1,4}|(?:\d{1,3}\.){3}\d{1,3})?(?![0-9A-Za-z:])", "<IP>"),
    (r"(?<![0-9.])(?:\d{1,3}\.){3}\d{1,3}(?![0-9.])", "<IP>"),
    (r"\"[^\"]*\"", "<STR>"),
    (r"(?<=[=:])[^&\s\",}]+", "<VAL>"),
    (r"\b[0-9a-f]{8,}\b", "<HEX>"),
    (r"(?<=/)[^/?\s]*\d[^/?\s]*", "<ID>"),
    (r"[+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?", "<NUM>"),
]


def template_of(message: Column) -> Column:
    out = message
    for pattern, repl in MASKS:
        out = F.regexp_replace(out, pattern, repl)
    return F.trim(out)


def mine_templates(log: DataFrame) -> DataFrame:
    """``template``, ``lines``, ``example`` (one raw line)."""
    tagged = log.select(template_of(F.col("message")).alias("template"), "message")
    return tagged.groupBy("template").agg(
        F.count(F.lit(1)).alias("lines"), F.min("message").alias("example")
    )
