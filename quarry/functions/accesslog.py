"""Structure access-log lines: client address, method, request, bytes, duration.

The five fields are found by one unanchored search: the leftmost place in the
message where ``IP WORD URIPATHPARAM NUMBER NUMBER`` (single spaces between)
matches.  A line either yields all five captures or none; unmatched lines keep
their message and get the ``_grokparsefailure`` tag instead of being dropped.

The named sub-patterns below are our own grammar, written after RFC 3986
sections 3.2.2-3.4.  ``%{X}`` inside a definition expands to a non-capturing
group and ``%{X:name}`` to a numbered capture.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sub-pattern definitions (name, Java regex with %{...} references).
GRAMMAR = {
    "OCTET": r"25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2}",
    "IPV4": r"%{OCTET}(?:\.%{OCTET}){3}",
    "H16": r"[0-9A-Fa-f]{1,4}",
    "HC": r"%{H16}:",
    "LS32": r"%{IPV4}|%{H16}:%{H16}",
    "V6A": r"%{HC}{6}|::%{HC}{5}|%{H16}?::%{HC}{4}|(?:%{HC}{0,1}%{H16})?::%{HC}{3}",
    "V6B": r"(?:%{HC}{0,2}%{H16})?::%{HC}{2}|(?:%{HC}{0,3}%{H16})?::%{HC}|(?:%{HC}{0,4}%{H16})?::",
    "IPV6": r"(?:%{V6A}|%{V6B})%{LS32}|(?:%{HC}{0,5}%{H16})?::%{H16}|(?:%{HC}{0,6}%{H16})?::",
    "IP": r"(?<![0-9A-Fa-f:])%{IPV6}|(?<![0-9])%{IPV4}(?![0-9])",
    "WORD": r"\b[A-Za-z0-9_]+\b",
    "URIPATHPARAM": r"/[A-Za-z0-9._~!$&'()*+,;=:@%/-]*(?:\?[A-Za-z0-9._~!$&'()*+,;=:@%/?\[\]|-]*)?",
    "NUMBER": r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)",
}

# The access-log line: client, method, request target, bytes sent, duration.
ACCESS_LOG = "%{IP:clientIP} %{WORD:method} %{URIPATHPARAM:request} %{NUMBER:bytes} %{NUMBER:duration}"
FIELDS = ("clientIP", "method", "request", "bytes", "duration")
PARSE_FAILURE_TAG = "_grokparsefailure"

_REF = re.compile(r"%\{([A-Z0-9_]+)(?::([A-Za-z0-9_]+))?\}")


def expand(pattern: str, grammar: dict[str, str] = GRAMMAR) -> tuple[str, list[str]]:
    """Expand ``%{X}`` references into a Java regex; return it and capture names."""
    names: list[str] = []

    def sub(m: re.Match) -> str:
        body = expand(grammar[m.group(1)], grammar)[0]
        if m.group(2):
            names.append(m.group(2))
            return f"({body})"
        return f"(?:{body})"

    return _REF.sub(sub, pattern), names


# The compiled pattern adds what the grammar implies before an address is tried:
# an IPv6 address starts with up to four hex digits and a ':', an IPv4 address
# with one to three digits and a '.', and either runs on to a space.  This changes
# no match but lets the unanchored search reject most start positions at once,
# those in the time at the start of a line among them.
IPV6_AHEAD = r"(?=[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:.]*+ )"
IPV4_AHEAD = r"(?=[0-9]{1,3}\.[0-9.]*+ )"
_GUARDED = dict(
    GRAMMAR,
    IP=rf"(?<![0-9A-Fa-f:]){IPV6_AHEAD}%{{IPV6}}|(?<![0-9]){IPV4_AHEAD}%{{IPV4}}(?![0-9])",
)
ACCESS_LOG_REGEX, _NAMES = expand(ACCESS_LOG, _GUARDED)
assert tuple(_NAMES) == FIELDS

_SEP = "\u001f"
# One pass rewrites the line to its captures joined by U+001F (none can hold it
# or be empty); a line without a match becomes four separators.
_ONE_PASS = "(?s)^(?:.*?" + ACCESS_LOG_REGEX + ")?.*$"
_ONE_PASS_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, len(FIELDS) + 1))


def parse_access_log(message: Column) -> Column:
    """Struct of the five captures as text, all NULL when the line does not match."""
    parts = F.split(F.regexp_replace(message, _ONE_PASS, _ONE_PASS_REPLACEMENT), _SEP, -1)
    return F.struct(*[F.nullif(F.get(parts, i), F.lit("")).alias(n) for i, n in enumerate(FIELDS)])


def extract_field(message: Column, name: str) -> Column:
    """One capture by itself (a full search per call); NULL without a match."""
    idx = FIELDS.index(name) + 1
    return F.when(message.rlike(ACCESS_LOG_REGEX), F.regexp_extract(message, ACCESS_LOG_REGEX, idx))


def failure_tags(client_ip: Column) -> Column:
    """``['_grokparsefailure']`` for an unmatched line, NULL otherwise."""
    return F.when(client_ip.isNull(), F.array(F.lit(PARSE_FAILURE_TAG)))


_EVENT_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z) "


def event_time(message: Column) -> Column:
    """UTC instant written at the start of a line as ``YYYY-MM-DDTHH:MM:SS.mmmZ``
    followed by a space; NULL when absent or not a real date."""
    stamp = F.regexp_extract(message, _EVENT_TIME, 1)
    return F.when(
        stamp != "", F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    )


def as_number(text: Column) -> Column:
    """Decimal number text ('.5', '+2', '-1.5') as DOUBLE."""
    return text.try_cast("double")


def request_path(request: Column) -> Column:
    """The request target before its first '?'."""
    return F.substring_index(request, "?", 1)


def request_query(request: Column) -> Column:
    """The request target after its first '?', NULL without one."""
    pos = F.instr(request, "?")
    return F.when(pos > 0, F.substr(request, pos + 1))
