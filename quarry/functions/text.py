"""Text decoding, line cutting and the word-count tokenizer as Column expressions.

The rules follow the classic ``textFile`` + ``line.split(" ")`` word count:

* bytes decode as UTF-8 and every maximal invalid subpart becomes one U+FFFD;
* a leading byte-order mark is dropped;
* lines end at LF, CRLF or CR, and a final line end adds no line;
* a line splits on U+0020 only: leading and repeated spaces give empty tokens,
  trailing empty tokens are dropped, an empty line gives one empty token and a
  line of only spaces gives none.

All of it stays in the JVM except gunzip, which Spark has no column function
for; it runs as an Arrow-batched pandas UDF fed only the gzip rows.
"""

from __future__ import annotations

import gzip
import unicodedata
import zlib

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, StringType

BOM = "\ufeff"
LINE_END = r"\r\n|\r|\n"


def _gunzip_bytes(path: str | None, data: bytes | None) -> bytes | None:
    if data is None:
        return None
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error) as error:
        raise ValueError(f"damaged gzip data in {path}: {error}") from error


@pandas_udf(BinaryType())
def gunzip(path: pd.Series, content: pd.Series) -> pd.Series:
    """Decompress gzip file contents; NULL stays NULL.

    Damaged data raises an error that names the file, as the folder reader
    does, rather than give fewer lines than were written.
    """
    return pd.Series([_gunzip_bytes(p, c) for p, c in zip(path, content, strict=True)], dtype=object)


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.element_at(F.split(path, "/"), -1)


def is_hidden_name(path: Column) -> Column:
    """True for files whose name starts with '.' or '_' (marker and temp files)."""
    return F.substring(file_name(path), 1, 1).isin(".", "_")


def is_gzip_name(path: Column) -> Column:
    return path.endswith(".gz")


def file_bytes(path: Column, content: Column) -> Column:
    """Raw file bytes with '.gz' files decompressed.

    Only gzip rows carry their bytes into the Python worker; the others pass
    NULL there and keep their content on the JVM side.
    """
    gz = is_gzip_name(path)
    return F.when(gz, gunzip(path, F.when(gz, content))).otherwise(content)


def decode_utf8(data: Column) -> Column:
    """UTF-8 text with each maximal invalid subpart replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def drop_bom(text: Column) -> Column:
    return F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Array of lines: LF, CRLF and CR end a line; a final line end adds none."""
    parts = F.split(text, LINE_END, -1)
    ends_with_break = text.rlike(r"[\r\n]\z")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def split_words(line: Column) -> Column:
    """Tokens of a line split on U+0020, with the empty-token rules above."""
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def token_count(line: Column) -> Column:
    """Number of tokens ``split_words`` gives for a line."""
    return F.coalesce(F.size(split_words(line)), F.lit(0))


# Unicode White_Space code points (the property Java's (?U)\s matches).
_WS_RUN = regex.compile(
    "[\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"
)
_EDGE = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")


def fold_line_words(line: str | None) -> list[str] | None:
    """Case-, form- and edge-punctuation-folded words of one line."""
    if line is None:
        return None
    out = []
    for piece in _WS_RUN.split(line):
        if not piece:
            continue
        word = _EDGE.sub("", unicodedata.normalize("NFC", piece).lower())
        if word:
            out.append(word)
    return out


@pandas_udf(ArrayType(StringType()))
def folded_words(lines: pd.Series) -> pd.Series:
    """Words of each line split on Unicode white space, NFC-normalized,
    lower-cased and stripped of leading/trailing non-letter, non-digit marks."""
    return lines.map(fold_line_words)


def fold_words(line: Column) -> Column:
    """Folded words of a line (see ``folded_words``).

    NFC leaves ASCII text unchanged, so ASCII-only lines are split on ASCII
    white space, lower-cased and edge-stripped by built-in functions; only the
    other lines reach the Python helper, which receives NULL for the rest.
    """
    ascii_only = line.rlike(r"^[\x00-\x7F]*$")
    pieces = F.split(line, r"[\t\n\x0B\x0C\r ]+", -1)
    stripped = F.transform(pieces, lambda w: F.regexp_replace(F.lower(w), r"^[^a-z0-9]+|[^a-z0-9]+$", ""))
    in_jvm = F.filter(stripped, lambda w: w != "")
    return F.when(ascii_only, in_jvm).otherwise(folded_words(F.when(~ascii_only, line)))
