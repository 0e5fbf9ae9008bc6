"""Text sources: a folder tree of text files, or a table of file contents.

``read_text_tree`` is the distributed text scan.  It reads every file under a
root at any depth with Spark's line reader (LF, CRLF and CR line ends, a
leading BOM dropped, gzip by extension, files named '.…' or '_…' skipped),
then repairs invalid UTF-8.  Large uncompressed files split across tasks.

``file_lines`` does the same work for a table holding one row per file
(``path``, ``content``): the bytes are gunzipped where the name ends in '.gz',
decoded, cut into numbered lines and exploded, all per row with no shuffle.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as T


SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
WILDCARDS = re.compile(r"[*?\[\]{}\\]")


def _plain(path: str) -> str:
    """A path without scheme, authority, repeated or trailing slashes."""
    return re.sub("/+", "/", re.sub(SCHEME, "", path)).rstrip("/")


def _below(root: str) -> str:
    """A regular expression for a root pattern and everything below it."""
    parts = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")", ",": "|", "[": "[", "]": "]"}
    out, depth = "", 0
    for token in re.findall(r"\\.|.", _plain(root), re.S):
        depth += (token == "{") - (token == "}")
        special = token in parts and (token != "," or depth)
        out += parts[token] if special else re.escape(token[-1])
    return f"^{out}(/|\\z)"


def folder_patterns(root: str, depth: int) -> list[str]:
    """``root`` and the folders to ``depth`` levels below it that Spark's file
    listing leaves out for their name; only files are skipped by name."""
    root = root.rstrip("/")
    return [root, *(root + "/*" * k + "/[._]*" for k in range(depth))]


def _file_system(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(root).getFileSystem(spark._jsc.hadoopConfiguration()), path


def _absolute(spark: SparkSession, root: str) -> str:
    files, path = _file_system(spark, root)
    return files.makeQualified(path(root)).toString()


def tree_depth(spark: SparkSession, root: str) -> int:
    """Levels of folders and files below ``root``."""
    files, path = _file_system(spark, root)
    depth = 0
    while files.globStatus(path(root.rstrip("/") + "/*" * (depth + 1))):
        depth += 1
    return depth


def _existing(spark: SparkSession, root: str) -> list[str]:
    """The patterns of ``root`` that match something, to the depth of the tree."""
    files, path = _file_system(spark, root)
    return [p for p in folder_patterns(root, tree_depth(spark, root)) if files.globStatus(path(p))]


def file_path(uri: Column, base: str) -> Column:
    """Path of a file below the folder ``base``, as it was written, from its URI."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.substr(F.regexp_replace(decoded, SCHEME, ""), F.lit(len(_plain(base)) + 1))


def _roots(spark: SparkSession, roots: tuple[str, ...], base: str | None) -> tuple[str, list[tuple[DataFrame, Column]]]:
    """``base`` and, for each root with files, its lines and which paths are new to it."""
    roots = tuple(_absolute(spark, r) for r in roots)
    if base is None:
        fixed = WILDCARDS.split(roots[0])[0]
        base = roots[0] if fixed == roots[0] else fixed.rpartition("/")[0]
    base = _absolute(spark, base)
    scans = []
    for i, root in enumerate(roots):
        if patterns := _existing(spark, root):
            new = ~T.is_hidden_name(F.col("path"))
            for earlier in roots[:i]:
                new &= ~F.concat(F.lit(_plain(base)), "path").rlike(_below(earlier))
            scans.append((spark.read.option("recursiveFileLookup", "true").text(patterns), new))
    return base, scans


def read_text_tree(spark: SparkSession, *roots: str, base: str | None = None) -> DataFrame:
    """One row per line of every file under the ``roots``: ``path`` (below
    ``base``, starting with '/'), ``value`` (the line without its end, valid UTF-8).

    A root is a folder, a file, a URI or a pattern of these.  A file under
    several roots is read once, and a root that matches nothing adds nothing.
    ``base`` defaults to the first root, up to its first wildcard.
    """
    base, scans = _roots(spark, roots, base)
    path = file_path(F.col("_metadata.file_path"), base).alias("path")
    value = T.decode_utf8(F.col("value").cast("binary")).alias("value")
    lines = spark.createDataFrame([], "path string, value string")
    return reduce(DataFrame.union, (raw.select(path, value).where(new) for raw, new in scans), lines)


def list_text_tree(spark: SparkSession, *roots: str, base: str | None = None) -> DataFrame:
    """``path`` of each file that ``read_text_tree`` reads, empty ones included."""
    base, scans = _roots(spark, roots, base)
    # the session's file listing, which a scan leaves empty files out of
    listed = [spark.createDataFrame([(uri,) for uri in raw.inputFiles()], "uri string") for raw, _ in scans]
    paths = spark.createDataFrame([], "path string")
    path = file_path(F.col("uri"), base).alias("path")
    return reduce(DataFrame.union, (x.select(path).where(new) for x, (_, new) in zip(listed, scans, strict=True)), paths)


def text_file_states(spark: SparkSession, root: str) -> DataFrame:
    """``uri``, ``path`` below ``root``, ``size`` and ``modified`` of each file
    that ``read_text_tree`` reads; their contents are not read."""
    root = _absolute(spark, root)
    patterns = _existing(spark, root)
    if not patterns:
        return spark.createDataFrame([], "uri string, path string, size bigint, modified timestamp")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(patterns)
    return files.select(
        F.col("_metadata.file_path").alias("uri"), file_path(F.col("_metadata.file_path"), root).alias("path"),
        F.col("length").alias("size"), F.col("modificationTime").alias("modified"),
    ).where(~T.is_hidden_name(F.col("path")))


def read_text_files(spark: SparkSession, uris: list[str], base: str) -> DataFrame:
    """The lines of single files, as ``read_text_tree`` gives them with ``base``."""
    if not uris:
        return spark.createDataFrame([], "path string, value string")
    names = [WILDCARDS.sub(lambda found: "\\" + found[0], unquote(uri)) for uri in uris]
    path = file_path(F.col("_metadata.file_path"), _absolute(spark, base)).alias("path")
    return spark.read.text(names).select(path, T.decode_utf8(F.col("value").cast("binary")).alias("value"))


def readable_files(files: DataFrame) -> DataFrame:
    """Files not skipped for their name, with ``text`` decoded (BOM dropped)."""
    kept = files.where(~T.is_hidden_name(F.col("path")))
    data = T.file_bytes(F.col("path"), F.col("content"))
    return kept.select("path", T.drop_bom(T.decode_utf8(data)).alias("text"))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each readable file: ``path``, ``line_no`` (from 1),
    ``value``.  An empty file gives no row."""
    decoded = readable_files(files)
    return decoded.select(
        "path", F.posexplode(T.split_lines(F.col("text"))).alias("pos", "value")
    ).select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")
