"""Pack documents into training sequences of a fixed length, best fit first.

Bins are ordered by the room they have left.  A document takes the tightest bin
that can hold it and has no conflict with it; the search goes on to the next
larger room until one is found, else a new bin is opened.  Each bin carries a
bitmap of its sources and one of its duplicate clusters:

* copies of one text, or documents of one near-duplicate group, never share a sequence;
* documents of one source share none either.  A source with more documents than
  there are sequences to fill is split evenly into as few parts as have no more,
  and a sequence holds one document of each part at most.

Documents are dealt into groups of a bounded number of words by a hash of their
id, and each group is packed on its own, at the price of a few bins that are
not full.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.mixing import word_count

# Sequences packed together in one group.
GROUP_BINS = 256
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class Piece(NamedTuple):
    """Words ``start`` to ``start + length`` of document ``doc`` of a group."""

    doc: int
    start: int
    length: int


def _bits(keys: list) -> list[int]:
    """A bit for each key that occurs more than once; others can't conflict."""
    times, places = Counter(keys), {}
    return [1 << places.setdefault(k, len(places)) if times[k] > 1 else 0 for k in keys]


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[list[Piece]]:
    """Bins of pieces for documents with a length, a source and a duplicate cluster each.

    A document longer than ``capacity`` fills whole bins and leaves its rest to
    be packed.  A document without words takes no place.
    """
    bins = [[Piece(i, at, capacity)] for i, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rest = [Piece(i, n - n % capacity, n % capacity) for i, n in enumerate(lengths) if n % capacity]
    least = ceil(sum(p.length for p in rest) / capacity)
    number, met = Counter(sources[p.doc] for p in rest), Counter()
    # Large sources fit in the fewest places, so they go first, while the bins have room.
    rest.sort(key=lambda p: (-ceil(number[sources[p.doc]] / least), -p.length, p.doc))
    parts = []
    for source in (sources[p.doc] for p in rest):
        parts.append((source, met[source] % ceil(number[source] / least)))
        met[source] += 1
    source_bits = _bits(parts)
    cluster_bits = _bits([clusters[p.doc] for p in rest])
    room: list[tuple[int, int]] = []  # what is left in each open bin, and its number
    held_sources: dict[int, int] = defaultdict(int)
    held_clusters: dict[int, int] = defaultdict(int)
    for piece, source, cluster in zip(rest, source_bits, cluster_bits, strict=True):
        at = bisect_left(room, (piece.length, -1))
        while at < len(room) and (held_sources[room[at][1]] & source or held_clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(piece)
        else:
            left, k = capacity, len(bins)
            bins.append([piece])
        held_sources[k] |= source
        held_clusters[k] |= cluster
        if left > piece.length:
            insort(room, (left - piece.length, k))
    return bins


def _grouped(docs: DataFrame, capacity: int, id_col: str, text_col: str, source_col: str, cluster_col: str | None) -> DataFrame:
    """The columns of documents with words, dealt into groups of about ``GROUP_BINS`` sequences."""
    words = docs.agg(F.sum(word_count(F.col(text_col)))).first()[0] or 0
    groups = max(1, ceil(words / (capacity * GROUP_BINS)))
    cluster = F.xxhash64(text_col)
    if cluster_col is not None:
        cluster = F.when(F.col(cluster_col).isNotNull(), F.xxhash64(cluster_col)).otherwise(cluster)
    rows = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(groups)).alias("group"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        cluster.alias("cluster"),
        word_count(F.col(text_col)).alias("length"),
        F.col(text_col).cast("binary").alias("text"),
    )
    return rows.where("length > 0")


def _packed(group: pa.Table, capacity: int) -> Iterator[tuple[int, list[Piece]]]:
    """Numbered bins of one group, the same for any order of its rows."""
    columns = (group.column(c).to_pylist() for c in ("length", "source", "cluster"))
    for k, pieces in enumerate(best_fit(*columns, capacity)):
        yield (group.column("group")[0].as_py() << 32) + k, pieces


_ORDER = [("length", "descending"), ("cluster", "ascending"), ("id", "ascending")]


def pack(
    docs: DataFrame,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
) -> DataFrame:
    """``(bin_id, offset, id, start, length)``: where each piece of each document lies, in words.

    Null and empty texts take no place.  A null source is a source of its own.
    Repeated rows are packed as copies of each other.  ``cluster_col`` may name the near-duplicate
    group of each document; without it, or where it is null, equal texts are a group.  Other columns are ignored.
    """
    rows = _grouped(docs, capacity, id_col, text_col, source_col, cluster_col).drop("text")
    kind = rows.schema["id"].dataType.simpleString()

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by(_ORDER)
        bins, offsets, docs_, starts, lengths = [], [], [], [], []
        for number, pieces in _packed(group, capacity):
            offset = 0
            for p in pieces:
                for column, value in zip((bins, offsets, docs_, starts, lengths), (number, offset, *p), strict=True):
                    column.append(value)
                offset += p.length
        ids = group.column("id").combine_chunks().take(pa.array(docs_, pa.int64()))
        longs = [pa.array(x, pa.int64()) for x in (bins, offsets, starts, lengths)]
        return pa.table([*longs[:2], ids, *longs[2:]], ["bin_id", "offset", id_col, "start", "length"])

    return rows.groupBy("group").applyInArrow(
        run, f"bin_id long, offset long, `{id_col}` {kind}, start long, length long"
    )


def _slices(text: bytes, pieces: list[Piece]) -> Iterator[tuple[Piece, bytes]]:
    """The words of each piece of one text, white space within kept; the text is read once."""
    pieces = sorted(pieces)
    wanted = {edge for p in pieces for edge in (p.start, p.start + p.length - 1)}
    spans = {k: m.span() for k, m in enumerate(WORD.finditer(text)) if k in wanted}
    for p in pieces:
        yield p, text[spans[p.start][0] : spans[p.start + p.length - 1][1]]


def packed_sequences(
    docs: DataFrame,
    capacity: int,
    separator: str = "\n\n",
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
) -> DataFrame:
    """``(bin_id, ids, n_words, text)``: one row for each training sequence.

    The packing is that of ``pack``; texts travel with their documents, so they
    are shuffled once.
    """
    rows = _grouped(docs, capacity, id_col, text_col, source_col, cluster_col)
    kind = rows.schema["id"].dataType.simpleString()

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by(_ORDER)
        ids, texts = group.column("id").to_pylist(), group.column("text")
        bins = list(_packed(group, capacity))
        by_doc = defaultdict(list)
        for piece in (p for _, pieces in bins for p in pieces):
            by_doc[piece.doc].append(piece)
        cut = {piece: part for doc, pieces in by_doc.items() for piece, part in _slices(texts[doc].as_py(), pieces)}
        sequences = [
            {
                "bin_id": number,
                "ids": [ids[p.doc] for p in pieces],
                "n_words": sum(p.length for p in pieces),
                "text": separator.encode().join(map(cut.pop, pieces)).decode("utf-8", "replace"),
            }
            for number, pieces in bins
        ]
        fields = [("bin_id", pa.int64()), ("ids", pa.list_(group.schema.field("id").type)), ("n_words", pa.int64()), ("text", pa.string())]
        return pa.Table.from_pylist(sequences, pa.schema(fields))

    return rows.groupBy("group").applyInArrow(run, f"bin_id long, ids array<{kind}>, n_words long, text string")
