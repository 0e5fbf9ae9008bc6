"""A bigram language model over all training documents, and its score of every document.

The probability of word ``w`` after ``u`` leans on the word's own frequency:

    P(w | u) = (c(u, w) + m P(w)) / (c(u) + m),    P(w) = (c(w) + 1) / (N + V + 1)

The numerator depends on the pair, and the denominators of a document on its
words' own counts.  So both are known where all occurrences of a word meet, and
no task needs the whole model:

1. count the words of the training documents;
2. deal every document's word pairs into shards by word, build each shard's
   trie from its training pairs, and look up all its pairs;
3. add up what the shards say about each document.

A word that makes up a large part of the text is counted in the first step and
its pairs are dealt out by both words.  Documents travel in chunks of packed
arrays, which keep each distinct pair of a chunk once.

A shard's trie has the words and, below each, the words seen before it.  Both
levels and the pointers between them are Elias-Fano lists; the smoothed
numerators are quantised logarithms.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.elias_fano import EliasFano
from quarry.session import staged

# How many words' worth a context leans on the words' own frequencies.
PRIOR = 300.0
# White space can't be part of a word, so these stand for a text's end and start.
END, START = b"\n", b"\t"
CHUNK_DOCS, CHUNK_BYTES = 4096, 16 << 20
SHARD_TOKENS = 2_500_000
# A word with more than this share of all tokens is known to every shard; there are fewer than 1 / share.
HOT_SHARE = 1 / 2000
_FLUSH = 500_000
# Steps of the quantised logarithms and their lowest value.
STEP, LOWEST = 1 / 2048, -20.0
_CONTEXT_BITS = np.uint64(40)


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def _word_totals(docs: DataFrame) -> DataFrame:
    """``(word, n)`` of the training rows' tokens by hash; the row without a word has the tokens of all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        tokens = 0

        def flush() -> pa.RecordBatch:
            words = pa.array(np.fromiter(map(_hash, counts), np.uint64, len(counts)).view(np.int64))
            batch = pa.record_batch([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text, training in zip(batch.column("text"), batch.column("training").to_pylist(), strict=True):
                words = text.as_py().lower().split()
                tokens += len(words) + 1
                if training:
                    words.append(END)
                    for w in words:
                        counts[w] = counts.get(w, 0) + 1
                    if len(counts) > _FLUSH:
                        yield flush()
        yield flush()
        yield pa.record_batch([pa.array([None], pa.int64()), pa.array([tokens])], ["word", "n"])

    return docs.select("text", "training").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    changes = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(np.append(True, changes)) if len(keys[0]) else np.empty(0, np.int64)


def _lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def pack_pairs(texts: list[bytes], shards: int, hot: np.ndarray) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The word pairs of a chunk of texts by shard.

    Each shard gets distinct ``words``, how many ``contexts`` follow for each,
    and for each such pair the texts (``docs``) that have it, with ``times``.
    """
    numbers: dict[bytes, int] = {END: 0, START: 1}
    ids = []
    for text in texts:
        words = text.lower().split()
        words.append(END)
        ids.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    word = np.concatenate(ids)
    context = np.roll(word, 1)
    context[np.cumsum(sizes) - sizes] = 1
    hashes = np.fromiter(map(_hash, numbers), np.uint64, len(numbers))
    spread = (hashes >> np.uint64(33)).astype(np.int64)
    in_hot = np.isin(hashes, hot)
    v, d = len(numbers), len(texts)
    shard = (spread[word] + in_hot[word] * spread[context]) % shards
    keys = ((shard * v + word) * v + context) * d + np.repeat(np.arange(d), sizes)
    postings, times = np.unique(keys, return_counts=True)
    pairs, docs = postings // d, postings % d
    shard = pairs // (v * v)
    for start, end in zip(bounds := _runs(shard), [*bounds[1:], len(shard)], strict=True):
        here = pairs[start:end]
        first = _runs(here)
        word = here[first] // v % v
        groups = _runs(word)
        yield int(shard[start]), {
            "words": hashes[word[groups]],
            "followers": _lengths(groups, len(word)).astype(np.uint32),
            "contexts": hashes[here[first] % v],
            "holders": _lengths(first, len(here)).astype(np.uint16),
            "docs": docs[start:end].astype(np.uint16),
            "times": times[start:end].astype(np.uint32),
        }


_PACKED = {"words": np.uint64, "followers": np.uint32, "contexts": np.uint64, "holders": np.uint16, "docs": np.uint16, "times": np.uint32}


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut to a bounded number of documents and bytes."""
    for batch in batches:
        sizes = np.cumsum(np.fromiter((len(t.as_py()) for t in batch.column("text")), np.int64, batch.num_rows))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, min(start + CHUNK_DOCS, int(np.searchsorted(sizes, before + CHUNK_BYTES, side="right"))))
            yield batch.slice(start, end - start)
            start = end


def _packed_documents(docs: DataFrame, shards: int, hot: np.ndarray) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in _chunks(batches):
            chunk += 1
            training = np.packbits(batch.column("training").to_numpy(zero_copy_only=False)).tobytes()
            ids = pa.ListArray.from_arrays([0, batch.num_rows], batch.column("id"))
            for k, (shard, arrays) in enumerate(pack_pairs(batch.column("text").to_pylist(), shards, hot)):
                columns = [pa.array([shard], pa.int32()), pa.array([chunk]), pa.array([training])]
                columns += [pa.array([arrays[name].tobytes()], pa.binary()) for name in _PACKED]
                columns.append(pa.nulls(1, ids.type) if k else ids)
                yield pa.record_batch(columns, ["shard", "chunk", "training", *_PACKED, "ids"])

    packed = ", ".join(f"{name} binary" for name in _PACKED)
    return docs.mapInArrow(run, f"shard int, chunk long, training binary, {packed}, ids array<{kind}>")


class Trie:
    """Words, the contexts seen before each, and quantised log10 numerators."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, counts: np.ndarray, totals: dict[int, int], n: int, v: int):
        """Distinct pairs sorted by word, then context; ``totals`` overrides the words' own sums."""
        starts = _runs(words)
        own = words[starts]
        sums = np.add.reduceat(counts, starts) if len(starts) else np.empty(0, np.int64)
        known = np.fromiter((totals.get(int(w), 0) for w in own), np.int64, len(own)) if totals else 0
        self.totals = np.where(known, known, sums)
        self.denominator = n + v + 1
        self.words = EliasFano.build(own)
        self.pointers = EliasFano.build(np.append(starts, len(words)))
        self.contexts = EliasFano.build(self._relative(np.repeat(np.arange(len(own)), _lengths(starts, len(words))), contexts))
        numerators = counts + np.repeat(self.unigram(self.totals), _lengths(starts, len(words))) * PRIOR
        self.codes = np.clip((np.log10(numerators) - LOWEST) / STEP + 0.5, 0, 65535).astype(np.uint16)

    @staticmethod
    def _relative(word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """A context's place among those of its word, as one rising number over all words."""
        return (word.astype(np.uint64) << _CONTEXT_BITS) | (context >> (np.uint64(64) - _CONTEXT_BITS))

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / self.denominator

    def look_up(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word, and log10 of each pair's numerator."""
        at, found = self.words.successor(words)
        counts = np.zeros(len(words), np.int64)
        counts[found] = self.totals[at[found]]
        values = np.log10(self.unigram(counts) * PRIOR)
        held = np.flatnonzero(found)
        below, seen = self.contexts.successor(self._relative(at[held], contexts[held]))
        seen &= below < self.pointers[at[held] + 1].astype(np.int64)
        values[held[seen]] = self.codes[below[seen]] * STEP + LOWEST
        return counts, values


def _unpacked(row: dict) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """A chunk's arrays, the word of each pair, and how often training texts have the pair."""
    a = {name: np.frombuffer(row[name], kind) for name, kind in _PACKED.items()}
    training = np.unpackbits(np.frombuffer(row["training"], np.uint8))
    starts = np.cumsum(a["holders"], dtype=np.int64) - a["holders"]
    return a, np.repeat(a["words"], a["followers"]), np.add.reduceat(a["times"] * training[a["docs"]].astype(np.int64), starts)


def build_trie(chunks: list[tuple], totals: dict[int, int], n: int, v: int) -> Trie:
    word, context, count = (np.concatenate(x) for x in zip(*((w, a["contexts"], c) for a, w, c in chunks), strict=True))
    trained = count > 0
    word, context, count = word[trained], context[trained], count[trained]
    order = np.lexsort((context, word))
    word, context, count = word[order], context[order], count[order]
    starts = _runs(word, context)
    return Trie(word[starts], context[starts], np.add.reduceat(count, starts) if len(starts) else count, totals, n, v)


_SUMS = {"docs": np.uint16, "tokens": np.int64, "known": np.int64, "base": np.float64, "score": np.float64}


def language_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, training, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    The model learns from the rows where ``training`` holds.  Tokens are words
    between ASCII white space, A-Z lower-cased, and one end for each text; a
    null text has only its end.  ``base_score`` is the log10 probability by
    word frequencies alone, ``score`` that of the bigram model.  Repeated rows
    and null ids are scored like others; other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    totals = staged(_word_totals(rows), "words")
    everything = totals.where("word is null").first()
    n, v = totals.where("word is not null").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = totals.where(F.col("word").isNotNull() & (F.col("n") > n * HOT_SHARE)).collect() if n else []
    hot = {r["word"] % (1 << 64): r["n"] for r in frequent}
    shards = max(1, ceil((everything["n"] if everything else 0) / SHARD_TOKENS))
    packed = _packed_documents(rows, shards, np.array(sorted(hot), np.uint64))

    def score_shard(table: pa.Table) -> pa.Table:
        received = table.to_pylist()
        chunks = [_unpacked(row) for row in received]
        trie = build_trie(chunks, hot, n, v)
        out = []
        for row, (a, words, _) in zip(received, chunks, strict=True):
            counts, values = trie.look_up(words, a["contexts"])
            docs_, times = a["docs"], a["times"].astype(np.int64)
            pairs = np.repeat(np.arange(len(words)), a["holders"])
            sums = {
                "tokens": times,
                "known": times * (counts > 0)[pairs],
                "base": times * np.log10(trie.unigram(counts))[pairs],
                "score": times * (values - np.log10(counts + PRIOR))[pairs],
            }
            here = np.unique(docs_)
            packed_sums = {k: np.bincount(docs_, x)[here].astype(_SUMS[k]).tobytes() for k, x in sums.items()}
            out.append({"chunk": row["chunk"], "training": row["training"], "ids": row["ids"], "docs": here.tobytes()} | packed_sums)
        fields = [("chunk", pa.int64()), ("training", pa.binary()), *((k, pa.binary()) for k in _SUMS), ("ids", table.schema.field("ids").type)]
        return pa.Table.from_pylist(out, pa.schema(fields))

    def add_up(table: pa.Table) -> pa.Table:
        named = table.filter(table.column("ids").is_valid())
        ids = named.column("ids").combine_chunks().flatten()
        sums = {k: np.zeros(len(ids), kind) for k, kind in _SUMS.items() if k != "docs"}
        for row in table.drop(["ids"]).to_pylist():
            here = np.frombuffer(row["docs"], np.uint16)
            for k, total in sums.items():
                total[here] += np.frombuffer(row[k], _SUMS[k])
        trained = np.unpackbits(np.frombuffer(table.column("training")[0].as_py(), np.uint8))[: len(ids)].astype(bool)
        columns = [pa.array(trained), *(pa.array(x) for x in sums.values())]
        return pa.table([ids, *columns], [id_col, "training", "n_tokens", "n_known", "base_score", "score"])

    parts = packed.groupBy("shard").applyInArrow(
        score_shard, f"chunk long, training binary, {', '.join(f'{k} binary' for k in _SUMS)}, ids array<{kind}>"
    )
    scored = parts.groupBy("chunk").applyInArrow(
        add_up, f"`{id_col}` {kind}, training boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(n).cast("long"))
