"""Allow or block pages by their address.

Stated rules decide first.  Other addresses are judged by their words: host
names are split into words by the likeliest segmentation under the
frequencies of all words of the pages' own text, and a multinomial naive Bayes
model scores the words of host and path.  The model learns from the addresses that
rules decide.  For some words it starts from stated odds, which what it
learns overrides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import staged

# What host words tell before any page is seen: the odds that an address with one of them is to be blocked.
PRIOR_ODDS = {
    50: """
    casino escort gambling jackpot keygen nude poker porn slots viagra warez webcam xxx
    """,
    5: """
    ads adult bet bets betting cams cheap clicks coupon crack dating farm free loan loans pills prize replica sex
    spam torrent track tracker win winner
    """,
}
STATED = {word: float(odds) for odds, listed in PRIOR_ODDS.items() for word in listed.split()}
# Log odds above which an address is blocked: more than one word of low odds.
BLOCK_ABOVE = 3.0
# Words that each class has beforehand, shared out as in both together, and how often every
# word was then met: a word of which little was seen is neutral, or as stated.
PRIOR = 1000.0
MET = 10.0

# Letters of the longest label that a host name can have.
LONGEST_WORD = 63
# Words up to this length are in most host names and too few to fill memory, so every task holds them all.
SHORT_WORD = 3

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for a host, all its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both parts of an address; empty for null and for text without ``://``."""
    whole = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(whole, ADDRESS, 1), CAPITALS, SMALL)
    return host, F.regexp_extract(whole, ADDRESS, 2)


def matching_rule(rules: list[Rule], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the last one tried first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out.cast("string")


def word_frequencies(pages: DataFrame, text_col: str = "html") -> DataFrame:
    """``(word, n)``: how often each word is in all pages' text, tags left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for html in batch.column(0):
                for w in re.findall(r"[a-z]+", re.sub(r"<[^<>]*>", " ", html.as_py() or "").lower()):
                    counts[w] = counts.get(w, 0) + 1
                if len(counts) > 500_000:
                    yield flush()
        yield flush()

    words = pages.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return words.where(F.length("word") <= LONGEST_WORD)


class Segmenter:
    """Splits joined words where their frequencies make it likeliest (Viterbi).

    An unknown word is a hundred times less likely than one met once, and ten times less with each
    letter, so a name is not cut for the sake of a known word that leaves odd rests.
    ``frequencies`` may leave words out that ``split`` is given later; ``total`` is then the sum of all
    frequencies.  Words with stated odds count as met once at least.
    """

    def __init__(self, frequencies: dict[str, int], total: int = 0):
        counts = dict.fromkeys(STATED, 1) | frequencies
        self.total = max(total, sum(frequencies.values())) + len(STATED)
        self.costs = {w: self.cost(n) for w, n in counts.items()}

    def cost(self, n: float) -> float:
        return -log10(n / self.total)

    def unknown(self, letters: int) -> float:
        return self.cost(1) + 1 + letters

    def split(self, name: str, others: dict[str, int] | None = None) -> tuple[str, ...]:
        """Words of a name of letters; letters that no word covers cost the more the longer they run."""
        costs = self.costs | {w: self.cost(n) for w, n in (others or {}).items()}
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(
                min(
                    (best[start][0] + costs.get(name[start:end], self.unknown(end - start)), start)
                    for start in range(max(0, end - LONGEST_WORD), end)
                )
            )
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))


def longer_parts(name: str) -> set[str]:
    """Every part of a name that can be a word and is longer than ``SHORT_WORD``."""
    return {
        name[start:end]
        for start in range(len(name))
        for end in range(start + SHORT_WORD + 1, min(len(name), start + LONGEST_WORD) + 1)
    }


def split_names(names: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``(name, words)`` for distinct names of letters, split with every counted word that is in them."""
    held = F.length("word") <= SHORT_WORD
    total = frequencies.agg(F.sum("n")).first()[0] or 0
    segmenter = Segmenter({r["word"]: r["n"] for r in frequencies.where(held).collect()}, total)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0)
            parts = pa.array([list(longer_parts(name)) for name in names.to_pylist()], pa.list_(pa.string()))
            yield pa.record_batch([names.take(pc.list_parent_indices(parts)), parts.flatten()], ["name", "word"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = (c.to_pylist() for c in batch.columns)
            words = [segmenter.split(n, {f["word"]: f["n"] for f in fs or ()}) for n, fs in zip(names, found, strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    parts = names.mapInArrow(cut, "name string, word string").join(frequencies.where(~held), "word")
    found = parts.groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("found"))
    return names.join(found, "name", "left").select("name", "found").mapInArrow(split, "name string, words array<string>")


def host_words(hosts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``(host, host_words)`` for distinct hosts with letters or digits; numbers count as one word."""
    runs = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit("([a-z]+|[0-9]+)"))).alias("at", "name"))
    names = runs.where(F.col("name") >= "a").select("name").distinct()
    words = F.coalesce("words", F.array(F.lit("0")))
    placed = runs.join(split_names(names, frequencies), "name", "left").groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct("at", words.alias("words")))).alias("runs")
    )
    return placed.select("host", F.flatten("runs.words").alias("host_words"))


def path_words(path: Column) -> Column:
    """Words of a path, marked by a slash; numbers count as one word."""
    runs = F.regexp_extract_all(F.lower(path), F.lit("([a-z]+|[0-9]+)"))
    return F.transform(runs, lambda w: F.concat(F.lit("/"), F.when(w < "a", "0").otherwise(w)))


def fit_weights(decided: DataFrame) -> DataFrame:
    """``(word, weight)``: log odds, above 0 for blocked, from ``(words, verdict, n)`` rows that stand for ``n`` pages each.

    Both classes start with ``PRIOR`` words shared out as in all pages, so a class of few pages says little.
    """
    blocked = F.when(F.col("verdict") == "block", F.col("n")).otherwise(0)
    allowed = F.col("n") - blocked
    size = F.size("words")
    all_blocked, all_allowed = (x or 0 for x in decided.agg(F.sum(size * blocked), F.sum(size * allowed)).first())
    words = decided.select(F.explode("words").alias("word"), blocked.alias("blocked"), allowed.alias("allowed"))
    counts = words.groupBy("word").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    expected = PRIOR * (F.col("blocked") + F.col("allowed")) / max(1, all_blocked + all_allowed)
    met = MET / (all_blocked + all_allowed + 2 * PRIOR)
    if_blocked = (F.col("blocked") + expected) / (all_blocked + PRIOR) + met * stated_odds(F.col("word"))
    if_allowed = (F.col("allowed") + expected) / (all_allowed + PRIOR) + met
    return counts.select("word", F.log(if_blocked / if_allowed).alias("weight"))


def stated_odds(word: Column) -> Column:
    """The odds that ``PRIOR_ODDS`` states for a word, 1 for all others."""
    odds = F.lit(1.0)
    for value, listed in PRIOR_ODDS.items():
        odds = F.when(word.isin(*listed.split()), F.lit(float(value))).otherwise(odds)
    return odds


def address_scores(addresses: DataFrame, weights: DataFrame) -> DataFrame:
    """``(host, path, score)`` of the addresses that have words: the sum of their words' weights."""
    weight = F.coalesce("weight", F.log(stated_odds(F.col("word"))))
    words = addresses.select("host", "path", F.explode("words").alias("word")).join(weights, "word", "left")
    # Decimals add up to the same sum in any order.
    return words.groupBy("host", "path").agg(F.sum(weight.cast("decimal(18,12)")).cast("double").alias("score"))


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """``(id, host, path, rule, verdict, words, score)`` for every row.

    ``score`` is the log odds of blocking by the address's words, and decides
    where no rule does: an address needs ``BLOCK_ABOVE`` to be blocked, and one
    without words is allowed.  Repeated rows and null ids are judged like
    others; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    h, p = F.col("host"), F.col("path")
    ruled = parts.groupBy("host", "path").agg(F.count("*").alias("n")).select(
        "*",
        matching_rule(rules, h, p, lambda r: r.text).alias("rule"),
        matching_rule(rules, h, p, lambda r: r.verdict).alias("verdict"),
    )
    frequencies = staged(word_frequencies(pages, text_col), "word-frequencies")
    of_host = host_words(ruled.select("host").distinct(), frequencies)
    words = F.concat(F.coalesce("host_words", F.array().cast("array<string>")), path_words(p)).alias("words")
    addresses = staged(ruled.join(of_host, "host", "left").select(*ruled.columns, words), "addresses")
    weights = fit_weights(addresses.where(F.col("verdict").isNotNull()))
    score = F.coalesce("score", F.lit(0.0))
    judged = addresses.join(address_scores(addresses, weights), ["host", "path"], "left").select(
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(score > BLOCK_ABOVE, "block").otherwise("allow")).alias("verdict"),
        F.array_join("words", " ").alias("words"),
        score.alias("score"),
    )
    found = parts.join(judged, ["host", "path"], "left")
    return found.select(F.col("id").alias(id_col), "host", "path", "rule", "verdict", "words", "score")
