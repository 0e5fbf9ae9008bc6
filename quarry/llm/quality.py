"""Quality rules: repetition counts and distance from a language's usual histogram.

A clean text uses character classes and common words about as often as other
texts of its language.  Two histograms are taken of each text and compared with
the reference of its language: the mean histograms of all its sound documents, of
which there have to be enough.  The Jensen-Shannon distance (0 alike, 1 disjoint)
decides.  A text whose language is unknown or rare is compared with the nearest
reference, unless it is in a script that no reference is written in; then
only its repetitions count.  Short texts have rough histograms, so each comparison
has a minimum length below which it is left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import staged

# The commonest words of some languages; texts of others are told by their characters and by the lack of these.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his are this at from or have an they which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le es",
    "it": "di e il la che in a un per è una sono non con del si da i le al come dei nel alla",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos como mas foi ao",
    "nl": "de van een het en in is dat op te voor met zijn die niet aan er om ook als bij door",
}
WORDS = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
_WORDS = [w.encode() for w in WORDS]

CLASSES = ("lower", "upper", "blank", "line end", "punctuation", "symbol", "beyond ASCII")
_SLOTS = len(CLASSES) + len(WORDS) + 1
_CLASS = np.full(256, CLASSES.index("symbol"))
for _slot, _bytes in enumerate(
    (range(97, 123), range(65, 91), b" \t", b"\n\r\x0b\x0c", b".,;:!?'\"()-", b"", range(0xC0, 256))
):
    _CLASS[list(_bytes)] = _slot
# Digits say nothing of the language, and later bytes of a character were counted
# with its first; both go to the words' last slot, which is overwritten.
_CLASS[[*range(48, 58), *range(0x80, 0xC0)]] = _SLOTS - 1

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_LATER_BYTES = bytes(range(0x80, 0xC0))
EDGES = b".,;:!?'\"()-"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A histogram of fewer characters or words than this says little.
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 50
# A text further than this from every language is unusual: by its characters alone, and by both histograms in sum.
MAX_CHAR_DISTANCE = 0.17
MAX_DISTANCE = 0.5
# Texts with more symbols than this do not shape the references.
MAX_SYMBOLS_PER_WORD = 0.1
# A language with fewer sound documents has no reference.
LEAST_DOCUMENTS = 20


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five that occurs more than once."""
    n = len(words)
    if n <= WINDOW:
        return 0
    if n < 100_000 and len(set(zip(*(words[i:] for i in range(WINDOW)), strict=False))) == n - WINDOW + 1:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    base = np.int64(n)
    pairs = _ranks(ids[:-1] * base + ids[1:])
    fours = _ranks(pairs[:-2] * base + pairs[2:])
    _, which, times = np.unique(fours[:-1] * base + ids[4:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=starts[-1] + WINDOW), WINDOW).sum())


def measure(text: bytes) -> tuple[tuple[int, ...], np.ndarray]:
    """Counts (words, their characters, symbols, repeated lines, repeated words) and the histograms of a UTF-8 text.

    The histogram holds the character classes, then the common words and all others.
    """
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    counts = (
        len(words),
        len(text.translate(None, SPACE + _LATER_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )
    histogram = np.zeros(_SLOTS)
    np.add.at(histogram, _CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256))
    bare = Counter(text.lower().translate(None, EDGES).split())
    common = [bare[w] for w in _WORDS]
    histogram[len(CLASSES) :] = [*common, bare.total() - sum(common)]
    return counts, histogram


def base_failed(n_words, n_repeated):
    """Too short or too repetitive; for numbers or arrays."""
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _shares(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both histograms of each row as shares of their sums."""
    parts = histograms[..., : len(CLASSES)], histograms[..., len(CLASSES) :]
    return tuple(p / np.maximum(1, p.sum(axis=-1, keepdims=True)) for p in parts)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of distributions along the last axis, with logarithms to base 2."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.maximum(0.0, parts.sum(axis=-1) / 2))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = f"struct<{', '.join(f'{n}: long' for n in COUNTS)}, histogram: array<int>>"


def _measured(texts: pa.Array) -> pa.Array:
    found = [measure(t.as_py() or b"") for t in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
    slots = pa.array(np.array([h for _, h in found], np.int32).ravel())
    histograms = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * _SLOTS), slots)
    return pa.StructArray.from_arrays([*map(pa.array, counts.T.copy()), histograms], [*COUNTS, "histogram"])


def measures(text: Column) -> Column:
    """Counts and histogram of texts; a null text counts as empty."""
    return F.arrow_udf(_measured, MEASURES)(text.cast("binary"))


def _matrix(found: pa.Array) -> np.ndarray:
    """The histograms of ``measures``, one in each row."""
    return found.field("histogram").flatten().to_numpy(zero_copy_only=False).reshape(-1, _SLOTS).astype(float)


References = dict[str, tuple[np.ndarray, np.ndarray]]


def fit_references(langs_and_measures: DataFrame, least: int = LEAST_DOCUMENTS) -> References:
    """Mean histograms of each language over all its documents that are sound and long enough.

    The table has a language and the ``measures`` of a text.  A language needs
    ``least`` such documents, so stray labels make no reference.  Only sums leave the
    executors: a row for each language and histogram slot.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_SLOTS + 1))
        for batch in batches:
            langs, found = batch.columns
            n_words, n_symbols, n_repeated = (found.field(c).to_numpy() for c in ("n_words", "n_symbols", "n_repeat_words"))
            sound = ~base_failed(n_words, n_repeated) & (n_symbols <= MAX_SYMBOLS_PER_WORD * n_words) & (n_words >= MIN_WORDS_COMPARED)
            rows = np.concatenate([np.ones((len(batch), 1)), *_shares(_matrix(found))], axis=1)
            names = langs.to_numpy(zero_copy_only=False)
            for lang in set(names[sound]):
                sums[lang] += rows[sound & (names == lang)].sum(axis=0)
        for lang, total in sums.items():
            yield pa.record_batch(
                [pa.array([lang] * len(total)), pa.array(np.arange(len(total))), pa.array(total)],
                ["lang", "slot", "total"],
            )

    lang, found = map(F.col, langs_and_measures.columns)
    sums = (
        langs_and_measures.where(lang.isNotNull())
        .select(lang.cast("string"), found)
        .mapInArrow(run, "lang string, slot long, total double")
        .groupBy("lang", "slot")
        .agg(F.sum("total").alias("total"))
    )
    founded = sums.where(f"slot = 0 and total >= {least}").select("lang")
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_SLOTS + 1))
    for r in sums.join(founded, "lang", "left_semi").collect():
        totals[r["lang"]][r["slot"]] = r["total"]
    return {lang: _shares(total[1:]) for lang, total in totals.items()}


def distances(histograms: np.ndarray, langs: list[str | None], references: References) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each row's characters and words to its language; 0 where there is nothing to compare with.

    A row without a reference of its own is compared with the nearest of all,
    unless its script is one that no reference is written in.
    """
    rows = len(histograms)
    if not references or not rows:
        return np.zeros(rows), np.zeros(rows)
    enough_chars = histograms[:, : len(CLASSES)].sum(axis=1) >= MIN_CHARS_COMPARED
    enough_words = histograms[:, len(CLASSES) :].sum(axis=1) >= MIN_WORDS_COMPARED
    chars, words = _shares(histograms)
    by_chars = np.array([distance(chars, ref[0]) * enough_chars for ref in references.values()])
    by_words = np.array([distance(words, ref[1]) * enough_words for ref in references.values()])
    places = {lang: k for k, lang in enumerate(references)}
    own = np.array([places.get(lang, -1) for lang in langs])
    nearest = np.where(own >= 0, own, (by_chars + by_words).argmin(axis=0)), np.arange(rows)
    foreign = (own < 0) & (_other_script(chars) & (not any(_other_script(ref[0]) for ref in references.values())))
    return by_chars[nearest] * ~foreign, by_words[nearest] * ~foreign


def _other_script(chars: np.ndarray) -> np.ndarray:
    """Whether most letters lie beyond ASCII, as in scripts other than Latin."""
    return chars[..., CLASSES.index("beyond ASCII")] > chars[..., CLASSES.index("lower")] + chars[..., CLASSES.index("upper")]


def verdicts(found: Column, lang: Column, references: References) -> Column:
    """The counts of ``measures``, both distances, ``base_failed`` and ``kept``."""
    names = (*COUNTS, "char_distance", "word_distance", "base_failed", "kept")
    types = ("long",) * len(COUNTS) + ("double",) * 2 + ("boolean",) * 2

    @F.arrow_udf(f"struct<{', '.join(f'{n}: {t}' for n, t in zip(names, types, strict=True))}>")
    def judge(found: pa.Array, langs: pa.Array) -> pa.Array:
        counts = [found.field(c) for c in COUNTS]
        by_chars, by_words = distances(_matrix(found), langs.to_pylist(), references)
        failed = base_failed(counts[0].to_numpy(), counts[4].to_numpy())
        kept = ~failed & (by_chars <= MAX_CHAR_DISTANCE) & (by_chars + by_words <= MAX_DISTANCE)
        return pa.StructArray.from_arrays([*counts, *map(pa.array, (by_chars, by_words, failed, kept))], [*names])

    return judge(found, lang.cast("string"))


def judged(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` with a ``quality`` column: the counts, both distances, ``base_failed`` and ``kept``.

    Each text is measured once; the measures are stored with the rows, and both the
    references and the verdicts come from them.  A null text counts as empty and
    an empty text fails.  A null language is one without a reference.  Repeated rows are judged
    alike, and count as often as they occur for the references.  A column ``quality`` of ``docs`` is replaced.
    """
    found = staged(docs.withColumn("quality", measures(F.col(text_col))), "measures")
    references = fit_references(found.select(lang_col, "quality"), least)
    return found.withColumn("quality", verdicts(F.col("quality"), F.col(lang_col), references))
