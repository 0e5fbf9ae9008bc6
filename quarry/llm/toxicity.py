"""Score texts for toxicity with boosted trees over a few dense features.

The features are densities of insulting words, how close these stand to "you",
and rates of capitals, punctuation and disguised spellings.  The word list is a
stated one plus the words that mark toxic texts of the labelled sample.  The
trees' output is calibrated by isotonic regression on rows that did not train
them, so a score is the share of such texts that are toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import staged

# Insults in English, German, French and Spanish.
INSULTS = """
idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting clown fool jerk
bastard bitch asshole crap shit fuck fucking damn retard freak ugly vermin filth hate kill
idiotin dumm blöd arschloch scheiße trottel abschaum verpiss hurensohn
connard connasse salaud merde imbécile stupide ordure débile
idiota estúpido estúpida imbécil basura mierda puta pendejo cabrón
"""
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti tus usted ustedes vosotros"
NEAR = 5

FEATURES = (
    "hits", "hit density", "distinct hits", "hits near you", "share of hits near you",
    "capitals", "shouted words", "exclamation", "other punctuation", "disguised words", "disguised hits", "words",
)
PUNCTUATION = b".,;:!?'\"()[]{}<>|/\\*#%&$_~^=+-"
_UPPER, _LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])
# Digits and signs written for the letters they look like.
DISGUISES = bytes.maketrans(b"013457@$!", b"oieastasi")
_DISGUISED_PUNCTUATION = bytes(c for c in PUNCTUATION if c not in b"$!")


def _words(line: str) -> frozenset[bytes]:
    return frozenset(w.encode() for w in line.split())


_YOU = _words(SECOND_PERSON)


def features(text: bytes, lexicon: frozenset[bytes]) -> list[float]:
    """The features of a UTF-8 text, in the order of ``FEATURES``."""
    lowered = text.lower()
    words = lowered.translate(None, PUNCTUATION).split()
    n = max(1, len(words))
    hits = [i for i, w in enumerate(words) if w in lexicon]
    near = sum(not _YOU.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    letters = max(1, len(text) - len(text.translate(None, _LETTERS)))
    size = max(1, len(text))
    signs = len(text) - len(text.translate(None, PUNCTUATION))
    shouts = text.count(b"!") + text.count(b"?")
    plain = lowered.translate(DISGUISES, _DISGUISED_PUNCTUATION).split()
    disguised = [w for w in set(plain).difference(words) if w.isalpha()]
    return [
        log1p(len(hits)),
        len(hits) / n,
        log1p(len({words[i] for i in hits})),
        log1p(near),
        near / max(1, len(hits)),
        (len(text) - len(text.translate(None, _UPPER))) / letters,
        sum(w.isupper() and len(w) > 2 for w in text.split()) / n,
        shouts / size,
        (signs - shouts) / size,
        len(disguised) / n,
        log1p(sum(w in lexicon for w in disguised)),
        log1p(len(words)),
    ]


def with_features(rows: DataFrame, lexicon: frozenset[bytes]) -> DataFrame:
    """``(id, text)`` rows with a ``features`` vector instead of the text; null counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or b"", lexicon) for t in texts], pa.list_(pa.float64()))

    return rows.withColumn("features", array_to_vector(measure(F.col("text").cast("binary")))).drop("text")


def marking_words(sample: DataFrame, least: int = 5, lift: float = 10.0, most: int = 500) -> frozenset[bytes]:
    """Words that are ``lift`` times as common in toxic texts as in others, and in at least ``least`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                words = set((text.as_py() or b"").lower().translate(None, PUNCTUATION).split())
                yield pa.record_batch([pa.array(words, pa.binary()), pa.repeat(label, len(words))], ["word", "label"])

    toxic, clean = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not toxic or not clean:
        return frozenset()
    held = (
        sample.select(F.col("text").cast("binary"), F.col("label").cast("int"))
        .mapInArrow(run, "word binary, label int")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where((F.col("toxic") >= least) & (F.col("toxic") / toxic > lift * (F.col("clean") + 1) / clean))
    )
    return frozenset(bytes(r["word"]) for r in held.orderBy(F.desc("toxic"), "word").limit(most).collect())


@dataclass
class ToxicityModel:
    lexicon: frozenset[bytes]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``(id, score)`` of every row, from 0 to 1; null texts count as empty, repeated rows score alike and other columns are ignored."""
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        if self.trees is None:
            return rows.select(F.col("id").alias(id_col), F.lit(self.base_rate).alias("score"))
        raw = _raw(self.trees, with_features(rows, self.lexicon))
        calibrated = self.calibration.transform(raw)
        bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
        return calibrated.select(F.col("id").alias(id_col), bounded.alias("score"))


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def fit(labelled: DataFrame, docs: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on ``labelled`` rows ``(id, label)`` with their texts in ``docs``.

    At most about ``most_rows`` labelled rows are used, chosen by a hash of the
    id; a quarter of them calibrates.  Without both labels the score is the
    share of toxic rows, 0 if there are none.  Repeated rows count as often as they
    occur; other columns are ignored.
    """
    known = labelled.select(F.col(id_col).alias("_id"), F.col("label").cast("int").alias("label")).dropna()
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    # the sample's size is bounded, so every executor can hold its ids
    sample = staged(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("_id")).drop("_id"),
        "labelled",
    )
    calibrating = F.pmod(F.xxhash64("id", F.lit("calibrate")), F.lit(4)) == 0
    training = sample.where(~calibrating)
    lexicon = _words(INSULTS) | marking_words(training)
    rows = staged(with_features(sample, lexicon), "features").coalesce(4).cache()
    counts = {(r["c"], r["label"]): r["count"] for r in rows.groupBy(calibrating.alias("c"), "label").count().collect()}
    if not all(counts.get((False, label)) for label in (0, 1)) or not any(c for c, _ in counts):
        toxic = sum(n for (_, label), n in counts.items() if label)
        return ToxicityModel(lexicon, None, None, toxic / max(1, sum(counts.values())))
    trees = GBTClassifier(labelCol="label", maxDepth=3, maxIter=15, stepSize=0.3, seed=1).fit(rows.where(~calibrating))
    held = _raw(trees, rows.where(calibrating)).withColumn("label", F.col("label").cast("double"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held.select("raw", "label"))
    rows.unpersist()
    return ToxicityModel(lexicon, trees, calibration, 0.0)
