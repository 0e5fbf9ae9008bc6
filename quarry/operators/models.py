"""Models fitted on Spark aggregates: least squares, k-means, word vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.session import staged


def duration_regression(reqs: DataFrame, baseline_method: str = "GET") -> DataFrame:
    """OLS of duration on [1, ln(1 + bytes), one 0/1 per method != baseline].

    With a free level for each method, the common slope is the covariance
    within methods over the variance within methods, and each level follows
    from its method's means.  Without baseline rows the intercept is 0.
    """
    rows = reqs.where(F.col("bytes_num") >= 0).select(
        "method", F.log1p("bytes_num").alias("x"), F.col("duration_num").alias("y")
    )
    n = F.count(F.lit(1))
    stats = staged(
        rows.groupBy("method").agg(
            (n * F.covar_pop("x", "y")).alias("xy"), (n * F.var_pop("x")).alias("xx"), F.avg("x").alias("x"), F.avg("y").alias("y")
        ),
        "methods",
    )
    xy, xx = stats.agg(F.sum("xy"), F.sum("xx")).first()
    slope = xy / xx if xx else 0.0
    levels = stats.select("method", (F.col("y") - slope * F.col("x")).alias("level"))
    base = levels.where(F.col("method") == baseline_method).first()
    intercept = base["level"] if base else 0.0
    common = reqs.sparkSession.createDataFrame(
        [("intercept", float(intercept)), ("log1p_bytes", float(slope))], "feature string, coefficient double"
    )
    others = levels.where(F.col("method") != baseline_method)
    return common.union(others.select(F.concat(F.lit("method="), "method"), F.col("level") - intercept))


def client_profiles(reqs: DataFrame) -> DataFrame:
    """Traffic profile per client: volume, breadth, rhythm and payload."""
    traits = reqs.select(
        "clientIP", "req_path", F.date_trunc("minute", "event_time").alias("minute"), "duration_num",
        F.when(F.col("method").isin("GET", "get", "HEAD"), 0.0).otherwise(1.0).alias("write"),
        F.col("request").contains("?").cast("double").alias("query"),
        F.col("req_path").startswith("/api/").cast("double").alias("api"),
        F.log1p(F.greatest("bytes_num", F.lit(0.0))).alias("log_bytes"),
    )
    traits = staged(traits, "request-traits")
    per_minute = traits.where(F.col("minute").isNotNull()).groupBy("clientIP", "minute").agg(F.count(F.lit(1)).alias("c"))
    rhythm = per_minute.groupBy("clientIP").agg(
        F.avg("c").alias("per_active_minute"), F.max("c").alias("peak_minute")
    )
    base = traits.groupBy("clientIP").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("req_path").alias("paths"),
        F.avg("write").alias("write_share"),
        F.avg("query").alias("query_share"),
        F.avg("api").alias("api_share"),
        F.avg("log_bytes").alias("log_bytes"),
        F.avg("duration_num").alias("mean_duration"),
    )
    prof = base.join(rhythm, "clientIP", "left").fillna(0.0, ["per_active_minute", "peak_minute"])
    return prof.select(
        "clientIP", "requests", "paths", "write_share", "query_share", "api_share", "log_bytes",
        "mean_duration", "per_active_minute", "peak_minute",
        F.log1p("requests").alias("log_requests"),
        (F.col("paths") / F.col("requests")).alias("path_breadth"),
        F.log1p("peak_minute").alias("log_peak"),
    )


def client_clusters(reqs: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """K-means over standardized client profiles; one row per client.

    The profiles are stored once, since scaling and clustering read them many times."""
    prof = staged(client_profiles(reqs), "client-profiles")
    feats = ["log_requests", "path_breadth", "write_share", "query_share", "api_share", "log_bytes",
             "mean_duration", "log_peak"]
    vec = VectorAssembler(inputCols=feats, outputCol="raw", handleInvalid="keep").transform(prof.fillna(0.0, feats))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "clientIP", F.col("cluster").cast("int").alias("cluster"), "requests", "paths",
        "write_share", "api_share", "per_active_minute", "peak_minute", "mean_duration",
    )


def _neighbour_sums(size: int, window: int):
    """For each batch of lines its words, how often they occur, and the signed marks of their neighbours summed by slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words").flatten().dictionary_encode()
            codes, n_words = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
            marks = batch.column("marks").flatten().to_numpy()
            line = np.repeat(np.arange(batch.num_rows), batch.column("words").value_lengths().to_numpy())
            slot, sign = marks % size, 1 - 2 * (marks >> 62 & 1)
            sums = np.zeros(n_words * size)
            for k in range(1, window + 1):
                first = np.flatnonzero(line[k:] == line[:-k])
                for word, near in ((first, first + k), (first + k, first)):
                    sums += np.bincount(codes[word] * size + slot[near], sign[near], len(sums))
            columns = sums.astype(np.int64).reshape(n_words, size).T
            counts = np.bincount(codes, minlength=n_words)
            yield pa.record_batch(
                [words.dictionary, pa.array(counts), *map(pa.array, columns)], ["word", "n", *(f"s{i}" for i in range(size))]
            )

    return run


def word_vectors(lines: DataFrame, size: int = 32, min_count: int = 5, window: int = 5) -> DataFrame:
    """A unit vector for each word that occurs at least ``min_count`` times.

    Every word has a fixed slot and sign by its hash, and a word's vector sums
    those of its neighbours: words used in like company point the same way.
    Tasks sum batches of lines, and one aggregation sums these, so neither
    vocabulary nor lines are limited.
    A word that never has a neighbour has zeros.
    """
    tokens = F.filter(T.split_words(F.col("value")), lambda w: w != "")
    sentences = lines.select(tokens.alias("words")).where(F.size("words") > 0)
    marked = sentences.select("words", F.transform("words", lambda w: F.xxhash64(w)).alias("marks"))
    slots = [f"s{i}" for i in range(size)]
    partial = marked.mapInArrow(_neighbour_sums(size, window), ", ".join(["word string", "n long", *(f"{s} long" for s in slots)]))
    sums = partial.groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(s).alias(s) for s in slots))
    known = sums.where(F.col("n") >= min_count).select("word", F.array(*(F.col(s).cast("double") for s in slots)).alias("raw"))
    length = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda total, x: total + x * x))
    return known.select("word", F.transform("raw", lambda x: F.when(length > 0, x / length).otherwise(0.0)).alias("vector"))
