"""Ranked text search over the document table.

A word's documents are held in blocks of similar weight, and each block's number of
documents and highest weight are known.  So a query learns from its words alone
which score its last hit has at least, and passes over all blocks that can't
reach it.  Words too common to lift any document that far only add to the scores of documents
found by other words; they never pair a query with all that hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.documents import ADDRESS, distinct_documents
from quarry.session import staged

# Blocks for each unit of weight.
BLOCKS = 16
# Scores are compared after rounding, so a document may lie this much below the last hit and still tie with it.
SLACK = 2e-6


def search_words(text: Column) -> Column:
    """Lower-cased runs of letters and decimal digits."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(found, F.lower)


def _weighted(docs: DataFrame, asked: DataFrame, fields: list[str]) -> DataFrame:
    """``(word, doc, weight, block)`` for the asked words, with the weight that a word has for a document's score."""
    words = F.flatten(F.array(*(search_words(F.col(f)) for f in fields)))
    sized = distinct_documents(docs.select(*ADDRESS, *fields)).select(F.struct(*ADDRESS).alias("doc"), words.alias("words"), F.size(words).alias("len"))
    n, average = sized.agg(F.count(F.lit(1)), F.avg("len")).first()
    found = sized.select("doc", "len", F.explode("words").alias("word")).join(asked.select("word").distinct(), "word", "left_semi")
    counted = found.groupBy("doc", "len", "word").agg(F.count(F.lit(1)).alias("tf"))
    holders = counted.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * 2.2 * F.col("tf") / (F.col("tf") + 0.3 + 0.9 * F.col("len") / F.lit(average or 1.0))
    weighted = counted.join(holders, "word").select("word", "doc", weight.alias("weight"))
    return weighted.withColumn("block", F.floor(F.col("weight") * BLOCKS))


def _plan(asked: DataFrame, blocks: DataFrame, limit: int) -> DataFrame:
    """``asked`` with what each word can add at most (``top``), what the others can (``others``), the score that
    ``limit`` documents reach (``least``), and whether weaker words and this one can reach it together (``leading``)."""
    down = Window.partitionBy("word").orderBy(F.desc("block"))
    counted = blocks.withColumn("above", F.sum("docs").over(down))
    words = counted.groupBy("word").agg(F.max("top").alias("top"), F.max(F.when(F.col("above") >= limit, F.col("bottom"))).alias("reached"))
    query = Window.partitionBy("words")
    weaker = query.orderBy("top", "word").rowsBetween(Window.unboundedPreceding, 0)
    known = asked.join(words, "word")
    least = F.coalesce(F.max("reached").over(query), F.lit(0.0)) - SLACK
    return known.select(
        "words", "word", "top", (F.sum("top").over(query) - F.col("top")).alias("others"), least.alias("least"),
        (F.sum("top").over(weaker) >= least).alias("leading"),
    )


def bm25_search(docs: DataFrame, queries: DataFrame, fields: list[str], limit: int = 10) -> DataFrame:
    """The ``limit`` best documents of each distinct ``query`` by BM25 (k1 = 1.2, b = 0.75).

    Scores are rounded to six decimals; ties go by address.  Queries with the
    same words are answered once.
    """
    texts = queries.select("query").distinct().select("query", F.array_sort(F.array_distinct(search_words(F.col("query")))).alias("words"))
    asked = staged(texts.select("words").distinct().select("words", F.explode("words").alias("word")), "asked-words")
    postings = staged(_weighted(docs, asked, fields), "postings")
    blocks = postings.groupBy("word", "block").agg(
        F.count(F.lit(1)).alias("docs"), F.min("weight").alias("bottom"), F.max("weight").alias("top")
    )
    plan = staged(_plan(asked, blocks, limit), "search-plan")
    promising = plan.where("leading").drop("top").join(blocks, "word").where(F.col("top") + F.col("others") >= F.col("least"))
    led = staged(promising.select("words", "word", "block").join(postings, ["word", "block"]).select("words", "doc", "weight"), "candidates")
    rest = led.select("words", "doc").distinct().join(plan.where("not leading").select("words", "word"), "words")
    added = rest.join(postings, ["word", "doc"]).select("words", "doc", "weight")
    totals = led.union(added).groupBy("words", "doc").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = Window.partitionBy("words").orderBy(F.desc("score"), "doc")
    ranked = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return texts.join(ranked, "words").select("query", "rank", "doc.*", "score")
