import random

from pyspark.sql import functions as F

from quarry.llm import toxicity

# Texts and labels below are made up for the test.
RNG = random.Random(8)
PLAIN = "the tree by river stands in quiet light while birds sing of rain and small boats pass your house".split()


def prose(*marks):
    words = RNG.choices(PLAIN, k=RNG.randint(5, 80))
    for m in marks:
        words.insert(RNG.randrange(len(words)), m)
    return " ".join(words)


def test_features_see_disguises_and_shouting():
    named = lambda text: dict(zip(toxicity.FEATURES, toxicity.features(text.encode(), frozenset([b"idiot"])), strict=True))
    assert named("you are an idiot!")["share of hits near you"] == 1
    assert named("an 1d1ot passed")["disguised hits"] > 0 == named("an 1d1ot passed")["hits"]
    assert named("GO AWAY NOW")["capitals"] == 1
    assert set(named("").values()) == {0.0}


def test_held_out_texts_are_told_apart(spark):
    marks = ["idiot", "zorgle", "Moron!", "trash", "zorgle"]  # one of them in no stated list
    rows = [(i, prose(RNG.choice(marks)) if i % 5 == 0 else prose(), int(i % 5 == 0)) for i in range(1200)]
    rows += [(2000, None, 0), (2001, "", 0), (None, prose(), 0), (2002, prose("idiot") * 300, 1), (2002, prose("idiot") * 300, 1)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, toxic int, score double")
    labels = docs.where("doc_id % 3 != 1 and doc_id < 1200").selectExpr("doc_id", "toxic as label")
    scored = toxicity.fit(labels, docs).score(docs)
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert scored.count() == len(rows) and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i], toxic) for i, _, toxic in rows if i is not None and (i % 3 == 1 or i >= 2000)]
    assert sum((s >= 0.7) == bool(toxic) for s, toxic in held) > 0.97 * len(held)


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, label int")
    assert [r.score for r in toxicity.fit(labels, docs).score(docs).collect()] == [0.0, 0.0]
    assert toxicity.fit(labels.limit(0), docs).score(docs.limit(0)).count() == 0


def test_documents_may_have_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "you idiot" if i % 2 else "a fine day", "x", i) for i in range(80)], "doc_id long, text string, label string, _id long")
    labelled = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    scores = {r.doc_id: r.score for r in toxicity.fit(labelled, docs).score(docs).collect()}
    assert min(scores[i] for i in range(1, 80, 2)) > max(scores[i] for i in range(0, 80, 2))
