import random

import corpus_pipeline
from quarry.llm import quality
from quarry.session import staged

RNG = random.Random(21)


def prose(n):
    common = quality.COMMON_WORDS["en"].split()
    return " ".join(RNG.choice(common) if RNG.random() < 0.45 else "".join(RNG.choices("aeinrst", k=7)) for _ in range(n))


def test_stages_act_on_what_is_left(spark, workdir):
    # made-up documents and address
    rows = [(i, prose(150) + " write to a.b@example.org", "en", f"s{i % 4}", i) for i in range(300)]
    rows += [(1000 + i, rows[5][1], "en", "s1", 5) for i in range(30)]
    rows += [(2000, "short", "en", "s1", 5), (2001, None, None, None, None), (2002, "$$ " * 400, "en", "s2", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, staged(stage(spark, docs, workdir), "stage")
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == {i for i, *_ in rows if i < 2000}
    assert left[1] == left[2] == set(range(300))
    assert left[3] <= left[2]
    assert docs.where("text like '%@%' or n_chars != length(text)").count() == 0
    out = corpus_pipeline.run(spark, workdir)
    assert {i for r in out.collect() for i in r.ids} == left[3]
    assert out.where("text like '%@%'").count() == 0


def test_empty_table(spark, workdir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
