import random
import re

import pytest

from quarry.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def slow_overlap(text, items):
    """Words hit, items found and passages, by comparing every window with every place."""
    spans = [m.span() for m in WORD.finditer(small(text))]
    words = [small(text)[a:b] for a, b in spans]
    hit, found = set(), set()
    for item, content in items:
        ws = WORD.findall(small(content))
        for i in range(max(1, len(ws) - 9) if ws else 0):
            window = ws[i : i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(item)
    starts = [i for i in sorted(hit) if i - 1 not in hit]
    ends = [i for i in sorted(hit) if i + 1 not in hit]
    return len(words), len(hit), found, [(spans[a][0], spans[b][1]) for a, b in zip(starts, ends, strict=True)]


@pytest.mark.parametrize("most_windows", [50_000, 25])
def test_passages_match_brute_force_on_odd_rows(spark, most_windows):
    draw = random.Random(4)
    vocabulary = ["Über", "the", "a", "b1", "naïve", "x", "日本", "zeta", "I"]

    def prose(n):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", " - ", "\x00"]) for _ in range(n))

    items = [(i, prose(n)) for i, n in enumerate([0, 1, 3, 9, 10, 11, 30, 40])]
    items += [(8, None), (9, "...!"), (10, items[6][1]), (6, "zeta zeta zeta zeta"), (None, "unseen words only here")]
    texts = [None, "", "?!", "UNSEEN words, only here", items[7][1].upper(), prose(2000), items[6][1] * 2]
    texts += [prose(20) + items[5][1] + prose(5) for _ in range(5)] + ["x" * 100_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts + texts[:3])], "doc_id long, text string, overlap string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.overlaps(docs, table, most_windows=most_windows).collect()
    assert len(got) == len(texts) + 3
    for row in got:
        found = row.overlap
        places = [(p.start, p.end) for p in found.passages]
        assert (found.n_words, found.n_hit, set(found["items"]), places) == slow_overlap(row.text, items), row.doc_id
        assert len(found["items"]) == len(set(found["items"]))


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    (row,) = decontaminate.overlaps(docs, items).collect()
    assert row.overlap.asDict() == {"n_words": 2, "n_hit": 0, "passages": [], "items": []}
    assert decontaminate.overlaps(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
