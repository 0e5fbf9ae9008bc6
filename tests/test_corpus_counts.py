"""Refreshed word counts equal fresh ones, and only changed files are read."""

import os

from quarry.operators.words import word_counts
from quarry.sinks.corpus_counts import CorpusCounts
from quarry.sources.text import read_text_tree


def _write(path, text, modified):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    os.utime(path, (modified, modified))


def test_refresh_follows_added_changed_and_deleted_files(spark, workdir):
    folder, counts = f"{workdir}/in", CorpusCounts(spark, f"{workdir}/counts")

    def check(read):
        assert counts.refresh(folder) == read
        assert sorted(counts.totals().collect()) == sorted(word_counts(read_text_tree(spark, folder)).collect())

    _write(f"{folder}/a.txt", "a b a\n", 1_700_000_000)
    _write(f"{folder}/d e%20+f/{{b}} [1]*.txt", "b c\n", 1_700_000_000)
    _write(f"{folder}/_d/gone.txt", "gone a\n", 1_700_000_000)
    _write(f"{folder}/_hidden", "hidden\n", 1_700_000_000)
    check(3)
    check(0)
    _write(f"{folder}/a.txt", "a z a\n", 1_700_000_001)
    _write(f"{folder}/new.txt", "new\n", 1_600_000_000)
    os.remove(f"{folder}/_d/gone.txt")
    check(2)
    os.remove(f"{folder}/a.txt")
    check(0)
    assert dict(counts.totals().collect()) == {"b": 1, "c": 1, "new": 1}
