"""No text is lost on the way in: odd line ends, damaged files, odd folders and roots."""

import gzip
import os

import pytest

from quarry.operators.corpus import selected_files
from quarry.sources.text import file_lines, read_text_tree


def write(root, name, data):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "wb") as fh:
        fh.write(data)


@pytest.mark.parametrize("last", [" ", " ", "\x85", "\x0c"])
def test_last_line_of_an_odd_separator_stays(spark, last):
    files = spark.createDataFrame([("/a", bytearray(f"one\n{last}".encode()))], "path string, content binary")
    assert [r.value for r in file_lines(files).orderBy("line_no").collect()] == ["one", last]


@pytest.mark.parametrize("data", [b"plain text", gzip.compress(b"a\n" * 5000)[:-20], gzip.compress(b"a\n") + gzip.compress(b"b\n" * 999)[:-9]])
def test_damaged_gzip_raises_and_names_the_file(spark, workdir, data):
    # deliberately damaged data
    write(workdir, "in/bad.gz", data)
    files = spark.createDataFrame([("/in/bad.gz", bytearray(data))], "path string, content binary")
    for lines in (file_lines(files), read_text_tree(spark, f"{workdir}/in")):
        with pytest.raises(Exception, match="bad.gz"):
            lines.collect()


def test_overlapping_roots_give_each_file_once(spark, workdir):
    for name, data in {"s1/notes/a": b"x y\nz", "s1/notes/_d/b": b"", "s2/notes/c.gz": gzip.compress(b"q\n"), "s2/log/e.gz": gzip.compress(b"1 2"), "s2/log/f": b"no"}.items():
        write(f"{workdir}/in", name, data)
    roots = [f"{workdir}/in/*/notes", f"file://{workdir}/in/*/notes", f"{workdir}/in/*/*/*.gz", f"{workdir}/in/none/*"]
    want = [("/s1/notes/_d/b", 0, 0), ("/s1/notes/a", 2, 3), ("/s2/log/e.gz", 1, 2), ("/s2/notes/c.gz", 1, 1)]
    for order in (roots, roots[::-1]):
        assert sorted(map(tuple, selected_files(spark, *order, base=f"{workdir}/in").collect())) == want
    assert {r.path for r in read_text_tree(spark, roots[2]).collect()} == {"/s2/log/e.gz", "/s2/notes/c.gz"}
