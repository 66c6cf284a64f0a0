import os

import pytest

from logloom import cli
from logloom.plans.words import word_count_job
from logloom.sources.text import read_lines


def test_word_count_job_on_raw_bytes(spark, workdir):
    src = os.path.join(workdir, "in.txt")
    with open(src, "wb") as fh:
        # A byte-order mark, doubled and trailing spaces, CRLF, an empty line, a tab, CR and an invalid byte.
        fh.write(b"\xef\xbb\xbfa  b \r\n\nA\ta a.\rit's \xff\n a")
    lines = [r.value for r in read_lines(spark, src).collect()]
    assert lines == ["a  b ", "", "A\ta a.", "it's �", " a"]
    out = os.path.join(workdir, "out")
    word_count_job(spark, src, out)
    written = sorted(r.value for r in spark.read.text(out).collect())
    expected = sorted(str(p) for p in [("", 4), ("a", 2), ("b", 1), ("A\ta", 1), ("a.", 1), ("it's", 1), ("�", 1)])
    assert written == expected
    with pytest.raises(Exception):
        word_count_job(spark, src, out)


def test_cli_wordcount(spark, workdir):
    src = os.path.join(workdir, "t.txt")
    with open(src, "w") as fh:
        fh.write("x y x\n")
    cli.main(["wordcount", "-i", src, "-o", os.path.join(workdir, "wc")])
    assert sorted(r.value for r in spark.read.text(os.path.join(workdir, "wc")).collect()) == ["('x', 2)", "('y', 1)"]
