"""Repeated lines against a plain version, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from stationflow.llm import repeated_lines

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    """What stays of each row's text, in plain Python."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    ids = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                ids[key(line)].add(i)
    keep = lambda i, line: i is None or len(key(line)) < 10 or min(ids[key(line)]) == i
    return [(i, None if text is None else "\n".join(line for line in text.split("\n") if keep(i, line))) for i, text in rows]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    lines = ["All rights reserved", "  all RIGHTS reserved\t", "short", "", "É première ligne", "é première ligne", "tab\tinside a line\r", "a line of its own"]
    lines += [f"line number {k}" for k in range(40)]
    made = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for i in range(300)]
    odd = [(None, "All rights reserved\nline number 1"), (900, None), (901, ""), (902, "\n\n"), (903, "line number 3\n" * 500 + "end"), (904, "ßß line number 3")]
    # Repeated rows, and an id with two texts.
    return made + odd + made[:5] + [(7, "line number 5\nonly in this text\nline number 6")]


def table(spark, rows):
    """The rows with extra columns whose names the operator also uses."""
    return spark.createDataFrame([(i, text, "d", 1, None) for i, text in rows], "doc_id long, text string, doc string, h1 int, runs string")


def test_lines_stay_in_their_first_document(spark, rows):
    found = repeated_lines.without_repeated_lines(table(spark, rows))
    assert found.columns == ["doc_id", "text", "doc", "h1", "runs"]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(expected(rows), key=str)


def test_a_line_with_many_characters_less_than_asked_stays(spark):
    kept = repeated_lines.without_repeated_lines(table(spark, [(1, "123456789"), (2, "123456789"), (3, "1234567890"), (4, "1234567890")])).collect()
    assert {r.doc_id: r.text for r in kept} == {1: "123456789", 2: "123456789", 3: "1234567890", 4: ""}


def test_bitmaps_are_run_lengths(spark):
    rows = [(1, "shared line one\nshared line two"), (2, "a\nshared line one\nshared line two\nb\nSHARED LINE ONE\nc")]
    (row,) = repeated_lines.keep_bitmaps(table(spark, rows)).collect()
    assert row.doc == 2 and [tuple(r) for r in row.runs] == [(1, 2), (1, 1)]


def test_counts_and_digests_of_documents(spark, rows, tmp_path):
    rows = [r for r in dict(rows).items() if r[0] is not None]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in repeated_lines.document_lines(spark, str(tmp_path)).collect()}
    n = lambda text: len(text.split("\n"))
    for (i, before), (_, after) in zip(rows, expected(rows), strict=True):
        n_lines, n_dropped, digest = found[i]
        assert n_lines == n(before or "") and digest == hashlib.sha256((after or "").encode()).hexdigest()
        assert n_dropped == n(before or "") - n(after or "") or after == ""


def test_no_rows(spark):
    empty = table(spark, [(1, "a")]).limit(0)
    assert repeated_lines.without_repeated_lines(empty).count() == 0
