"""Collocations against a plain count of all phrases, on small texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stationflow.llm import phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, most_words=3, least=10, reported=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p, a in candidates.items():
            if not any(inside(p, q) and 100 * b >= 50 * a for q, b in candidates.items()):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for place, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:reported]):
            found.add((lang, place + 1, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "The", "of", "new", "york", "city", "état", "État", "x\x00y", "a-b", " ", "end."]
    made = [(rng.choice(["en", "fr", None, ""]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    return made + made[:20] + [("en", None), ("en", ""), ("de", " \n.,"), ("en", "again and " * 3000), (None, None)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "p", 1) for r in rows], "lang string, text string, phrase string, n int")


@pytest.mark.parametrize("options", [{}, {"most_words": 4, "reported": 7}, {"most_words": 2, "least": 3}])
def test_collocations_equal_a_plain_count(spark, rows, options):
    found = phrases.collocations(table(spark, rows), **options).collect()
    assert {tuple(r) for r in found} == expected(rows, **options) and found


def test_texts_dealt_to_many_tasks(spark, rows):
    many = table(spark, rows).repartition(5)
    assert {tuple(r) for r in phrases.collocations(many).collect()} == expected(rows)


def test_scores_of_large_counts_are_exact(spark):
    a, left, right = 999_999_999_999, 999_999_999_999_999, 1_000_000_000_001
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.score("a", "l", "r").alias("s")).first()
    assert row.s == 1_000_000 * a * a // (left * right)


def test_no_frequent_phrases(spark):
    assert phrases.collocations(table(spark, [("en", "one two three"), (None, None)])).count() == 0
    assert phrases.collocations(table(spark, [("en", "x")]).limit(0)).count() == 0


def test_phrases_of_documents(spark, rows, tmp_path):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {tuple(r) for r in phrases.document_phrases(spark, str(tmp_path)).collect()} == expected(rows)
