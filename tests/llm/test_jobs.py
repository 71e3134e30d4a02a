"""Whole jobs over tables: plain versions of their counts, held-out rows, and the corpus pipeline."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from stationflow.llm import archives, language, mixing, personal_data, quality, toxicity
from stationflow.llm.text_statistics import COUNTS, describe


def test_text_counts_equal_a_plain_count():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "b", "é", "日", "#", "|", " ", " ", "\n", "\n", "\t", "\x0b", "\xa0"], k=rng.randint(0, 60)))
        words = re.findall("[^ \t-\r]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
        plain = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert dict(zip(COUNTS, describe(text)[0], strict=True)) == dict(zip(COUNTS, plain, strict=True)), repr(text)


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_plain_identifiers_equal_their_patterns():
    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    rng, seen = random.Random(4), Counter()
    for _ in range(20_000):
        # Made-up strings of the characters that identifiers consist of.
        text = "".join(rng.choices(["a", "@", ".", "-", "+", " ", "(", "é", "0", "1", "25", "4242", "10.0"], k=rng.randint(1, 18)))
        expected = sorted((m.start(), k, m.end()) for k, (pattern, passes) in enumerate(kinds) for m in re.finditer(pattern, text) if passes(m[0]))
        assert personal_data.plain_spans(text) == expected, repr(text)
        seen.update(k for _, k, _ in expected)
    assert len(seen) == len(kinds) and min(seen.values()) > 20


def test_archived_pages_equal_a_plain_grouping(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, f"http://host/{i}", rng.choice([None, "", "é" * 499, "é" * 500, "x" * 1000, "y" * 3000])) for i in rng.sample(range(1000), 80)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5).write.parquet(str(tmp_path / "pages.parquet"))
    largest = {}
    for i, _, html in rows:
        largest[html] = max(i, largest.get(html, i))
    expected = set()
    for i, _, html in rows:
        payload = (html or "").encode()
        first = i if len(payload) < 1000 else largest[html]
        expected.add((i, len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if first == i else ("revisit", first))))
    found = archives.page_archive_records(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("job,parts,held", [(language.document_languages, 4, 2), (toxicity.document_toxicity, 5, 0), (quality.document_quality, 5, 0)])
def test_scores_cover_every_document(spark, tables_small, job, parts, held):
    ids = [r.doc_id for r in spark.read.parquet(f"{tables_small}/documents.parquet").select("doc_id").collect()]
    rows = job(spark, tables_small).collect()
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held) for r in rows)


def test_mixing_job_repeats_whole_documents(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    mixed = mixing.mixed_documents(spark, tables_small).select(docs.columns).collect()
    given = set(map(tuple, docs.collect()))
    assert set(map(tuple, mixed)) <= given
    assert abs(len(mixed) - len(given)) < 5 * len(given) ** 0.5
    assert {r.source for r in mixed} == {r.source for r in docs.collect()}


def test_pipeline_stages_take_effect(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(2000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    copied = text(120)
    # Made-up documents: 60 clean ones, one with an address, three near copies, a short and a missing one.
    rows = [(i, text(100), f"s{i % 2}") for i in range(60)]
    rows += [(100, text(80) + " write to jo@mail.example", "s0"), (101, copied, "s1"), (102, copied + " end", "s1"), (103, copied, "s0"), (104, "too short", "s0"), (105, None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept, stages = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        stages[name] = {r.doc_id: r.text for r in kept.collect()}
    ruled, unique, redacted, mixed = stages.values()
    assert not {104, 105} & set(ruled) and len(ruled) >= 55
    copies = {101, 102, 103}
    assert set(unique) == set(ruled) - copies | {min(copies & set(ruled))}
    assert set(redacted) == set(unique) and all("jo@mail" not in t for t in redacted.values())
    assert [i for i in unique if unique[i] != redacted[i]] == [i for i in unique if i == 100]
    assert mixed.items() <= redacted.items()
    out = corpus_pipeline.run(spark, str(tmp_path))
    # The vocabulary marks word ends and decodes tokens apart; letters and marks have to survive.
    bare = lambda t: re.sub(r"\s", "", t.replace("</w>", "")).lower()
    rows = out.collect()
    assert len(rows) > 30 and {(r.doc_id, bare(r.text)) for r in rows} <= {(i, bare(t)) for i, t in redacted.items()}
    assert min(len(r.ids) for r in rows) > 0
