"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from stationflow.llm import archives, byte_pairs, inner_products, language, mixing, near_duplicates, personal_data, quality, toxicity
from stationflow.llm.text_statistics import describe

LONG = "one two three four five six seven eight nine ten eleven twelve " * 3


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def docs(spark, rows):
    """Rows (id, text), with an extra column whose name the operators also use."""
    return spark.createDataFrame([(i, t, "s1" if i and i % 3 else None, 1) for i, t in rows], "doc_id long, text string, source string, score int")


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(3), [(None, "a b c d e f"), (900, None), (901, ""), (902, " \n"), (903, "a B"), (904, "A b"), (905, "a b c")]
    for family in range(6):
        base = words(rng, 60).split()
        for copy in range(12):
            changed = list(base)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(60)] = "changed"
            rows.append((family * 20 + copy, " ".join(changed)))
    rows.append(rows[-1])
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets if i is not None}
    for _ in range(10):
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id])
        assert (r.component_id, r.kept) == (group.get(r.doc_id), r.doc_id is None or group[r.doc_id] == r.doc_id)
    kept = near_duplicates.without_near_duplicates(docs(spark, rows)).collect()
    assert Counter(r.doc_id for r in kept) == Counter([None, *{g for g in group.values()}])


def test_near_duplicates_of_ids_with_several_texts(spark):
    rng = random.Random(4)
    a, b, c = (words(rng, 60) for _ in range(3))
    rows = [(1, a), (5, a + " more"), (5, b), (7, b + " more"), (7, c), (7, c), (7, c + " more"), (7, None)]
    found = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == {(1, 1, True): 1, (5, 1, False): 2, (7, 1, False): 5}
    kept = Counter((r.doc_id, (r.text or "").removesuffix(" more")) for r in near_duplicates.without_near_duplicates(docs(spark, rows)).collect())
    assert kept == Counter([(1, a), (5, b), (7, c), (7, "")])


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates.near_duplicates(docs(spark, []).limit(0)).count() == 0


def test_personal_data_spans(spark):
    # Made-up identifiers.
    text = "mail ann@mail.example.org or call +1 (555) 010-9999, 10.0.0.255 not 10.0.0.256; 4111 1111 1111 1111; ann (at) mail dot org"
    rows = personal_data.find_personal_data(docs(spark, [(1, text), (2, None), (3, "")])).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start : s.end], s.disguised) for s in rows[0].spans] == [
        ("email", "ann@mail.example.org", False),
        ("phone", "+1 (555) 010-9999", False),
        ("ip", "10.0.0.255", False),
        ("card", "4111 1111 1111 1111", False),
        ("email", "ann (at) mail dot org", True),
    ]
    assert rows[1].spans == rows[2].spans == []
    redacted = personal_data.redact_personal_data(docs(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert redacted[0].text == "mail [EMAIL] or call [PHONE], [IP] not 10.0.0.256; [CARD]; [EMAIL]" and redacted[1].text is None


def test_addresses_with_a_bare_at():
    # Made-up addresses.
    assert personal_data.redact("write to jane at example.com for details") == "write to [EMAIL] for details"
    assert personal_data.redact("an jane at mail.example.com") == "an [EMAIL]"
    for text in ("sold at 3.50 each", "we meet at 10.30.", "we meet at 7.30pm"):
        assert personal_data.redact(text) == text


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        # Made-up numbers.
        ("call +44 7700 nine 00 123 now", "call [PHONE] now"),
        ("call +44 7700-900-12-three, please", "call [PHONE], please"),
        ("card 4111 one 111 1111 1111, paid", "card [CARD], paid"),
        ("card 4111-1111-1111-111-One", "card [CARD]"),
        ("host 10.zero.0.5 is down", "host [IP] is down"),
        ("host 19 two.168.0.1 is down", "host [IP] is down"),
        ("host two 192.168.0.one is down", "host two [IP] is down"),
        ("one two seven dot zero dot zero dot one", "[IP]"),
        ("use one 10.0.0.5 here", "use one [IP] here"),
        ("one of 12 and 3 of two", "one of 12 and 3 of two"),
        ("10 ſeven, 10 fıve, 10 fİve", "10 ſeven, 10 fıve, 10 fİve"),
    ],
)
def test_single_spelled_digits(text, redacted):
    assert personal_data.redact(text) == redacted


def test_document_personal_data_columns(spark, tmp_path):
    # Made-up identifiers.
    docs(spark, [(1, "a@b.example, 10.0.0.1 and c (at) d dot org"), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    first, second = personal_data.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(first)[:5] == (1, 1, 1, 0, 0) and first.spans == "email:0:11,ip:13:21,email:26:42"
    assert first.base_sha256 == hashlib.sha256(b"email:0:11,ip:13:21").hexdigest()
    assert tuple(second) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1000
    rows = [(1, "http://a/\n", page), (5, None, page), (3, "http://c/", page), (4, "http://d/", "short"), (6, "http://e/", "short"), (7, "http://f/", None), (None, "http://g/", page)]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path / "w")).collect()}
    for i, _, html in rows:
        r = found[i]
        assert r.payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", 5) if i in (1, 3) else ("response", None))
        assert bytes(r.payload) == (b"" if i in (1, 3) else (html or "").encode())


def test_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 1, (300, 8)).astype(np.float32) * rng.uniform(0.1, 3, (300, 1)).astype(np.float32)
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (550, [1.0] * 7 + [float("nan")]), (600, [1.0] * 7 + [None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    x = np.floor(256 * vectors.astype(float))
    expected = set()
    for q in range(0, 300, 50):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert set(map(tuple, inner_products.top_inner_products(table, table.where("vec_id % 50 = 0")).collect())) == expected
    assert inner_products.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_inner_products_of_many_queries_in_slices(spark, monkeypatch):
    rows = [(i, [float(v) for v in np.random.default_rng(i).integers(-9, 9, 3 + i % 2)]) for i in range(120)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = sorted(map(tuple, inner_products.top_inner_products(table, table).collect()))
    for name, size in (("VECTORS_PER_BLOCK", 8), ("QUERIES_PER_BLOCK", 4), ("SLICE_BLOCKS", 3)):
        monkeypatch.setattr(inner_products, name, size)
    assert sorted(map(tuple, inner_products.top_inner_products(table, table).collect())) == whole
    assert len(whole) == 5 * len(rows)


def test_byte_pairs_equal_the_library(spark):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))
    rng = random.Random(8)
    texts = [None, "", " \n", "I'LL don't!!  42 <|endoftext|>x", "ΑΣ ΣΑΣ naïve café 日本", "a" * 5000, "ab" * 700]
    texts += ["".join(rng.choices("abehtnrs éß'.,1 ", k=80)) for _ in range(200)]
    rows = byte_pairs.decode(byte_pairs.encode(docs(spark, enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_mixing_reaches_target_rates(spark):
    rows = [(i, f"text {i}", "large" if i % 4 else "small") for i in range(8000)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, weights={"large": 0.5, "small": 0.5})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"large", "small"} and all(3700 < n < 4300 for n in counts.values())
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixed.collect()), key=str)
    repeats = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    # Poisson with mean 2: 27 % of the documents twice, 18 % three times.
    assert abs(repeats[2] / 2000 - 0.27) < 0.04 and abs(repeats[3] / 2000 - 0.18) < 0.04
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_a_small_source_with_a_large_share(spark):
    rows = [(i, f"text {i}", "large") for i in range(20_000)] + [(-1, "alone", "small")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, weights={"large": 0.95, "small": 0.05})
    alone = mixed.where("source = 'small'")
    # Poisson with mean 1000: within five standard deviations, and no copy number twice.
    assert abs(alone.count() - 1000) < 160 and alone.select("copy").distinct().count() == alone.count()


def test_signs_are_no_letters():
    assert not any(map(language.has_letter, ("", "½ ² ①", "12 _ !")))
    assert language.has_letter("½ é")


def test_revisits_of_an_id_with_two_payloads(spark, tmp_path):
    first, second = "a" * 1500, "b" * 1600
    rows = [(9, "u", first), (9, "u", second), (1, "v", first), (2, "w", second)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = archives.page_archive_records(spark, str(tmp_path)).collect()
    expected = [(i, len(html), hashlib.sha1(html.encode()).hexdigest(), "response" if i == 9 else "revisit", None if i == 9 else 9) for i, _, html in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_text_statistics_of_small_texts():
    assert describe(None)[0] == describe(" \n")[0] == (0, 0, 0, 0, 0)
    assert describe("a b c\nx\na b c\n \n \nx # é")[0] == (10, 10, 1, 1, 8)


def test_models_tell_held_out_rows_apart(spark):
    rng, rows, labels = random.Random(9), [], []
    for i in range(400):
        junk, rude = i % 4 == 0, i % 5 == 0
        text = words(rng, 80, "abcdefghij" if i % 2 else "qrstuvwxyz")
        text = " ".join(w + "###" if junk else w for w in text.split())
        rows.append((i, text + (" nasty vile" if rude else "")))
        if i < 300:
            labels.append((i, int(not junk), int(rude), "first" if i % 2 else "second"))
    rows += [(1000, None), (1001, ""), (1002, "!! 12")]
    table = docs(spark, rows)
    labels = spark.createDataFrame(labels, "doc long, good int, rude int, lang string")
    scores = {r.doc_id: r.score for r in quality.score_quality(table, labels.select("doc", labels.good.alias("label"))).collect()}
    assert len(scores) == len(rows) and all((scores[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400))
    kept = {r.doc_id: r.kept for r in quality.apply_quality_rules(table, labels.select("doc", labels.good.alias("label"))).collect()}
    assert sum(kept[i] == (i % 4 > 0) for i in range(300, 400)) >= 97 and not kept[1000]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, labels.select("doc", labels.rude.alias("label"))).collect()}
    assert len(scores) == len(rows) and all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400))
    from stationflow.llm.storage import Workspace

    network = language.train(table.selectExpr("doc_id doc", "text"), labels.select("doc", labels.lang.alias("label")), Workspace(spark, "test"))
    found = {r.doc_id: r.lang_pred for r in language.identify(table, network).collect()}
    assert all(found[i] == ("first" if i % 2 else "second") for i in range(300, 400))
    assert {found[i] for i in (1000, 1001, 1002)} == {"und"}


def test_nearest_examples_equal_brute_force():
    """Cosines over all terms: the best of every text, its votes and its evidence."""
    rng = np.random.default_rng(2)
    names = [chr(97 + k // 26) + chr(97 + k % 26) for k in range(600)]
    odds = 1 / np.arange(1, 601)
    texts = [" ".join(rng.choice(names, rng.integers(1, 60), p=odds / odds.sum())) for _ in range(700)]
    weights, toxic, share = rng.uniform(0.001, 4, 600), rng.integers(0, 2, 600).astype(float), rng.uniform(1, 2, 600)
    places = {t: k for k, t in enumerate(names)}
    full = np.zeros((700, 600))
    for k, text in enumerate(texts):
        for t, n in Counter(text.split()).items():
            full[k, places[t]] = (1 + np.log(n)) * weights[places[t]]
    square = (full**2).sum(axis=1)
    full /= np.sqrt(square)[:, None]
    index = toxicity.ExampleIndex(*toxicity.known_terms(texts[:600], places), weights, toxic, share, np.arange(600))
    scores, nearest, found = index.score(texts[600:], places)
    assert found.all()
    for k in range(100):
        cosines = full[:600] @ full[600 + k]
        best = np.argsort(-cosines, kind="stable")[:15]
        vote = cosines[best] ** 2 * share[best] * square[600 + k] / (square[600 + k] + 1)
        steady = 0.05 * np.median(share)
        assert np.isclose(scores[k], ((vote * toxic[best]).sum() + steady * index.prior) / (vote.sum() + steady))
        assert np.isclose(cosines[nearest[k]], cosines.max())


def test_every_term_has_a_weight():
    term, toxic = np.array([0, 0, 1, 2, 2]), np.array([1.0, 1, 0, 1, 0])
    weights = toxicity.difference(term, toxic, 2, 4, 4)
    assert (weights > 0).all() and weights[0] > weights[1] > weights[2] == weights[3]


def test_texts_without_labels_or_examples(spark):
    none = spark.createDataFrame([], "doc long, label int")
    rows = toxicity.score_toxicity(docs(spark, [(1, "some text"), (2, None)]), none).collect()
    assert [(r.score, r.evidence) for r in rows] == [(0.0, None)] * 2
    assert toxicity.score_toxicity(docs(spark, []).limit(0), none).count() == 0
