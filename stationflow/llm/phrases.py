"""Phrases whose words occur together far more often than apart.

Counts come in stripes: each prefix keys a counter of its next words, and the
stripes of a prefix are merged entry by entry. The words are the stripe of the
empty prefix, and each longer phrase is an entry of the stripe of its prefix.
The stripes therefore hold the count of a phrase, of its prefixes, and of its
most frequent extension.

A phrase cannot be more frequent than its parts. So before phrases of one
length are counted, a Bloom filter of the frequent phrases one word shorter
tells which places in the texts can hold a frequent one. It has a bounded
size; where it errs, it only lets rare phrases be counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.ordering import top_k_per_group
from stationflow.llm.shingles import mix
from stationflow.llm.storage import Workspace
from stationflow.session import ship_package, table_path

LEAST, MOST_WORDS, REPORTED = 10, 3, 2000
#: A longer phrase stands for a shorter one if it makes up this percentage of its occurrences.
SUBSUMED = 50
#: Bytes of text whose stripes are built together.
CHUNK = 16 << 20
#: Parts of the stripe of a common prefix, and the share of all words that makes a prefix common.
SLICES, COMMON = 1024, 0.001
#: Filter bits for each frequent phrase, and the largest number of bits as a power of 2.
BITS_PER_PHRASE, MOST_BITS = 16, 27
NO_LANGUAGE = "und"

_BREAK = b"\n"
# Marks and line ends break a text into pieces; tabs separate words like spaces.
_BYTES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


class PhraseFilter:
    """A Bloom filter over phrases, given by the hashes of language and words."""

    def __init__(self, bits: int):
        self.bits = bits
        self.bytes = np.zeros(1 << (bits - 3), np.uint8)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = np.uint64(64 - self.bits)
        return (hashes >> shift).astype(np.int64), ((hashes * _ODD) >> shift).astype(np.int64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        a, b = ((self.bytes[p >> 3] >> (p & 7).astype(np.uint8)) & 1 for p in self.places(hashes))
        return (a & b).astype(bool)


def _hashed(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase; ``words`` has the hashes of all first words, all second words and so on."""
    start = np.full(len(words[0]), xxhash.xxh3_64_intdigest(lang.encode()), np.uint64)
    return reduce(lambda h, word: mix(h * _ODD + word), words, start)


def _word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def _stripes(lang: str, texts: list[bytes], length: int, parts: PhraseFilter | None, common: set[tuple[str, str]] | None) -> pa.RecordBatch:
    """The stripes of all prefixes of ``length - 1`` words in some texts of one language.

    The stripe of a ``common`` prefix (None: of any) is cut by a hash of the
    next word, so that no task has to merge all of it.
    """
    text = _BREAK.join(texts).lower().translate(_BYTES).replace(_BREAK, b" \n ")
    tokens = pc.split_pattern(pa.array([text], pa.large_binary()), b" ").flatten().dictionary_encode()
    names, ids = tokens.dictionary.cast(pa.binary()).cast(pa.string()), tokens.indices.to_numpy()
    ids = ids[ids != pc.index(tokens.dictionary, b"").as_py()].astype(np.int64)
    word = ids != pc.index(tokens.dictionary, _BREAK).as_py()
    hashes = _word_hashes(tokens.dictionary)
    n, many = max(0, len(ids) - length + 1), len(names)
    inside = reduce(np.logical_and, (word[j : j + n] for j in range(length)))
    if parts is not None:
        each = hashes[ids]
        frequent = parts.may_hold(_hashed(lang, [each[j : j + n + 1] for j in range(length - 1)]))
        inside &= frequent[:-1] & frequent[1:]
    at = np.flatnonzero(inside)

    # Prefixes get numbers; ``words`` has the words of each number, by place in the prefix.
    number, words = (ids[at], [np.arange(many)]) if length > 1 else (np.zeros(len(at), np.int64), [])
    for j in range(1, length - 1):
        pairs, number = np.unique(number * many + ids[at + j], return_inverse=True)
        words = [*(w[pairs // many] for w in words), pairs % many]
    phrases, counts = np.unique(number * many + ids[at + length - 1], return_counts=True)
    number, after = np.divmod(phrases, max(1, many))
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    prefixes = pc.binary_join_element_wise(*(names.take(pa.array(w[number[starts]])) for w in words), " ") if words else pa.array([""] * len(starts), pa.string())

    owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(after)))
    cut = np.array([common is None or (lang, p) in common for p in prefixes.to_pylist()], bool)[owner]
    piece = np.where(cut, (hashes[after] % np.uint64(SLICES)).astype(np.int64), 0)
    order = np.argsort(owner * SLICES + piece, kind="stable")
    owner, piece, after, counts = owner[order], piece[order], after[order], counts[order]
    starts = np.flatnonzero(np.diff(owner * SLICES + piece, prepend=-1))
    nexts = pa.MapArray.from_arrays(pa.array(np.append(starts, len(after)).astype(np.int32)), names.take(pa.array(after)), pa.array(counts))
    columns = [pa.array([lang] * len(starts), pa.string()), prefixes.take(pa.array(owner[starts])), pa.array(piece[starts].astype(np.int32)), nexts]
    return pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "slice", "nexts"])


def _merged(docs: DataFrame, length: int, parts: PhraseFilter | None, common: set[tuple[str, str]] | None) -> DataFrame:
    """All phrases of ``length`` words, as entries of their prefixes' merged stripes: lang, prefix, next and n."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= CHUNK:
                    yield from (_stripes(key, texts, length, parts, common) for key, texts in held.items())
                    held, size = {}, 0
        yield from (_stripes(key, texts, length, parts, common) for key, texts in held.items())

    stripes = docs.mapInArrow(run, "lang string, prefix string, slice int, nexts map<string,long>").repartition("lang", "prefix", "slice")
    entries = stripes.select("lang", "prefix", "slice", F.explode("nexts").alias("next", "n"))
    return entries.groupBy("lang", "prefix", "slice", "next").agg(F.sum("n").alias("n")).drop("slice")


def _filter_of(phrases: DataFrame, count: int) -> PhraseFilter:
    """A filter that holds the given phrases (lang, phrase)."""
    made = PhraseFilter(min(MOST_BITS, max(12, int(count * BITS_PER_PHRASE).bit_length())))
    ship_package(phrases.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = batch.filter(pc.equal(batch.column(0), lang)).column(1).cast(pa.binary())
                words = pc.split_pattern(own, b" ")
                each = _word_hashes(words.flatten()).reshape(len(own), -1)
                places = np.unique(np.concatenate(made.places(_hashed(lang, list(each.T)))))
                yield pa.RecordBatch.from_arrays([pa.array(places)], ["place"])

    places = phrases.select("lang", "phrase").mapInArrow(run, "place long")
    # Long values of 64 places each: at most 2**21 of them.
    filled = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toPandas()
    made.bytes.view("<i8")[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return made


def count_phrases(docs: DataFrame, most_words: int, least: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``most_words`` words with ``least`` occurrences or more, and the number of words of each language.

    ``docs`` has the columns lang and text (binary), without nulls. The first
    result has the columns lang, phrase, n_words, prefix and a (occurrences).
    """
    words = work.keep(_merged(docs, 1, None, None), "words")
    totals = work.keep(words.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    all_words = totals.agg(F.sum("n")).first()[0] or 0
    levels = []
    for length in range(1, most_words + 1):
        if length > 1:
            words = _merged(docs, length, _filter_of(levels[-1], levels[-1].count()), common)
        phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
        found = words.where(F.col("n") >= least).select("lang", phrase.alias("phrase"), F.lit(length).alias("n_words"), "prefix", F.col("n").alias("a"))
        levels.append(work.keep(found, f"phrases-{length}"))
        # At most 1 / COMMON phrases of one length make up so large a share.
        common = {(r.lang, r.phrase) for r in levels[-1].where(F.col("a") >= COMMON * all_words).collect()}
    return reduce(DataFrame.unionByName, levels), totals


def score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts below 10**15."""
    return F.expr(f"(1000000BD * (cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)))) div (cast({left} as decimal(15,0)) * cast({right} as decimal(15,0)))")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    most_words: int = MOST_WORDS,
    least: int = LEAST,
    subsumed: int = SUBSUMED,
    reported: int = REPORTED,
) -> DataFrame:
    """The strongest collocations of 2 to ``most_words`` words in each language.

    Words are separated by spaces and tabs, A-Z count as lower case, and no
    phrase reaches over a line end or one of ``.,;:!?``. With a occurrences of
    a phrase, l of its first words and r of the rest, its score is
    floor(1000000 * a * a / (l * r)) at the cut where that is lowest. Phrases
    with fewer than ``least`` occurrences are left out, and so are those whose
    words lie in a longer one with at least ``subsumed`` percent of their
    occurrences. Returns the first ``reported`` of each language: lang, rank,
    phrase, a, l, r, n (words of the language) and score.

    A null text counts as empty, a null language as ``und``, and repeated rows
    count each time. Without frequent phrases the result is empty.
    """
    work = Workspace(docs.sparkSession, "phrases")
    lang, text = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)), F.col(text_col).cast("string")
    found, totals = count_phrases(docs.where(text.isNotNull()).select(lang.alias("lang"), text.cast("binary").alias("text")), most_words, least, work)
    counts = found.select("lang", "phrase", "a")
    candidates = found.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    scored = cuts.withColumn("score", score("a", "l", "r")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("n_words") - size + 1), lambda start: joined(start, size)))))
    longer = candidates.where("n_words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < subsumed * F.col("a"), F.lit(True)))
    ranked = top_k_per_group(own.select("lang", "phrase", "a", "cut.*"), ["lang"], [F.desc("score"), F.desc("a"), "phrase"], reported)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations(spark.read.parquet(table_path(tables, "documents")))
