"""Toxicity from the nearest labelled examples.

Every text is a TF-IDF vector over all terms of the examples, in which terms
that toxic and other examples use alike weigh little. Its nearest examples by
cosine vote on its score, nearer ones with more weight, and the closest of them
is its evidence. The search is exact. Rare terms have inverted lists, which are
added up for a whole batch of texts. The few terms with the longest lists are
kept as blocks of examples with each term's largest weight per block; a block
is multiplied out only for texts that may have one of their nearest in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.samples import labelled_sample, remainder
from stationflow.llm.storage import Workspace, map_batches
from stationflow.session import ship_package, table_path

#: Labelled examples of each class.
EXAMPLES = 3000
NEIGHBOURS = 15
#: Examples in a block, and terms whose lists are kept in blocks.
BLOCK, COMMON_TERMS = 128, 512
#: Chi-squared at which a term has a quarter of its full weight: about one chance in a million that both classes use it alike.
DIFFERENT = 24.0
TOXIC = 0.5
_TERM = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> Counter[str]:
    """How often a text has each run of letters, in lower case."""
    return Counter(_TERM.findall(text.lower())) if text else Counter()


def known_terms(texts: list[str | None], places: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, place of the term and count for each known term of some texts."""
    found = [(k, places[t], n) for k, text in enumerate(texts) for t, n in terms(text).items() if t in places]
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def difference(term: np.ndarray, toxic: np.ndarray, n_toxic: float, n: int, n_terms: int) -> np.ndarray:
    """A weight for each term, below 1: how surely toxic and other examples differ in using it.

    ``term`` and ``toxic`` give term and class for each term of each of ``n``
    examples. The weight follows chi-squared over examples. It is above 0 for
    every term, so a text without any clear term is still compared by the others.
    """
    a, b = (np.bincount(term, weights=side, minlength=n_terms) for side in (toxic, 1 - toxic))
    other = n - n_toxic
    chi = (a * other - b * n_toxic) ** 2 * n / np.maximum((a + b) * (n - a - b) * max(1, n_toxic * other), 1)
    return ((chi + 0.01) / (chi + 0.01 + DIFFERENT)) ** 2


class ExampleIndex:
    """Examples as unit vectors, for finding those with the largest cosines.

    ``owner``, ``term`` and ``count`` have an entry for each term of each
    example, ``weights`` one for each term, and the others one for each example.
    """

    def __init__(self, owner: np.ndarray, term: np.ndarray, count: np.ndarray, weights: np.ndarray, toxic: np.ndarray, share: np.ndarray, ids: np.ndarray):
        self.weights = weights
        value = self.unit(owner, term, count, len(ids))
        # Alike examples share a block: they are ordered by their strongest term.
        strongest = np.full(len(ids), -1)
        rising = np.argsort(value, kind="stable")
        strongest[owner[rising]] = term[rising]
        order = np.lexsort((ids, strongest))
        place = np.argsort(order)
        self.toxic, self.share, self.ids = toxic[order], share[order], ids[order]
        self.blocks = max(1, -(-len(ids) // BLOCK))
        owner = place[owner]
        # What examples say on average stands for texts without any known term, and steadies all votes.
        self.prior = float((toxic * share).sum() / share.sum()) if share.sum() > 0 else 0.0

        lists = np.bincount(term, minlength=len(weights))
        common = np.argsort(-lists, kind="stable")[:COMMON_TERMS]
        self.column = np.full(len(weights), -1)
        self.column[common] = np.arange(len(common))
        dense = self.column[term] >= 0
        self.common = np.zeros((self.blocks * BLOCK, len(common)))
        self.common[owner[dense], self.column[term[dense]]] = value[dense]
        self.common = self.common.reshape(self.blocks, BLOCK, -1)
        self.most = self.common.max(axis=1)
        by_term = np.flatnonzero(~dense)[np.argsort(term[~dense], kind="stable")]
        self.examples, self.values = owner[by_term].astype(np.int32), value[by_term]
        self.ends = np.cumsum(np.bincount(term[by_term], minlength=len(weights)))

    def squares(self, owner: np.ndarray, term: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
        """The squared length of each text's vector: large where it has terms that tell the classes apart."""
        return np.bincount(owner, weights=((1 + np.log(count)) * self.weights[term]) ** 2, minlength=n)

    def unit(self, owner: np.ndarray, term: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
        """The entries of vectors of length 1."""
        return (1 + np.log(count)) * self.weights[term] / np.sqrt(np.maximum(self.squares(owner, term, count, n), 1e-300))[owner]

    def cosines(self, owner: np.ndarray, term: np.ndarray, count: np.ndarray, n: int, k: int) -> np.ndarray:
        """Cosines of ``n`` texts with all examples; those that cannot be among the ``k`` largest may be -1."""
        value = self.unit(owner, term, count, n)
        dense = self.column[term] >= 0
        query = np.zeros((n, self.common.shape[2]))
        query[owner[dense], self.column[term[dense]]] = value[dense]
        owner, term, value = owner[~dense], term[~dense], value[~dense]
        starts = np.where(term > 0, self.ends[term - 1], 0)
        sizes = self.ends[term] - starts
        entry = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        width = self.blocks * BLOCK
        scores = np.bincount(np.repeat(owner * width, sizes) + self.examples[entry], weights=np.repeat(value, sizes) * self.values[entry], minlength=n * width)
        scores = scores.reshape(n, self.blocks, BLOCK)
        bound = scores.max(axis=2) + query @ self.most.T

        def multiply(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                own = np.flatnonzero(wanted[:, block])
                scores[own, block] += query[own] @ self.common[block].T

        first = np.zeros(bound.shape, bool)
        first[np.arange(n), bound.argmax(axis=1)] = True
        multiply(first)
        # The k-th best of its most promising block is a cosine that the others of a text have to reach.
        least = np.partition(scores[first], BLOCK - k, axis=1)[:, BLOCK - k]
        rest = ~first & (bound >= least[:, None] - 1e-9)
        multiply(rest)
        scores[~(first | rest)] = -1
        return scores.reshape(n, width)[:, : len(self.ids)]

    def score(self, texts: list[str | None], places: dict[str, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the probability of being toxic, the id of its nearest example, and whether it has one."""
        if not len(self.ids):
            return np.full(len(texts), self.prior), np.zeros(len(texts), np.int64), np.zeros(len(texts), bool)
        found = (*known_terms(texts, places), len(texts))
        cosines = np.round(self.cosines(*found, k), 11)
        # Ties go to the first example; the steps are too small to change any other order.
        ordered = cosines - np.arange(len(self.ids)) * (1e-12 / len(self.ids))
        best = np.argpartition(-ordered, min(k, len(self.ids)) - 1, axis=1)[:, :k]
        near = np.maximum(np.take_along_axis(cosines, best, axis=1), 0)
        # Whatever is nearest to a text without any clear term says little, so its score stays close to the average.
        clear = self.squares(*found) / (self.squares(*found) + 1)
        vote = near**2 * self.share[best] * clear[:, None]
        steady = 0.05 * np.median(self.share)
        scores = ((vote * self.toxic[best]).sum(axis=1) + steady * self.prior) / (vote.sum(axis=1) + steady)
        return scores, self.ids[ordered.argmax(axis=1)], near.max(axis=1) > 0


def _examples(sample: DataFrame) -> pa.Table:
    """Id, label, size of the label's class, terms and their counts of every example."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [terms(text) for text in batch.column(3).to_pylist()]
        columns = [pa.array([list(f) for f in found], pa.list_(pa.string())), pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["doc", "label", "n_label", "terms", "counts"])

    made = map_batches(sample.select("doc", "label", "n_label", "text"), step, "doc long, label int, n_label long, terms array<string>, counts array<long>")
    return made.orderBy("doc").toArrow()


def _document_frequencies(docs: DataFrame, places: dict[str, int]) -> tuple[int, np.ndarray]:
    """The number of texts, and how many of them have each term. Every task adds up its own texts first."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(places) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            total[:-1] += np.bincount(known_terms(batch.column(0).to_pylist(), places)[1], minlength=len(places))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(places) + 1, np.int64)
    found[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return int(found[-1]), found[:-1]


def _index(examples: pa.Table, docs: DataFrame) -> tuple[ExampleIndex, dict[str, int]]:
    lists = examples["terms"].combine_chunks()
    encoded = lists.flatten().dictionary_encode()
    places = {t: k for k, t in enumerate(encoded.dictionary.to_pylist())}
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    term, count = encoded.indices.to_numpy().astype(np.int64), examples["counts"].combine_chunks().flatten().to_numpy()
    toxic, n_label = (examples[c].to_numpy().astype(float) for c in ("label", "n_label"))
    n_docs, frequency = _document_frequencies(docs, places)
    weights = np.log(1 + n_docs / np.maximum(frequency, 1)) * difference(term, toxic[owner], toxic.sum(), len(toxic), len(places))
    share = n_label / np.maximum(1, np.where(toxic == 1, toxic.sum(), (1 - toxic).sum()))
    return ExampleIndex(owner, term, count, weights, toxic, share, examples["doc"].to_numpy()), places


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (probability of being toxic) and ``evidence`` (id of the nearest example) of every whole text.

    ``labels`` has the columns doc and label (1: toxic, 0: not); up to
    ``EXAMPLES`` of each serve as examples. Document frequencies cover all
    texts, and repeated rows count each time. A text that shares no term with
    an example, such as a null or empty one, gets the share of toxic texts
    among the labelled ones, and no evidence.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    sample = labelled_sample(docs, labels.where("label in (0, 1)").select("doc", F.col("label").cast("int")), EXAMPLES, work).dropDuplicates(["doc"])
    index, places = _index(_examples(sample), docs)

    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, nearest, found = index.score(batch.column(1).to_pylist(), places)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(nearest, pa.int64(), mask=~found)], ["doc_id", "score", "evidence"])

    return map_batches(docs, vote, "doc_id long, score double, evidence long")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(table_path(tables, t)) for t in ("documents", "labels"))
    held_out = remainder("doc_id", 5) == 0
    scored = score_toxicity(docs, labels.where(~held_out).select(F.col("doc_id").alias("doc"), F.col("toxic").alias("label")))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")
