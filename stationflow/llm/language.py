"""Language identification by a small convolutional network over bytes.

A text's bytes are cut into windows of fixed length. Filters of several widths
run over each window, the largest response of each filter feeds a softmax over
languages, and a text's windows are averaged. The network is trained in numpy
on windows of labelled texts. A filter's response is a sum of table lookups;
for scoring, the tables of neighbouring bytes are added up beforehand, which
halves the lookups.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.samples import labelled_sample, remainder
from stationflow.llm.storage import Workspace, map_batches
from stationflow.session import table_path

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Texts per language and windows per text that the network learns from.
TRAINING_TEXTS, TRAINING_WINDOWS = 800, 4
UNKNOWN = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")
#: Windows scored at once.
_ROWS = 512


def _codes() -> np.ndarray:
    """One of 64 codes per byte value: letters without case, one for other ASCII, and folded bytes of longer characters."""
    code = np.zeros(256, np.uint8)
    for b in range(256):
        if chr(b).isascii() and chr(b).isalpha():
            code[b] = ord(chr(b).lower()) - ord("a") + 1
        elif 0x80 <= b < 0xC0:
            code[b] = 27 + b % 32
        elif b >= 0xC0:
            code[b] = 59 + b % 5
    return code


_CODES = _codes()


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs such as ½ and ² are none."""
    return any(m[0].isalpha() for m in _WORD_CHARACTER.finditer(text))


def windows(text: bytes) -> np.ndarray:
    """Codes of a text's consecutive windows; the last one is filled up with spaces."""
    codes = _CODES[np.frombuffer(text, np.uint8)]
    rows = max(1, -(-len(codes) // WINDOW))
    return np.pad(codes, (0, rows * WINDOW - len(codes))).reshape(rows, WINDOW)


class ByteNetwork:
    """Filters, max pooling and softmax; ``languages`` names the outputs."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def fit(self, x: np.ndarray, y: np.ndarray, passes: int = 8, rate: float = 0.01, seed: int = 6) -> None:
        """Train with Adam on windows ``x`` of languages ``y``."""
        rng = np.random.default_rng(seed)
        values = [*self.filters, self.out]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(passes):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                step += 1
                for v, g, m, s in zip(values, self._gradients(x[rows], y[rows]), first, second, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        pooled, places = [], []
        for table in self.filters:
            n = WINDOW - len(table) + 1
            response = sum(table[j][x[:, j : j + n]] for j in range(len(table)))
            places.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        hidden = np.concatenate([*pooled, np.ones((len(x), 1), np.float32)], axis=1)
        error = self._softmax(hidden @ self.out)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back, out = error @ self.out.T, []
        for k, (table, place) in enumerate(zip(self.filters, places, strict=True)):
            g, part = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(len(table)):
                np.add.at(g[j], (np.take_along_axis(x, place + j, 1), np.arange(FILTERS)[None]), part)
            out.append(g)
        return [*out, hidden.T @ error]

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def prepare(self) -> None:
        """Add up the tables of neighbouring bytes."""
        pair = lambda a, b: (a[:, None] + b[None]).reshape(64 * 64, FILTERS)
        two, three, four = self.filters
        self._tables = (pair(*two), pair(three[0], three[1]), three[2], pair(four[0], four[1]), pair(four[2], four[3]))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        out = []
        two, three, third, four, last = self._tables
        for i in range(0, len(x), _ROWS):
            codes = x[i : i + _ROWS].T.astype(np.intp)
            pairs = codes[:-1] * 64 + codes[1:]
            best = [np.full((codes.shape[1], FILTERS), -np.inf, np.float32) for _ in WIDTHS]
            # Place by place, so that what is at work stays small.
            for t in range(len(pairs)):
                np.maximum(best[0], two.take(pairs[t], axis=0), out=best[0])
                if t + 2 < WINDOW:
                    np.maximum(best[1], three.take(pairs[t], axis=0) + third.take(codes[t + 2], axis=0), out=best[1])
                if t + 2 < len(pairs):
                    np.maximum(best[2], four.take(pairs[t], axis=0) + last.take(pairs[t + 2], axis=0), out=best[2])
            hidden = np.concatenate([*best, np.ones((codes.shape[1], 1), np.float32)], axis=1)
            out.append(self._softmax(hidden @ self.out))
        return np.concatenate(out)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its mean probability over the text's windows."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [k for k, t in enumerate(texts) if t and has_letter(t)] if self.languages else []
        if not known:
            return names, scores
        parts = [windows(texts[k].encode()) for k in known]
        first = np.cumsum([0] + [len(p) for p in parts[:-1]])
        mean = np.add.reduceat(self.probabilities(np.concatenate(parts)).astype(np.float64), first) / np.array([[len(p)] for p in parts])
        for k, row in zip(known, mean, strict=True):
            names[k], scores[k] = self.languages[int(row.argmax())], float(min(1.0, row.max()))
        return names, scores


def train(docs: DataFrame, labels: DataFrame, work: Workspace) -> ByteNetwork:
    """A network trained on at most ``TRAINING_TEXTS`` texts of each language. ``docs``: doc, text; ``labels``: doc, label."""
    sample = labelled_sample(docs, labels, TRAINING_TEXTS, work)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column(0).to_pylist():
            found = windows(text.encode())
            rows.append(found[np.linspace(0, len(found) - 1, min(len(found), TRAINING_WINDOWS)).astype(int)].tobytes())
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["windows", "label"])

    rows = sorted(map(tuple, map_batches(sample.select("text", "label"), step, "windows binary, label string").collect()))
    network = ByteNetwork(sorted({label for _, label in rows}))
    if rows:
        parts = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w, _ in rows]
        y = np.repeat([network.languages.index(label) for _, label in rows], [len(p) for p in parts])
        network.fit(np.concatenate(parts).astype(np.intp), y)
    network.prepare()
    return network


def identify(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there was nothing to learn from. Other columns are not read.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = network.predict(batch.column(1).to_pylist())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), step, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    held_out = remainder("doc_id", 4) == 2
    labels = docs.where(~held_out).select(F.col("doc_id").alias("doc"), F.col("lang").alias("label"))
    network = train(docs.select(F.col("doc_id").alias("doc"), "text"), labels, Workspace(spark, "languages"))
    return identify(docs, network).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
