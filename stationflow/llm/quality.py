"""Text quality: a classifier of boosted trees, and rules with an isolation forest.

Both read the same statistics of each whole text. They are computed once and
stored, a few numbers per document, and the models work on that table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.samples import early, first_per_label, remainder
from stationflow.llm.storage import Workspace, map_batches
from stationflow.llm.text_statistics import COUNTS, FEATURES, describe
from stationflow.llm.trees import boosted_trees, isolation_forest
from stationflow.session import table_path

#: Labelled rows of each class that a model learns from.
TRAINING_ROWS = 10_000
#: A text counts as good from this probability on.
GOOD = 0.3
#: Texts of fewer words fail the rules, and so do those with a larger percentage of repeated words.
MIN_WORDS, MAX_REPEATED = 50, 50
#: What the isolation forest looks at, and the rows that each of its trees splits.
RULE_FEATURES = ("word_length", "symbols", "repeated", "upper", "stops", "marks")
ISOLATED_ROWS = 1024
#: Good texts per bad one in the forest's sample.
BAD_AMONG_GOOD = 50
#: Share of labelled good texts that may count as anomalous.
LOST_GOOD = 0.002
#: Parts into which anomaly scores, from 0 to 1, are counted for the threshold.
SCORE_BINS = 2000


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, the counts and the ``features`` of every whole text."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, features = zip(*map(describe, batch.column(1).to_pylist()), strict=True)
        columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(features, pa.list_(pa.float64()))], ["doc", *COUNTS, "features"])

    schema = f"doc long, {', '.join(f'{c} long' for c in COUNTS)}, features array<double>"
    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), step, schema)


def _training(stats: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and weights of up to ``TRAINING_ROWS`` labelled rows of each class, picked by a hash of the id."""
    usable = stats.join(labels.where("doc is not null and label in (0, 1)").dropDuplicates(["doc"]), "doc")
    rows = first_per_label(usable.select("doc", "label", "features"), TRAINING_ROWS).orderBy("doc").collect()
    counts = {r.label: r.n_label for r in rows}
    y = np.array([r.label for r in rows], np.int64)
    weight = np.array([counts.get(k, 0) / max(1, (y == k).sum()) for k in (0, 1)])
    return np.array([r.features for r in rows]).reshape(len(rows), len(FEATURES)), y, weight


def _scored(stats: DataFrame, score, name: str) -> DataFrame:
    """``stats`` with the column ``name``, computed from the features of many rows at once."""
    place = stats.columns.index("features")

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = batch.column(place).flatten().to_numpy().reshape(batch.num_rows, -1)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(score(x), pa.float64())], [*batch.schema.names, name])

    return map_batches(stats, step, stats.withColumn(name, F.lit(0.0)).schema.simpleString()[7:-1].replace(":", " ", len(stats.columns) + 1))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good, for every whole text.

    ``labels`` has the columns doc and label (1: good, 0: bad). Without labels
    of both classes every score is the share of good ones, or 0.5.
    """
    stats = Workspace(docs.sparkSession, "quality").keep(text_statistics(docs, id_col, text_col), "statistics")
    x, y, weight = _training(stats, labels)
    if len(set(y.tolist())) < 2:
        share = float(y.mean()) if len(y) else 0.5
        return stats.select(F.col("doc").alias("doc_id"), F.lit(share).alias("score"))
    forest, start = boosted_trees(x, y)
    # Classes are drawn at different rates; the odds go back to those of all labelled rows.
    start += float(np.log(weight[1] / weight[0]))
    scored = _scored(stats.select("doc", "features"), lambda x: 1 / (1 + np.exp(-np.clip(forest.total(x) + start, -50, 50))), "score")
    return scored.select(F.col("doc").alias("doc_id"), "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(table_path(tables, t)) for t in ("documents", "labels"))
    held_out = remainder("doc_id", 5) == 0
    scored = score_quality(docs, labels.where(~held_out).select(F.col("doc_id").alias("doc"), F.col("quality").alias("label")))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, rule verdict and anomaly score of every whole text: ``kept`` tells which texts pass.

    A text fails the rules if it has fewer than ``MIN_WORDS`` words or more
    than ``MAX_REPEATED`` percent repeated words. Of the others, a text is
    anomalous if random splits set it apart early from good ones: its score
    exceeds the threshold above which lie at most ``LOST_GOOD`` of all good
    labelled texts that pass the rules. ``labels`` has the columns doc and
    label (1: good). Without good ones, the rules decide alone. A null text
    has no words.
    """
    work = Workspace(docs.sparkSession, "quality-rules")
    stats = work.keep(text_statistics(docs, id_col, text_col), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    named = labels.where("doc is not null")
    good, bad = (named.where(f"label = {k}").select("doc").distinct() for k in (1, 0))

    def picked(ids: DataFrame, most: int) -> list:
        rows = stats.where("not base_failed").join(ids, "doc", "left_semi").select("doc", "features")
        return rows.where(early(most, F.lit(rows.count()))).orderBy(F.xxhash64("doc"), "doc").limit(most).collect()

    rows = picked(good, TRAINING_ROWS)
    # A few bad ones: no split could fall on a statistic that is the same in all good texts.
    rows += picked(bad, max(5, len(rows) // BAD_AMONG_GOOD))
    if len(rows) < 2:
        return stats.select(F.col("doc").alias("doc_id"), *COUNTS, "base_failed", F.lit(0.0).alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    columns = [FEATURES.index(f) for f in RULE_FEATURES]
    x = np.array([r.features for r in rows])[:, columns]
    forest = isolation_forest(x, rows=ISOLATED_ROWS)
    usual = forest.total(x).mean()
    scored = work.keep(_scored(stats, lambda x: 2 ** (-forest.total(x[:, columns]) / usual), "anomaly"), "scored")
    bins = F.floor(F.col("anomaly") * SCORE_BINS).alias("bin")
    tail = sorted(scored.where("not base_failed").join(good, "doc", "left_semi").groupBy(bins).count().collect(), reverse=True)
    allowed, limit = LOST_GOOD * sum(r["count"] for r in tail), 1.0
    for r in tail:
        allowed -= r["count"]
        if allowed < 0:
            limit = (r.bin + 1) / SCORE_BINS
            break
    return scored.select(F.col("doc").alias("doc_id"), *COUNTS, "base_failed", "anomaly", (~F.col("base_failed") & (F.col("anomaly") < limit)).alias("kept"))


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts and verdicts of every document."""
    docs, labels = (spark.read.parquet(table_path(tables, t)) for t in ("documents", "labels"))
    return apply_quality_rules(docs, labels.select(F.col("doc_id").alias("doc"), F.col("quality").alias("label")))


def with_good_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes :func:`apply_quality_rules`; columns stay as they are.

    A row without an id is judged by its text alone, like any other.
    """
    key = F.xxhash64(id_col, text_col)
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc"))
    own = labels.join(keyed.select("doc", "key"), "doc").select(F.col("key").alias("doc"), "label")
    judged = apply_quality_rules(keyed.select("key", "text"), own, "key", "text")
    rejected = judged.where("not kept").select(F.col("doc_id").alias("__rejected")).distinct()
    return docs.join(rejected, key == F.col("__rejected"), "left_anti")
