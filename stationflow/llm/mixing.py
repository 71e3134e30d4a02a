"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean
is its source's target repetition rate. The count inverts the distribution at
a uniform number hashed from the document and a seed, so a re-run task or a
second run draws the same copies. All copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.storage import Workspace
from stationflow.session import table_path

#: Shares grow with a source's size to this power: 1 keeps the mix, 0 gives all sources the same share.
FLATTENING = 0.5
#: A larger repetition rate is drawn in several parts; the sum of Poisson counts is one again.
LARGEST_RATE = 16.0


def _uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _cumulative(rate: Column) -> Column:
    """P(N <= k) for k = 0, 1, ... of a Poisson distribution, as far as doubles tell it from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    log_factorial = lambda k: F.aggregate(F.sequence(F.lit(0), k), F.lit(0.0), lambda s, j: s + F.log(F.greatest(j, F.lit(1))))
    terms = F.transform(F.sequence(F.lit(0), last), lambda k: F.exp(k * F.log(rate) - rate - log_factorial(k)))
    start = F.array().cast("array<double>")
    return F.aggregate(terms, start, lambda sums, p: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0)) + p)))


def repetition_rates(docs: DataFrame, source_col: str, weights: Mapping[str, float] | None, flattening: float, epochs: float) -> DataFrame:
    """Target repetition rate of each source: columns ``source`` and ``rate``."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(flattening))
    else:
        weight = F.coalesce(*(F.when(F.col("source") == s, F.lit(float(w))) for s, w in weights.items()), F.lit(0.0))
    weighed = counts.withColumn("weight", weight)
    total = weighed.agg(F.sum("weight").alias("all_weights"), F.sum("n").alias("all_rows")).first()
    if not total.all_weights:
        return weighed.select("source", F.lit(0.0).alias("rate"))
    return weighed.select("source", (F.col("weight") / total.all_weights * total.all_rows * epochs / F.col("n")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: Mapping[str, float] | None = None,
    flattening: float = FLATTENING,
    epochs: float = 1.0,
    seed: int = 17,
    copy_col: str = "copy",
) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random order.

    ``weights`` gives each source's share of the result; a source that it does
    not name has none. Without it, shares follow the sources' sizes to the
    power ``flattening``. The result has about ``epochs`` times the input's
    rows, the input's columns, and ``copy_col``, a number from 1 that tells the
    copies of a row apart; it replaces a column of that name. Rows without a source form a source of their own. Rows that
    repeat both id and text draw the same count. Texts may be null.
    """
    rates = repetition_rates(docs, source_col, weights, flattening, epochs).where("rate > 0")
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_RATE).cast("int"), F.lit(1))
    rates = rates.select(F.col("source").alias("__source"), parts.alias("__parts"), _cumulative(F.col("rate") / parts).alias("__sums"))
    # Written first: the planner then knows whether the sources are few enough to broadcast.
    table = Workspace(docs.sparkSession, "mixing").keep(rates, "rates")
    drawn = docs.drop(copy_col).join(table, F.col(source_col).eqNullSafe(F.col("__source")))
    drawn = drawn.withColumn("__part", F.explode(F.sequence(F.lit(1), F.col("__parts"))))
    name = (F.col(id_col), F.col(text_col))
    count = F.size(F.filter("__sums", lambda below: below <= _uniform(seed, *name, F.col("__part"))))
    copies = drawn.withColumn("__copy", F.explode(F.sequence(F.lit(0), count))).where("__copy > 0")
    number = (F.col("__part") - 1).cast("long") * F.size("__sums") + F.col("__copy")
    copies = copies.withColumn(copy_col, number).drop("__source", "__parts", "__sums", "__part", "__copy")
    place = F.xxhash64(F.lit(seed + 1), *name, F.col(copy_col))
    return copies.repartition(place).sortWithinPartitions(F.xxhash64(F.lit(seed + 2), F.col(id_col), F.col(copy_col)))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, mixed so that large sources lose and small sources gain weight."""
    return mix_sources(spark.read.parquet(table_path(tables, "documents")))
