"""Bounded samples of labelled texts, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.ordering import top_k_per_group
from stationflow.llm.storage import Workspace


def early(most: int, rows: Column) -> Column:
    """Whether a row's hashed id is low enough to be among the first ``most`` of so many ``rows``.

    Passes about twice as many rows as asked, so that ranking them stays small
    however many there are.
    """
    return F.xxhash64("doc") / F.lit(2.0**64) + 0.5 < (2 * most + 100) / F.greatest(rows, F.lit(1))


def first_per_label(rows: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of each label, those first by a hash of their doc, with the label's number of rows, n_label."""
    counts = rows.groupBy("label").agg(F.count("*").alias("n_label"))
    few = rows.join(counts, "label").where(early(per_label, F.col("n_label")))
    return top_k_per_group(few, ["label"], [F.xxhash64("doc"), "doc"], per_label, "__place").drop("__place")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, work: Workspace, name: str = "sample") -> DataFrame:
    """Up to ``per_label`` texts for each label: columns doc, text, label and n_label, the label's number of rows.

    ``docs`` has the columns doc and text, and ``labels`` doc and label. Rows
    are picked by a hash of their id, so every run picks the same. Only ids and
    labels are ranked; texts are read afterwards, for the picked ids.
    """
    usable = labels.where("doc is not null and label is not null").dropDuplicates(["doc"])
    picked = work.keep(first_per_label(usable, per_label), f"{name}-picked")
    return work.keep(docs.where("text is not null").join(picked, "doc"), name)


def remainder(doc: str, parts: int) -> Column:
    """The part, from 0 to ``parts - 1``, that an id falls into by the CRC-32 of its decimal digits."""
    return F.crc32(F.col(doc).cast("string").cast("binary")) % parts
