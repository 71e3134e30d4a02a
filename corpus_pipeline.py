"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; the next
one reads it back from Parquet. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.byte_pairs import decode, encode
from stationflow.llm.mixing import mix_sources
from stationflow.llm.near_duplicates import without_near_duplicates
from stationflow.llm.personal_data import redact_personal_data
from stationflow.llm.quality import with_good_quality
from stationflow.llm.storage import Workspace
from stationflow.session import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules and are no anomalies."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return with_good_quality(docs, labels.select(F.col("doc_id").alias("doc"), F.col("quality").alias("label")))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data redacted."""
    return redact_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights, in random order."""
    return mix_sources(docs, copy_col="__copy_number").drop("__copy_number")


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return decode(encode(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(tables, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, tables), f"stage-{number}")
        if number > 0:
            work.drop(f"stage-{number - 1}")
    return docs
