"""CSV files with a header line, their columns found by name.

An empty field is null, and a quoted empty one is empty text. White space,
quotes and line breaks inside quoted fields stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.sources.csv_records import files_to_join, joined_records

#: Holds the text of a record whose number of fields differs from the header's.
BROKEN = "broken_record"
# Stands for an empty field while Spark parses, so that quoted empty text differs from it.
_EMPTY_FIELD = "\x01null\x01"


def csv_rows(spark: SparkSession, path: str, needed: Sequence[str], optional: Sequence[str] = (), multi_line: bool = False) -> DataFrame:
    """The named columns of all files under ``path`` as text, with ``file_path``, ``block`` and ``broken_record``.

    Files may order their columns differently; other columns are ignored. A
    file that lacks a ``needed`` column stops the read, and ``optional`` ones
    come back null. ``block`` is where a part of a large file starts. Set
    ``multi_line`` where quoted fields may hold line breaks. Large files are
    read in parts either way.
    """
    options = {"header": True, "escape": '"', "nullValue": _EMPTY_FIELD, "multiLine": multi_line}
    if multi_line:
        options["lineSep"] = "\n"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).where("length > 0")
    listed = {r.path: r.file_path for r in files.select("path", "_metadata.file_path").collect()}
    headers: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(listed):
        headers.setdefault(tuple(spark.read.options(**options).csv(file).columns), []).append(file)
    parts = []
    for names, own in headers.items():
        if missing := [c for c in needed if c not in names]:
            raise ValueError(f"missing columns {missing} in {own[0]}; found {list(names)}")
        schema = T.StructType([T.StructField(n, T.StringType()) for n in (*names, BROKEN)])
        columns = [F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in (*needed, *optional)]
        parsing = options | {"columnNameOfCorruptRecord": BROKEN}
        to_join = files_to_join(spark, own) if multi_line else set()
        if by_line := [f for f in own if listed[f] not in to_join]:
            rows = spark.read.options(**parsing | {"multiLine": False}).schema(schema).csv(by_line)
            parts.append(rows.select(*columns, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), BROKEN))
        if joined := [f for f in own if listed[f] in to_join]:
            ddl = ", ".join(f"`{n.replace('`', '``')}` string" for n in schema.names)
            fields = F.from_csv("record", ddl, {k: str(v) for k, v in parsing.items()})
            rows = joined_records(spark, joined).select(fields.alias("fields"), "file_path", "block")
            parts.append(rows.select("fields.*", "file_path", "block").select(*columns, "file_path", "block", BROKEN))
    if not parts:
        raise ValueError(f"no CSV file with a header in {path}")
    return reduce(DataFrame.union, parts)


def source_file_name(path: str) -> Column:
    """The delivered file's name, such as ``2021_06.csv``; a folder of that name may hold it in parts."""
    return F.regexp_extract(path, r"([^/=]+\.csv)(?:/part-[^/]*)?$", 1)
