"""File sinks: CSV reports, the station dictionary, pair files, and the
block files of the optimisation models.

A block is ``name: [``, then rows of space-separated values each ending in
a newline, then ``]``; blocks are separated by one newline. One block file
is built per group (a week, a region) by ordering that group's rows and
joining them inside Spark; the groups are bounded by the station count, and
each file is written by its own task through ``partitionBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet and read back, for jobs that use it several times."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite", single_file: bool = False,
              partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as CSV with a header.

    A report is a folder of part files; a sorted report keeps its order
    across the part files, in name order. ``single_file`` is for outputs
    bounded by the station count, such as the station dictionary.
    """
    out = df.coalesce(1) if single_file and not partition_by else df
    writer = out.write.mode(mode).option("header", header).option("quoteAll", False).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def block(name: str, rows: Column) -> Column:
    """One block of text from an array of row strings."""
    return F.concat(F.lit(f"{name}: ["), F.array_join(F.transform(rows, lambda r: F.concat(r, F.lit("\n"))), ""), F.lit("]"))


def write_blocks(df: DataFrame, path: str, partition_by: Sequence[str], text_col: str = "text") -> str:
    """Write one text file per group; ``df`` has the group columns and ``text_col``."""
    (
        df.select(*partition_by, text_col)
        .repartition(*partition_by)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .text(path)
    )
    return path


def write_lines(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Write headerless comma-separated lines (append ``mode`` adds to existing files)."""
    writer = df.write.mode(mode).option("header", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path
