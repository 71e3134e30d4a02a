"""Records of CSV files whose quoted fields hold line breaks, put together from lines.

Such a file cannot be parsed from the middle, as a line alone does not tell
whether it starts inside a quoted field. But each line tells how it ends in
either case. Joining these two answers line by line within a part of a file,
then part by part, shows where every record starts, and no task has to read a
whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.sinks.files import stored

# A quoted field that is still open. Text after a closing quote belongs to the field, up to the next comma.
_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_OPEN = rf'^(?:(?:{_OPEN_FIELD}"[^,]*+|[^",][^,]*+)?+,)*+{_OPEN_FIELD}\z'
_PART = ["file_path", "block"]


def _lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """All lines; ``opens`` and ``stays`` tell whether one ends inside a quoted field, if it starts outside or inside one."""
    line = F.col("value")
    quoted = line.contains('"')
    return spark.read.option("lineSep", "\n").text(files).select(
        line,
        (quoted & line.rlike(_ENDS_OPEN)).alias("opens"),
        (~quoted | F.concat(F.lit('"'), line).rlike(_ENDS_OPEN)).alias("stays"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def files_to_join(spark: SparkSession, files: list[str]) -> set[str]:
    """The files in which a line is not always a record.

    Lines of white space alone count too: they are broken records, which
    Spark passes over where it reads by line.
    """
    line = F.col("value")
    found = _lines(spark, files).where(F.col("opens") | ((line < "!") & line.rlike(r"^[\x00-\x20]+\z")))
    return {r.file_path for r in found.select("file_path").distinct().collect()}


def _from_first(rows: DataFrame, per: list[str], order: str) -> DataFrame:
    """``opens`` and ``stays`` for all rows from the first of their group to each one, taken together."""
    so_far = Window.partitionBy(*per).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turns = (F.col("opens") & ~F.col("stays")).cast("int")
    rows = rows.withColumn("odd", F.sum(turns).over(so_far) % 2 == 1)
    # After a row that ends alike in both cases, only later turns count.
    settled = F.when(F.col("opens") == F.col("stays"), F.col("opens") != F.col("odd"))
    rows = rows.withColumn("settled", F.last(settled, ignorenulls=True).over(so_far))
    after = {c: F.coalesce("settled", F.lit(start)) != F.col("odd") for c, start in (("opens", False), ("stays", True))}
    return rows.withColumns(after).drop("odd", "settled")


def joined_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """Each record's text without the header's, as ``record``, with its ``file_path`` and the ``block`` it starts in."""
    # Stored, since the parts of a file and the numbers of its lines may differ from one read to the next.
    lines = stored(_lines(spark, files).withColumn("line", F.monotonically_increasing_id()), "csv_lines")
    in_part, in_file = Window.partitionBy(*_PART).orderBy("line"), Window.partitionBy("file_path").orderBy("block")
    lines = _from_first(lines, _PART, "line").withColumns({
        "inside_if_closed": F.lag("opens", 1, False).over(in_part),
        "inside_if_open": F.lag("stays", 1, True).over(in_part),
    })
    parts = lines.groupBy(*_PART).agg(
        F.max_by("opens", "line").alias("opens"),
        F.max_by("stays", "line").alias("stays"),
        F.max(F.when(~F.col("inside_if_closed"), F.col("line"))).alias("last_if_closed"),
        F.max(F.when(~F.col("inside_if_open"), F.col("line"))).alias("last_if_open"),
        F.min(F.when((F.col("block") == 0) & (F.col("value") != ""), F.col("line"))).alias("header"),
    )
    parts = _from_first(parts, ["file_path"], "block").withColumn("open", F.lag("opens", 1, False).over(in_file))
    last_start = F.when(F.col("open"), F.col("last_if_open")).otherwise(F.col("last_if_closed"))
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("last_start", last_start).select(*_PART, "open", "header", F.last("last_start", ignorenulls=True).over(earlier).alias("carried"))
    inside = F.when(F.col("open"), F.col("inside_if_open")).otherwise(F.col("inside_if_closed"))
    starts = F.last(F.when(~inside, F.col("line")), ignorenulls=True).over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.join(parts, _PART).withColumn("start", F.coalesce(starts, "carried"))
    lines = lines.where(F.col("header").isNull() | (F.col("start") != F.col("header")))
    texts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    records = lines.groupBy("file_path", "start").agg(F.min("block").alias("block"), F.array_join(texts["value"], "\n").alias("record"))
    return records.where("record != ''")
