"""Lines that many documents repeat, such as headers, menus and notices.

Only hashes of lines travel. They are range-partitioned and sorted by hash,
then document and position, so one pass over a partition meets each line's
first document before all others. The result is a keep bitmap for each text
that loses lines, compressed to the lengths of its runs; the text itself is
read again only to apply it.

A line that makes up a large share of all lines would fill a partition of its
own. A bounded sketch finds such lines; their first documents come from a
pre-aggregated minimum instead and reach all tasks as a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.storage import Workspace
from stationflow.session import table_path

#: Code points from which a line counts as content that can be repeated.
LEAST_CHARS = 10
#: Lines that the sketch may report, and its counters. Any line with 1/500 of all rows is among the reported.
COMMON_LINES, COUNTERS = 1000, 10_000

_SPACE = " \t\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def _lower(line: Column) -> Column:
    """The line with A-Z in lower case; ``lower`` does so in plain ASCII lines, and faster."""
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def _hashed_lines(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """128 hashed bits of every line with enough characters: columns h1, h2, doc, mark (hash of the text) and pos."""
    text = F.col(text_col).cast("string")
    named = docs.where(F.col(id_col).isNotNull() & text.isNotNull())
    # The text is hashed before it is split, not once for each of its lines.
    marked = named.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("mark"), split_lines(text).alias("lines"))
    lines = marked.select("doc", "mark", F.posexplode("lines").alias("pos", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(_SPACE))).where(F.char_length("line") >= least_chars)
    key = _lower(F.col("line"))
    return lines.select(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), "doc", "mark", "pos")


def _later_lines(lines: DataFrame, work: Workspace) -> DataFrame:
    """The lines that a document with a smaller id has too: columns doc, mark and pos."""
    found = lines.agg(F.call_function("approx_top_k", F.col("h1"), F.lit(COMMON_LINES), F.lit(COUNTERS)).alias("top"))
    common = work.keep(found.select(F.explode("top.item").alias("h1")), "common")
    firsts = lines.join(F.broadcast(common), "h1").groupBy("h1", "h2").agg(F.min("doc").alias("first"))
    firsts = work.keep(firsts, "common-firsts")
    in_common = lines.join(F.broadcast(firsts), ["h1", "h2"])

    ranged = lines.join(F.broadcast(common), "h1", "left_anti").repartitionByRange("h1", "h2")
    met = Window.partitionBy("h1", "h2").orderBy("doc", "pos")
    streamed = ranged.withColumn("first", F.first("doc").over(met))
    return in_common.unionByName(streamed).where("doc > first").select("doc", "mark", "pos")


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """Which lines stay when each repeated line is left to the document with the smallest id.

    Lines are compared without white space at their ends and with A-Z in lower
    case. One of at least ``least_chars`` characters that documents with
    different ids share goes from all but the first; within that one, every
    occurrence stays. Returns one row per text that loses lines: ``doc``,
    ``mark`` (xxhash64 of the text, which tells apart several texts of one id)
    and ``runs``, the keep bitmap as pairs of run lengths: so many lines kept,
    then so many dropped, and all after the last pair kept. Repeated rows share
    one bitmap. Rows with a null id or text take no part.
    """
    work = Workspace(docs.sparkSession, "repeated-lines")
    lines = work.keep(_hashed_lines(docs, id_col, text_col, least_chars), "lines")
    order = Window.partitionBy("doc", "mark").orderBy("pos")
    later = _later_lines(lines, work).select(
        "doc",
        "mark",
        (F.col("pos") - F.dense_rank().over(order)).alias("run"),
        (F.col("pos") - F.coalesce(F.lag("pos").over(order), F.lit(-1)) - 1).alias("kept"),
    )
    # A repeated row brings the same position again, right behind the first: no gap, but -1.
    runs = later.where("kept >= 0").groupBy("doc", "mark", "run").agg(F.max("kept").alias("kept"), F.count("*").cast("int").alias("dropped"))
    bitmaps = runs.groupBy("doc", "mark").agg(F.sort_array(F.collect_list(F.struct("run", "kept", "dropped"))).alias("runs"))
    return work.keep(bitmaps.withColumn("runs", F.transform("runs", lambda r: F.struct(r["kept"].alias("kept"), r["dropped"].alias("dropped")))), "bitmaps")


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with the column ``__runs`` of their bitmap, null where no line goes."""
    found = bitmaps.toDF("__doc", "__mark", "__runs")
    same = (F.col(id_col) == F.col("__doc")) & (F.xxhash64(F.col(text_col).cast("string")) == F.col("__mark"))
    return docs.join(found, same, "left").drop("__doc", "__mark")


def kept_text(text: Column, runs: Column) -> Column:
    """The text without the lines that its bitmap drops."""
    flags = F.flatten(F.transform(runs, lambda r: F.concat(F.array_repeat(F.lit(True), r["kept"]), F.array_repeat(F.lit(False), r["dropped"]))))
    pairs = F.arrays_zip(split_lines(text).alias("line"), flags.alias("keep"))
    kept = F.transform(F.filter(pairs, lambda p: F.coalesce(p["keep"], F.lit(True))), lambda p: p["line"])
    return F.when(runs.isNull(), text).otherwise(F.array_join(kept, "\n"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with every repeated line left only in the document with the smallest id.

    All rows and columns stay; see :func:`keep_bitmaps` for what counts as
    repeated. Null texts stay null.
    """
    joined = with_bitmaps(docs, keep_bitmaps(docs, id_col, text_col, least_chars), id_col, text_col)
    return joined.withColumn(text_col, kept_text(F.col(text_col), F.col("__runs"))).select(docs.columns)


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Number of lines of every document, how many go as repeats, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    joined = with_bitmaps(docs.select("doc_id", "text"), keep_bitmaps(docs))
    kept = F.coalesce(kept_text(F.col("text"), F.col("__runs")), F.lit(""))
    return joined.select(
        "doc_id",
        F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.aggregate("__runs", F.lit(0), lambda n, r: n + r["dropped"]), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
