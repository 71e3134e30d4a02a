"""Near-duplicate texts: MinHash candidates, confirmed links, connected groups.

Texts with the same shingle set form a class, which has a number of its own
and goes on as one node, whatever ids its rows have. Its set gets a signature of
many universal hash minima, cut into bands; classes that agree on a whole band
share a bucket. Links come from two searches in the buckets:

1. Each member is compared with one leader of its bucket, picked by hash.
2. Where that leaves a bucket with members of several groups, the members
   outside its largest group are compared with all others, in blocks of
   bounded size. A pair that shares several buckets counts in the first one.

So a bucket of thousands of alike texts costs about one comparison for each,
and still every two members end in one group or have been compared.
A comparison estimates the similarity from the signatures, and what comes
near the threshold is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components
from stationflow.llm.shingles import MinHasher, shingle_set
from stationflow.llm.storage import Workspace, map_batches
from stationflow.session import table_path

#: With 32 bands of 4 minima, two sets of similarity 0.75 miss each other in all bands 5 times in a million.
BANDS, ROWS = 32, 4
#: Minima of a signature. Many make its estimate sharp, so few pairs below the threshold need their full sets.
MINIMA = 768
PERCENT = 75
#: Standard deviations by which a signature's estimate may fall short of the threshold.
SLACK = 4.0
#: Members of a bucket that are compared as one block.
BLOCK = 256
#: Values of the short hash by which texts are left out: at most so many rows are broadcast.
TEXT_PLACES = 1 << 20


def _facts(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Set size, set digest, the low byte of each minimum, and bucket keys of every text. ``docs``: doc, text, mark."""
    hasher = MinHasher(bands, rows, MINIMA)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, bytes_, keys = [], [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            if len(shingles):
                signature = hasher.signature(shingles)
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bytes_.append(signature.astype(np.uint8).tobytes())
                keys.append(hasher.band_keys(signature))
            else:
                digests.append(None), bytes_.append(None), keys.append(None)
        columns = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bytes_, pa.binary())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(keys, pa.list_(pa.int64()))], ["doc", "mark", "n_shingles", "digest", "minima", "keys"])

    return map_batches(docs, step, "doc long, mark long, n_shingles long, digest binary, minima binary, keys array<long>")


def _alike(pairs: DataFrame, signatures: DataFrame, least: float, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures agree in a share of at least ``least``, and whose sizes allow the asked similarity."""
    sides = pairs.join(signatures.select("doc", "n_shingles", "minima").toDF("a", "m", "x"), "a")
    sides = sides.join(signatures.select("doc", "n_shingles", "minima").toDF("b", "n", "y"), "b").where(100 * F.least("m", "n") >= percent * F.greatest("m", "n"))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for i in (2, 3))
        return batch.select([0, 1]).filter(pa.array((x == y).mean(axis=1) >= least))

    return map_batches(sides.select("a", "b", "x", "y"), step, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, classes: DataFrame, percent: int, work: Workspace, name: str) -> DataFrame:
    """The pairs of nodes whose full shingle sets have the asked similarity."""
    pairs = work.keep(pairs, f"{name}-pairs")
    nodes = pairs.select(F.col("a").alias("node")).distinct().union(pairs.select("b").distinct()).distinct()
    wanted = work.keep(classes.join(nodes, "node").select("node", "doc", "mark"), f"{name}-wanted")

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text).view(np.int64) for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    # Few texts are wanted. Most others are left out by a short hash, of which there are few values, before any text is shuffled.
    place = F.pmod(F.xxhash64("doc", "mark"), F.lit(TEXT_PLACES)).alias("place")
    near = docs.withColumn("place", place).join(F.broadcast(wanted.select(place).distinct()), "place", "left_semi")
    sets = map_batches(near.join(wanted, ["doc", "mark"]).select("node", "text"), step, "node long, shingles array<long>")
    sets = work.keep(sets, f"{name}-sets")
    sides = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    confirmed = work.keep(sides.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"), f"{name}-links")
    for used in ("pairs", "wanted", "sets"):
        work.drop(f"{name}-{used}")
    return confirmed


def _across_groups(members: DataFrame, signatures: DataFrame, least: float, percent: int, work: Workspace) -> DataFrame:
    """Alike pairs between the groups that meet in one bucket. ``members``: key, doc, grp; ``signatures``: doc, n_shingles, minima, keys."""
    counts = members.groupBy("key", "grp").agg(F.count("*").alias("n"))
    buckets = counts.groupBy("key").agg(F.max_by("grp", F.struct("n", "grp")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"))
    # With two members, the leader has been compared with the other.
    buckets = work.keep(buckets.where("n > n_main and n > 2"), "mixed-buckets")
    blocks = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    rest, main = blocks(F.col("n") - F.col("n_main")), blocks(F.col("n_main"))
    place = F.pmod(F.xxhash64("doc"), F.when(F.col("grp") == F.col("main"), main).otherwise(rest)).cast("int")
    placed = members.join(buckets, "key").withColumn("own", place + F.when(F.col("grp") == F.col("main"), rest).otherwise(0))
    # A block of the largest group meets the others; each of those meets all.
    met = F.sequence(F.lit(0), F.when(F.col("grp") == F.col("main"), rest - 1).otherwise(rest + main - 1))
    placed = placed.select("key", "doc", "grp", "own", F.explode(met).alias("met")).join(signatures, "doc")
    met_blocks = placed.groupBy("key", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j")).agg(
        *(F.collect_list(c).alias(f"{c}_list") for c in ("doc", "grp", "minima", "keys", "n_shingles"))
    )

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for key, docs, grps, minima, keys, sizes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            docs, grps, keys, n = np.array(docs), np.array(grps), np.array(keys), np.array(sizes)
            x = np.frombuffer(b"".join(minima), np.uint8).reshape(len(docs), -1)
            names, sizes = np.unique(grps, return_counts=True)
            inside, place = grps == names[sizes.argmax()], np.arange(len(docs))
            for k in np.flatnonzero(~inside):
                fits = 100 * np.minimum(n, n[k]) >= percent * np.maximum(n, n[k])
                other = np.flatnonzero(fits & (grps != grps[k]) & (inside | (place > k)))
                other = other[(x[other] == x[k]).mean(axis=1) >= least]
                other = other[keys[k][(keys[other] == keys[k]).argmax(axis=1)] == key]
                found.append(np.stack((np.minimum(docs[other], docs[k]), np.maximum(docs[other], docs[k]))))
        a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return map_batches(met_blocks.drop("i", "j"), step, "a long, b long").where("a < b").distinct()


def _with_mark(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, text and the text's hash, which tells apart the texts of one id."""
    text = F.col(text_col).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("doc"), text.alias("text"), F.xxhash64(text).alias("mark"))


def _grouped(docs: DataFrame, percent: int, bands: int, rows: int, work: Workspace) -> DataFrame:
    """Columns doc, mark and n_shingles of every row, with the group of its text and that group's best: its smallest id and mark.

    Texts without shingles and rows without an id have no group.
    """
    facts = work.keep(_facts(docs, bands, rows), "facts")
    named = facts.where("n_shingles > 0 and doc is not null")
    classes = named.groupBy("digest").agg(F.min(F.struct("doc", "mark")).alias("first"))
    classes = work.keep(classes.select("digest", "first.doc", "first.mark", F.monotonically_increasing_id().alias("node")), "classes")
    firsts = named.drop("digest").join(classes, ["doc", "mark"]).dropDuplicates(["node"])
    firsts = work.keep(firsts.select(F.col("node").alias("doc"), "n_shingles", "minima", "keys"), "firsts")

    members = firsts.select("doc", F.explode("keys").alias("key"))
    leader = F.min_by("doc", F.xxhash64("doc", "key"))
    buckets = members.groupBy("key").agg(leader.alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = work.keep(buckets, "buckets")
    members = work.keep(members.join(buckets, "key"), "members")
    pairs = members.where("doc != leader").select(F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct()
    share = percent / 100
    least = share - SLACK * (share * (1 - share) / max(MINIMA, bands * rows)) ** 0.5
    links = _confirmed(_alike(pairs, firsts, least, percent), docs, classes, percent, work, "leaders")
    groups = connected_components(links, work, "groups")

    grouped = members.select("key", "doc").join(groups.toDF("doc", "grp"), "doc", "left")
    grouped = grouped.select("key", "doc", F.coalesce("grp", "doc").alias("grp"))
    more = _confirmed(_across_groups(grouped, firsts, least, percent, work), docs, classes, percent, work, "across")
    stars = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
    groups = connected_components(stars.union(more), work, "components")
    for used in ("firsts", "buckets", "members", "mixed-buckets"):
        work.drop(used)

    classes = classes.join(groups, "node", "left").withColumn("grp", F.coalesce("component", "node"))
    classes = work.keep(classes.select("digest", "doc", "mark", "grp"), "grouped-classes")
    best = classes.groupBy("grp").agg(F.min(F.struct("doc", "mark")).alias("best"))
    classes = classes.join(best, "grp").select("digest", "grp", "best")
    known = F.col("doc").isNotNull()
    out = facts.select("doc", "mark", "n_shingles", "digest").join(classes, "digest", "left")
    return work.keep(out.select("doc", "mark", "n_shingles", F.when(known, F.col("grp")).alias("grp"), F.when(known, F.col("best")).alias("best")), "rows")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Group texts whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id that links lead to, its own included) and ``kept`` (whether
    that is the row's own id). Texts that are null,
    empty or without words have no shingles and no links. If an id has several
    texts, each is compared, and the links of all count for the id's component.
    A row without an id has no component, links nothing and is kept. Other
    columns are not read. The input is read several times, so it should be a
    table.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    found = _grouped(_with_mark(docs, id_col, text_col), percent, bands, rows, work)
    linked = found.where("grp is not null")
    ids = work.keep(linked.groupBy("doc").agg(F.min("grp").alias("grp"), F.max("grp").alias("last")), "ids")
    # An id with texts in several groups ties these groups together.
    several = ids.where("grp < last").select("doc", F.col("grp").alias("a"))
    tied = connected_components(linked.join(several, "doc").select("a", F.col("grp").alias("b")), work, "tied")
    ids = ids.join(tied.toDF("grp", "tied"), "grp", "left").select("doc", F.coalesce("tied", "grp").alias("grp"))
    ids = ids.join(ids.groupBy("grp").agg(F.min("doc").alias("component")), "grp").drop("grp")
    return found.join(ids, "doc", "left").select(
        F.col("doc").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "doc").alias("component_id"),
        F.coalesce(F.col("doc") <= F.col("component"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """The rows of ``docs`` with one text of each group of near duplicates: the one with the smallest id.

    Columns stay as they are. An id with several texts loses only those that
    are near duplicates. Of rows that repeat both id and text, one stays; rows
    without an id all stay.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    found = _grouped(_with_mark(docs, id_col, text_col), percent, bands, rows, work)
    gone = found.where(F.struct("doc", "mark") != F.col("best")).select(F.col("doc").alias("__doc"), F.col("mark").alias("__gone")).distinct()
    marked = docs.withColumn("__mark", F.xxhash64(F.col(text_col).cast("binary")))
    kept = marked.where(F.col(id_col).isNotNull()).join(gone, (F.col(id_col).cast("long") == F.col("__doc")) & (F.col("__mark") == F.col("__gone")), "left_anti")
    place = F.row_number().over(Window.partitionBy(id_col, "__mark").orderBy("__mark"))
    unnamed = docs.where(F.col(id_col).isNull())
    return kept.withColumn("__place", place).where("__place = 1").drop("__place", "__mark").union(unnamed)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate texts among all documents."""
    return near_duplicates(spark.read.parquet(table_path(tables, "documents")))
