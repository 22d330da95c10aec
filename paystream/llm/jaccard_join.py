"""Groups of documents linked by the Jaccard similarity of their word shingles.

Equal sets are joined first. The others are partitioned into groups of similar
sets: all sets that share a signature, directly or through others. Every link
lies inside such a group, where a token-group matrix finds it (see ``shingles``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.components import components
from paystream.llm.inputs import map_batches, read_table, small_batches, staged, texts_of
from paystream.llm.shingles import ODD, RANGE_BITS, Signatures, linked, scrambled, shingle_set

FREQUENT_SHARE = 0.002
CHUNK_SETS = 1000
PIVOTS = 50
LAST_ID = (1 << 62) - 1


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that at least FREQUENT_SHARE of all documents may hold.

    A shingle that frequent overall is as frequent in some partition, so each
    task reports only those that reach the share among its own documents. The
    total is below the mean number of shingles divided by the share, whatever
    the number of documents. The choice affects speed alone, not the links.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in batches:
            for part in small_batches(batch, 2000):
                texts += part.num_rows
                found, n = np.unique(np.concatenate([shingle_set(t, size) for t in texts_of(part)]), return_counts=True)
                found, n = found[n > 1], n[n > 1]
                known, place = np.unique(np.concatenate([known, found]), return_inverse=True)
                times = np.bincount(place, np.concatenate([times, n]), len(known)).astype(np.int64)
        often = times >= max(FREQUENT_SHARE * texts, 4)
        yield pa.RecordBatch.from_arrays([pa.array(known[often].view(np.int64)), pa.array(times[often])], names=["s", "n"])

    total = docs.count()
    found = (docs.select("text").mapInArrow(count, "s bigint, n bigint").groupBy("s").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= FREQUENT_SHARE * total / 2).select("s").toPandas())
    return found["s"].to_numpy(np.int64).view(np.uint64)


def described_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and two hashes that equal sets share."""
    def columns(batch: pa.RecordBatch) -> tuple:
        sets = [shingle_set(t, size) for t in texts_of(batch)]
        sums = np.array([(s.sum(), scrambled(s * ODD).sum()) for s in sets], np.uint64).view(np.int64)
        return batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), sums[:, 0], sums[:, 1]

    return map_batches(docs, columns, "doc_id bigint, n_shingles bigint, hash bigint, hash2 bigint")


def similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` (hash of a set) and ``root`` (its group) for all sets that share a signature with another set."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, size))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, seen = Signatures(percent, shared.value), set()
        for batch in batches:
            for part in small_batches(batch):
                # A task signs equal sets once, so copies do not pile up under their signatures.
                sets = {int(s.sum()): s for s in (shingle_set(t, size) for t in texts_of(part))}
                signed = [signatures.sign(s) for key, s in sets.items() if key not in seen]
                fresh = np.array([key for key in sets if key not in seen], np.uint64)
                seen.update(sets)
                if not len(fresh):
                    continue
                hashes = np.repeat(fresh, [len(s) for s, _ in signed])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([s for s, _ in signed]).view(np.int64)), pa.array(hashes.view(np.int64)),
                    pa.array(np.concatenate([n for _, n in signed]))], names=["signature", "hash", "needed"])

    # Most signatures belong to one set alone. Those leave in the only shuffle that all of them take part in.
    every = Window.partitionBy("signature")
    shared_ones = (docs.select("text").mapInArrow(sign, "signature bigint, hash bigint, needed int")
                   .withColumns({"first": F.min("hash").over(every), "last": F.max("hash").over(every), "holders": F.count("*").over(every)})
                   .where("first != last").drop("first", "last"))
    return components(telling_edges(shared_ones))


def telling_edges(shared: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that join similar sets, without most of those that only unlike sets need.

    ``shared`` has the ``signature``, ``hash``, ``needed`` and ``holders`` of every
    signature that several sets have. Two similar sets have at least ``needed``
    of them in common. A set that shares fewer in all is similar to none. Any
    other may leave its most frequent ones, all but one of the needed: the
    rarest signature that two similar sets have in common stays in both.
    Without this, passages that documents share would chain most of a large
    corpus into one group.
    """
    own = Window.partitionBy("hash", "range")
    telling = (shared.distinct().withColumn("range", F.col("signature").bitwiseAND((1 << RANGE_BITS) - 1))
               .withColumn("total", F.count("*").over(own))
               .withColumn("place", F.row_number().over(own.orderBy("holders", "signature")))
               .where("place <= total - needed + 1").select("signature", "hash"))
    return (telling.select(F.col("hash").alias("a"), F.min("hash").over(Window.partitionBy("signature")).alias("b"))
            .where("a != b"))


def links(docs: DataFrame, tasks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all linked documents of each task; not every pair is listed.

    ``tasks`` holds a ``doc_id`` for every task (``root``, ``i``, ``j``) that the document takes part in.
    """
    key = ["root", "i", "j"]

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((k, doc_id, shingle_set(text, size)) for batch in batches for part in small_batches(batch)
                for k, doc_id, text in zip(zip(*(part.column(c).to_pylist() for c in key)),
                                           part.column("doc_id").to_pylist(), texts_of(part)))
        for _, own in groupby(rows, key=lambda row: row[0]):
            _, ids, sets = zip(*own)
            found = [(ids[k], ids[root]) for k, root in enumerate(linked(list(sets), percent)) if k != root]
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    # The groups grow with the documents, so they are never broadcast either.
    return (docs.join(tasks.hint("merge"), "doc_id").repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(link, "a bigint, b bigint"))


def chunks_with_pivots(members: DataFrame) -> DataFrame:
    """Tasks of about CHUNK_SETS sets, each with all sets of a small group or a part of a large one.

    About PIVOTS sets of a large group are in all of its tasks. Through them,
    near copies in different tasks are joined without being compared.
    """
    groups = members.groupBy("root").agg(F.count("*").alias("n")).where("root is not null")
    chunks = F.ceil(F.col("n") / CHUNK_SETS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), chunks).cast("int")
    pivot = (chunks > 1) & (F.pmod(F.xxhash64("root", "doc_id"), F.ceil(F.col("n") / PIVOTS)) == 0)
    return members.join(groups, "root").select(
        "doc_id", "root", F.explode(F.when(pivot, F.sequence(F.lit(0), chunks - 1)).otherwise(F.array(own))).alias("i"), F.lit(0).alias("j"))


def open_pairs(members: DataFrame, found: DataFrame) -> DataFrame:
    """Tasks for the pairs of large groups that ``chunks_with_pivots`` left open.

    ``found`` has the components so far (``node``, ``component``). The sets of a group's largest
    component need no comparison with each other. The rest is cut into chunks
    that meet each other and all chunks of that component, so the copies of
    a text grow with the number of sets outside it, not with the group.
    """
    counts = (members.join(found, F.col("doc_id") == F.col("node"), "left").groupBy("root", F.coalesce("component", "doc_id").alias("component"))
              .agg(F.count("*").alias("n")))
    largest = (counts.groupBy("root").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all"))
               .where((F.col("all") > CHUNK_SETS) & (F.col("all") > F.col("top.n")))
               .select("root", F.col("top.component").alias("main"), F.ceil(F.col("top.n") / CHUNK_SETS).cast("int").alias("mains"),
                       F.ceil((F.col("all") - F.col("top.n")) / CHUNK_SETS).cast("int").alias("rests")))
    in_main = F.coalesce("component", "doc_id") == F.col("main")
    mark = F.xxhash64("doc_id")
    own = F.when(in_main, F.col("rests") + F.pmod(mark, "mains")).otherwise(F.pmod(mark, "rests")).cast("int")
    met = F.sequence(F.lit(0), F.col("rests") - 1 + F.when(in_main, 0).otherwise(F.col("mains")))
    return (members.join(largest, "root").join(found, F.col("doc_id") == F.col("node"), "left")
            .withColumn("own", own).withColumn("other", F.explode(met)).where("own != other")
            .select("doc_id", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def linked_in_groups(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``root`` (the smallest id reachable by links) of all linked documents of each group.

    ``members`` holds ``doc_id`` and ``root``. No task holds many more than 2 * CHUNK_SETS sets.
    """
    texts = staged(docs.join(members.select("doc_id").hint("merge"), "doc_id"), "similar-texts")
    found = components(links(texts, chunks_with_pivots(members), size, percent))
    pairs = staged(open_pairs(members, found.withColumnRenamed("root", "component")), "open-pairs")
    if pairs.isEmpty():
        return found
    return components(links(texts, pairs, size, percent).union(found))


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every document.

    Documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent``. NULL and empty texts have no
    shingles and no links. An id has to stand for one text; a repeated row has
    as many rows here.
    """
    docs = docs.select("doc_id", "text")
    described = staged(described_sets(docs, size), "shingle-sets")
    same = ["n_shingles", "hash", "hash2"]
    first = described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    groups = similar_groups(docs, size, percent)
    members = staged(first.join(groups, F.col("hash") == F.col("node"))
                     .select(F.col("first_id").alias("doc_id"), "root"), "similar-sets")
    found = linked_in_groups(docs, members, size, percent)
    firsts = first.join(found, F.col("first_id") == F.col("node"), "left").select(
        *same, F.coalesce("root", "first_id").alias("component_id"))
    return described.join(firsts, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest ``doc_id``.

    Of a row that is repeated exactly, one stays. Different texts under one id
    are documents of their own; all but one get an id beyond LAST_ID for this.
    """
    text = F.xxhash64("text")
    repeated = staged(docs.groupBy("doc_id").agg(F.min(text).alias("__text"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-ids")
    rows = docs.withColumn("__row", F.col("doc_id"))
    if not repeated.isEmpty():
        own_id = F.xxhash64("doc_id", "text").bitwiseAND(LAST_ID).bitwiseOR(LAST_ID + 1)
        rows = docs.join(repeated, "doc_id", "left").withColumn(
            "__row", F.when(text != F.col("__text"), own_id).otherwise(F.col("doc_id")))
        rows = staged(rows.where("__text is null").unionByName(rows.where("__text is not null").dropDuplicates(["__row"])), "told-apart")
    found = jaccard_components(rows.select(F.col("__row").alias("doc_id"), "text"), size, percent)
    gone = found.where("doc_id != component_id").select(F.col("doc_id").alias("__row"))
    return rows.join(gone, "__row", "left_anti").select(*docs.columns)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return jaccard_components(read_table(spark, folder, "documents", "doc_id", "text"), 3, 90)
