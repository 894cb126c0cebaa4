"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

The join follows a token-group matrix: similar documents are put into groups,
the matrix stores which shingles occur in each group, a document's overlap
with a group's shingles bounds its similarity to every member, and only groups
that pass the bound are opened.

1. Documents with equal shingle sets are one; the rest works on distinct sets.
2. Two sets can only reach the threshold if they share one of their rarest
   shingles.  How frequent a shingle is comes from a table of counters of fixed
   size that covers all documents.
3. Among the documents that share a rare shingle, one is the centre.  All are
   compared with the centre only, so a large set of near copies takes linear
   work.  Linked documents form components, cut into groups of bounded size.
4. What is left are documents that share a rare shingle but lie in different
   components.  The matrix holds the rare shingles of each group; how many of
   them a document shares bounds its similarity to all members.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table
from wharf.llm.components import connected_components
from wharf.llm.shingles import shingle_sets
from wharf.llm.stored import stored

#: Percent of the union that two linked documents share at least.
PERCENT = 80
#: The table of shingle frequencies has two to this power counters, in blocks of two to the other.
TABLE_BITS, BLOCK_BITS = 22, 16
#: Rounds in which documents are compared with centres only, and groups that a component is cut into per so many members.
ROUNDS, MEMBERS = 2, 32
#: 64-bit words of a document's bitmap.
BITMAP = 8
#: Document ids up to this many (about 20 MB) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def shingle_frequencies(docs: DataFrame, *, text_col: str = "text") -> np.ndarray:
    """How frequent the shingles behind each counter are, on a logarithmic scale of one byte."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in batches:
            for found in shingle_sets(batch.column(0)):
                table[(found & np.uint64(len(table) - 1)).astype(np.int64)] += 1
        parts = [zlib.compress(part.tobytes(), 1) for part in table.reshape(-1, 1 << BLOCK_BITS)]
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(parts)), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"], strict=True):
                part = np.frombuffer(zlib.decompress(counts), np.uint32)
                totals[block] = totals.get(block, 0) + part.astype(np.float64)
        level = [np.minimum(255, 6 * np.log2(1 + total)).astype(np.uint8).tobytes() for total in totals.values()]
        yield pd.DataFrame({"block": list(totals), "counts": level})

    schema = "block int, counts binary"
    partial = docs.select(text_col).mapInArrow(count, schema)
    rows = partial.repartition("block").mapInPandas(add, schema).collect()
    levels = np.zeros((1 << (TABLE_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint8)
    for row in rows:
        levels[row.block] = np.frombuffer(row.counts, np.uint8)
    return levels.reshape(-1)


def _profiles(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Per document: the size, a digest and a bitmap of its shingle set, and the rarest shingles that any linked set must touch."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            sizes, digests, rare, bits = [], [], [], []
            for found in shingle_sets(batch.column(1)):
                n = len(found)
                sizes.append(n)
                digests.append(int((found * (found | np.uint64(1))).sum(dtype=np.uint64) ^ np.uint64(n)) - (1 << 63))
                flips = np.bincount((found >> np.uint64(40)).astype(np.int64) % (64 * BITMAP), minlength=64 * BITMAP)
                bits.append(np.packbits((flips & 1).astype(np.uint8)).view(np.int64))
                keep = n - -(-n * PERCENT // 100) + 1 if n else 0
                if keep < n:
                    order = table[(found & np.uint64(len(table) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
                    found = found[np.argpartition(order | (found >> np.uint64(8)), keep - 1)[:keep]]
                rare.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, digests)), *(pa.array(c, pa.list_(pa.int64())) for c in (rare, bits))],
                ["doc", "n", "digest", "rare", "bits"],
            )

    return docs.mapInArrow(profile, "doc long, n long, digest long, rare array<long>, bits array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc", "shingles"])

    return docs.mapInArrow(sets, "doc long, shingles array<long>")


def _alike(common: Column, a: Column, b: Column) -> Column:
    return 100 * common >= PERCENT * (a + b - common)


def _least_common(a: Column, b: Column) -> Column:
    """Rare shingles that sets of these sizes have in common at least, if they are linked.

    One set's rare shingles end first in the common order; the other set's
    shingles up to there are all among its own rare ones.  What is missing from
    the overlap that a link needs must therefore lie in the rest of that set.
    """
    overlap = F.ceil(PERCENT * (a + b) / (100 + PERCENT))
    return overlap - F.ceil(PERCENT * F.greatest(a, b) / 100)


def _among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of some documents; their ids are broadcast while there are few enough."""
    ids = ids.distinct()
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc", "left_semi")


def _verified(pairs: DataFrame, rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs ``a``, ``b`` whose shingle sets reach the threshold.

    Pairs with too few rare shingles in common go first, which leaves few others.
    """
    left = rows.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), "shingle")
    right = rows.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), "shingle")
    met = pairs.join(left, "a").join(right, ["b", "shingle"]).groupBy("a", "b", "n_a", "n_b").count()
    met = stored(met.where(F.col("count") >= _least_common(F.col("n_a"), F.col("n_b"))).select("a", "b"), "pairs")
    sets = _sets(_among(texts, met.select(F.explode(F.array("a", "b")).alias("doc")))).dropDuplicates(["doc"])
    both = met.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(_alike(common, F.size("of_a"), F.size("of_b"))).select("a", "b")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    named = components.withColumnRenamed("node", "doc")
    return rows.join(named, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _centre_pairs(rows: DataFrame, turn: int) -> DataFrame:
    """Each document with the centre of every rare shingle it shares, if that lies in another component."""
    rank = F.xxhash64(F.lit(turn), "doc")
    centres = rows.groupBy("shingle").agg(
        F.min(F.struct(rank.alias("rank"), F.col("doc"), F.col("n"), F.col("component"))).alias("centre")
    )
    met = rows.join(centres, "shingle").where(F.col("component") != F.col("centre.component"))
    met = met.where(_alike(F.least("n", "centre.n"), F.col("n"), F.col("centre.n")))
    return met.select(F.greatest("doc", "centre.doc").alias("a"), F.least("doc", "centre.doc").alias("b")).distinct()


def _across(rows: DataFrame) -> DataFrame:
    """Rows of rare shingles that more than one component holds."""
    several = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(several.where("low != high").select("shingle"), "shingle", "left_semi")


def _may_be_alike(bits_a: Column, n_a: Column, bits_b: Column, n_b: Column) -> Column:
    """Whether two sets can be linked, by the bits in which their bitmaps differ."""
    differ = sum((F.bit_count(bits_a[i].bitwiseXOR(bits_b[i])) for i in range(1, BITMAP)), F.bit_count(bits_a[0].bitwiseXOR(bits_b[0])))
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (n_a + n_b)


def _group_pairs(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Pairs of documents in different components that the token-group matrix cannot rule out."""
    rows = rows.join(bitmaps.dropDuplicates(["doc"]), "doc")
    sizes = rows.select("doc", "component").distinct().groupBy("component").agg(F.count("*").alias("members"))
    share = F.pmod(F.xxhash64("doc"), F.ceil(F.col("members") / MEMBERS))
    rows = stored(rows.join(sizes, "component").withColumn("group", F.struct("component", share.alias("part"))), "groups")
    order = F.struct("members", "component")
    extent = rows.groupBy("group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    single = F.first(F.when(F.col("members") == 1, F.struct("bits", "n"))).alias("single")
    matrix = rows.groupBy("shingle", "group").agg(F.min(order).alias("order"), single)
    queries = rows.select("shingle", F.col("doc").alias("query"), "n", "bits", order.alias("own"))
    possible = F.col("single").isNull() | _may_be_alike(F.col("bits"), F.col("n"), F.col("single.bits"), F.col("single.n"))
    met = queries.join(matrix, "shingle").where((F.col("own") < F.col("order")) & possible)
    overlap = met.groupBy("query", "n", "bits", "group").count()
    bound = F.least(_least_common(F.col("n"), F.col("least")), _least_common(F.col("n"), F.col("most")))
    opened = overlap.join(extent, "group").where(F.col("count") >= bound)
    opened = opened.where((100 * F.col("most") >= PERCENT * F.col("n")) & (100 * F.col("n") >= PERCENT * F.col("least")))
    members = rows.dropDuplicates(["group", "doc"]).select("group", "doc", F.col("n").alias("n_b"), F.col("bits").alias("bits_b"))
    possible = _may_be_alike(F.col("bits"), F.col("n"), F.col("bits_b"), F.col("n_b"))
    return opened.join(members, "group").where(possible).select(F.col("query").alias("a"), F.col("doc").alias("b"))


def similar_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document itself
    included.  NULL and empty texts have no shingles and no links.  Of rows that
    share an id, each keeps its own row and all belong to one component.  Ids
    are integers; other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    profiles = stored(_profiles(texts, shingle_frequencies(docs, text_col=text_col)), "profiles")
    filled = profiles.where("n > 0")
    copies = filled.groupBy("digest", "n").agg(F.min("doc").alias("first"))
    same = stored(filled.select("doc", "digest", "n").join(copies, ["digest", "n"]).select("doc", "first").distinct(), "copies")

    rare = filled.select("doc", "n", F.explode("rare").alias("shingle"))
    frequent = rare.groupBy("shingle").count().where("count > 1").select("shingle")
    firsts = same.where("doc = first").select("doc")
    rows = stored(rare.join(frequent, "shingle", "left_semi").join(firsts, "doc", "left_semi"), "rare")

    links = same.where("doc != first").select(F.col("doc").alias("a"), F.col("first").alias("b"))
    near = links.limit(0)
    components = near.select(F.col("a").alias("node"), F.col("b").alias("component"))
    for turn in range(ROUNDS):
        open_rows = _across(_with_component(rows, components))
        near = stored(near.unionByName(_verified(_centre_pairs(open_rows, turn), rows, texts)), "near")
        components = connected_components(near)
    near = near.unionByName(_verified(_group_pairs(_across(_with_component(rows, components)), profiles.select("doc", "bits")), rows, texts))
    components = connected_components(near.unionByName(links))
    found = _with_component(profiles.select("doc", "n"), components)
    return found.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def without_near_copies(docs: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document, the one of the smallest id, of each group of linked ones.

    Documents without words stay.  Of rows that share an id, all stay or all go.
    """
    found = similar_documents(docs, id_col=id_col)
    copies = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, as components of linked documents."""
    return similar_documents(read_table(spark, folder, "documents"))
