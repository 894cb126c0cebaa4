"""Approximate nearest neighbours over neighbour graphs, one per shard.

Vectors are dealt by a hash into shards of bounded size and each shard builds
its own graph.  Queries go to all shards in blocks, and the nearest of all
answers are kept.  Equal vectors are one node that remembers the smallest ids;
more of them than an answer can hold never matter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.jobs.common import read_table
from wharf.llm.stored import stored
from wharf.llm.vector_graph import VectorGraph, build

#: About so many vectors form a shard, and so many queries a block.
SHARD, QUERIES = 6000, 2000
#: Vectors that a query keeps while it walks a graph; more find more of the true neighbours.
SEARCH_BEAM = 256


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not NULL, empty or zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(rows: pd.DataFrame, column: str) -> np.ndarray:
    return np.stack(rows[column].to_numpy()).astype(np.float32)


def build_shards(vectors: DataFrame, keep: int, *, id_col: str, vector_col: str) -> DataFrame:
    """One row per shard: its number of components, ids, vectors and links.  ``keep`` ids are remembered per vector."""
    same = Window.partitionBy("vector").orderBy("id")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).where(usable(F.col("vector")))
    rows = rows.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= keep)
    nodes = stored(rows.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD))

    def shard(part: pd.DataFrame) -> pd.DataFrame:
        graph = build(_packed(part, "vector"))
        ids = np.full((len(part), keep), -1, np.int64)
        for row, own in zip(ids, part["ids"], strict=True):
            row[: len(own)] = own
        packed = [x.tobytes() for x in (ids, graph.vectors, graph.links.astype(np.int32))]
        return pd.DataFrame([[len(part["vector"].iloc[0]), part["shard"].iloc[0], len(part), *packed]])

    placed = nodes.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)))
    schema = "size int, shard long, nodes int, ids binary, vectors binary, links binary"
    return stored(placed.groupBy("size", "shard").applyInPandas(shard, schema), "shards")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1, the id and ``score``.

    ``score`` is the Euclidean distance in double precision, ties go to the
    smaller id, and a row is never its own neighbour.  Vectors that are NULL,
    zero or not finite take no part, and vectors of another length are never
    compared.  Repeated rows count once.
    """
    shards = build_shards(vectors, k + 1, id_col=id_col, vector_col=vector_col)
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<float>").alias("vector"))
    asked = asked.where(usable(F.col("vector"))).distinct().withColumn("size", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    asked = asked.join(F.broadcast(shards.groupBy("size").agg(F.collect_set("shard").alias("shards"))), "size")
    asked = asked.select("query_id", "vector", "size", "block", F.explode("shards").alias("shard"))
    copies = shards.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame(columns=["query_id", "id", "score"])
        one = shard.iloc[0]
        ids, data, links = (
            np.frombuffer(one[name], kind).reshape(one["nodes"], -1)
            for name, kind in (("ids", np.int64), ("vectors", np.float32), ("links", np.int32))
        )
        graph, found = VectorGraph(data, links.astype(np.int64)), []

        def add(asking: np.ndarray, wanted: np.ndarray, near: np.ndarray, reached: np.ndarray) -> None:
            exact = np.sqrt(((data[near].astype(np.float64) - wanted[:, None].astype(np.float64)) ** 2).sum(axis=2))
            # all vectors as near as the last one that an answer may need; their ids break ties
            reached = reached & (exact <= np.partition(exact, min(k, exact.shape[1] - 1), axis=1)[:, [min(k, exact.shape[1] - 1)]])
            query, node = np.nonzero(reached)
            own = ids[near[query, node]]
            rows = pd.DataFrame({"query_id": asking[query].repeat(own.shape[1]), "id": own.ravel(), "score": exact[query, node].repeat(own.shape[1])})
            rows = rows[(rows["id"] >= 0) & (rows["id"] != rows["query_id"])].sort_values(["query_id", "score", "id"])
            found.append(rows.groupby("query_id").head(k))

        for start in range(0, len(block), 256):
            part = block.iloc[start : start + 256]
            asking, wanted = part["query_id"].to_numpy(), _packed(part, "vector")
            near, gap = graph.search(wanted, SEARCH_BEAM)
            # where the beam ends among equally near vectors, more of them may lie outside: look at all
            tied = np.isfinite(gap[:, -1]) & (gap[:, -1] <= gap[:, min(k, gap.shape[1] - 1)] * (1 + 1e-5)) & (gap.shape[1] < len(data))
            add(asking[~tied], wanted[~tied], near[~tied], np.isfinite(gap[~tied]))
            for i in np.flatnonzero(tied):
                add(asking[[i]], wanted[[i]], np.arange(len(data))[None], np.ones((1, len(data)), bool))
        return pd.concat(found)

    answers = copies.groupBy("size", "shard", "block").cogroup(asked.groupBy("size", "shard", "block"))
    answers = answers.applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors)
