"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated, by a rotation learned to lose little when only signs are kept, and coded by their signs. Codes
are cut into substrings and each substring is indexed. Two codes within a Hamming radius agree on some substring up
to its share of the radius, so probing the buckets that near finds every code within the radius. Those are ranked
by the cosine of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlapse.llm.vectors import matrix, sampled, unit, usable

SAMPLE = 10_000  # vectors that the rotation is learned from, about
BITS = 64  # of a code, or the vectors' size if that is less
PART = 16  # bits of a substring
RADIUS = 0.48  # of the bits; unrelated codes differ in half of them
ROWS, QUERIES = 4096, 2048  # vectors and queries that meet in one task


def learned_rotation(vectors: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation (principal directions, then iterative quantization) that turn vectors into sign codes."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    main = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]  # largest variance first
    low = centred @ main
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(low @ turn >= 0, 1.0, -1.0).T @ low)
        turn = (left @ right).T
    return mean, main @ turn


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", radius: float = RADIUS,
) -> DataFrame:
    """For each query row its ``k`` nearest other rows found: query_id, rank, vec_id, score (cosine in double precision).

    Ties go to the smaller key. ``radius`` is the part of a code's bits in which a neighbour may differ; where fewer than
    ``k`` codes of a block are that near, all of the block are ranked, so a query gets ``k`` rows if there are any.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows without a key. All rows
    of a query's own key are left out. Repeated rows of other keys count once. All usable vectors have one size.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull())
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("query"))
    sample, number = sampled(rows, "id", "v", SAMPLE)
    if not len(sample):
        sample = unit(matrix(first["v"])) if (first := rows.limit(1).select("v").toArrow()).num_rows else np.ones((1, 1))
    mean, rotation = learned_rotation(sample, min(BITS, sample.shape[1]))

    # Every block of vectors meets every block of queries.
    queries = rows.where("query")
    blocks, lots = -(-number // ROWS) or 1, -(-queries.count() // QUERIES) or 1
    place = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.select("id", "v", place(blocks, 1).alias("block"), every(lots).alias("lot"))
    asked = queries.select("id", "v", place(lots, 2).alias("lot"), every(blocks).alias("block"))

    def search(data: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if data.num_rows and asked.num_rows:
            ids, own = data["id"].to_numpy(), asked["id"].to_numpy()
            x, q = unit(matrix(data["v"])), unit(matrix(asked["v"]))
            codes, wanted = ((m - mean) @ rotation >= 0 for m in (x, q))
            size = codes.shape[1]
            near = int(radius * size)
            parts = [slice(at, min(at + PART, size)) for at in range(0, size, PART)]
            repeated = len(np.unique(ids)) < len(ids)
            index = [np.unique(codes[:, part], axis=0, return_inverse=True) for part in parts]
            for i in range(len(q)):
                found = np.zeros(len(x), bool)
                for part, (buckets, bucket) in zip(parts, index):  # pigeonhole: one part is within its share
                    found |= ((buckets != wanted[i, part]).sum(axis=1) <= near // len(parts))[bucket.ravel()]
                found[found] = (codes[found] != wanted[i]).sum(axis=1) <= near
                other = ids != own[i]
                at = np.flatnonzero(found & other)
                if (len(np.unique(ids[at])) if repeated else len(at)) < k:
                    at = np.flatnonzero(other)
                score = x[at] @ q[i]
                best = np.lexsort((ids[at], -score))
                if repeated:  # the best row of each key
                    best = best[np.sort(np.unique(ids[at][best], return_index=True)[1])]
                best = best[:2 * k]
                out.append((np.full(len(best), own[i]), ids[at][best], score[best]))
        query, neighbour, score = (np.concatenate(column) for column in zip(*out))
        return pa.table({"query_id": query, "vec_id": neighbour, "score": score})

    found = data.groupBy("block", "lot").cogroup(asked.groupBy("block", "lot"))
    found = found.applyInArrow(search, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_fiftieth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of each vector whose number is divisible by 50, among all."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
