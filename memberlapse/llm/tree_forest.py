"""Near-duplicate embeddings found with a forest of random-projection trees.

Each tree splits space by random directions at the middle of a sample, again and again; vectors near a split go to
both sides. Vectors that share a leaf of any tree are compared exactly. A pair is counted in the first leaf it
shares only, so link counts need no list of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.llm.graph import components, first_linked
from memberlapse.llm.shards import saved
from memberlapse.llm.vectors import matrix, sampled, unit, usable

SAMPLE = 20_000  # vectors that the splits are fitted on, about
TREES = 6
SPILL = 0.03  # distance from a split up to which unit vectors go to both sides
LEAF = 1000  # vectors of a leaf, about
BLOCK = 2500  # vectors of a leaf compared at once


def plant(sample: np.ndarray, depth: int, seed: int) -> list[tuple[np.ndarray, float, float]]:
    """One tree: for each inner node, in heap order, a direction, the split and the width of its spill.

    Of a few random directions and splits near the middle the one that puts the fewest vectors on both sides is taken.
    Where even that would copy much of the node, as inside a dense group, all of the node goes left undivided.
    """
    random, nodes, held = np.random.default_rng(seed), [], {1: sample}
    for node in range(1, 1 << depth):
        rows, choices = held.pop(node), []
        for direction in random.normal(size=(5, sample.shape[1])):
            direction /= np.linalg.norm(direction)
            side = rows @ direction
            for split in np.quantile(side, (0.5, 0.35, 0.65)) if len(side) else (0.0,):
                choices.append((int((np.abs(side - split) <= SPILL).sum()), float(split), direction))
        both, split, direction = min(choices, key=lambda choice: choice[0])
        split = split if both < 0.4 * len(rows) else np.inf
        nodes.append((direction, split, SPILL))
        held[2 * node], held[2 * node + 1] = rows[rows @ direction <= split], rows[rows @ direction > split]
    return nodes


def leaves_of(rows: np.ndarray, nodes: list[tuple[np.ndarray, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row and leaf for every leaf of one tree that a row reaches."""
    held, out = {1: np.arange(len(rows))}, []
    for node, (direction, split, spill) in enumerate(nodes, 1):
        at = held.pop(node)
        side = rows[at] @ direction
        held[2 * node], held[2 * node + 1] = at[side <= split + spill], at[side > split - spill]
    for leaf, at in held.items():
        out.append((at, np.full(len(at), leaf)))
    return tuple(np.concatenate(column) for column in zip(*out))


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """For each row: key, n_links, component_id, kept.

    Links join rows whose cosine, in double precision, is at least ``cosine``; ``n_links`` counts a row's other rows and
    ``component_id`` is the smallest key reachable over links. Equal vectors form one class and are compared once.
    Vectors that are null, zero or hold null or non-finite components link with nothing; nor do rows without a key,
    which have no component. ``kept`` is true for the row that stands for its component. An empty table gives no rows.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    rows = rows.withColumn("v", F.when(usable(F.col("v")) & F.col("id").isNotNull(), F.col("v")))
    classes = rows.where("v is not null").groupBy("v").agg(F.min("id").alias("class"), F.count("*").alias("weight"))
    classes = saved(classes)
    sample, number = sampled(classes, "class", "v", SAMPLE)
    depth = max(0, min((number // LEAF).bit_length(), (len(sample) // 16).bit_length() - 1))
    forest = [plant(sample, depth, seed) for seed in range(TREES)] if depth else [[]]
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def file(batches):
        """A row for each leaf that a vector reaches, with all its leaves; leaves are numbered over all trees."""
        for batch in batches:
            found = unit(matrix(batch["v"])) if batch.num_rows else np.empty((0, 1))
            pairs = [leaves_of(found, nodes) for nodes in shared.value]
            at = np.concatenate([p[0] for p in pairs])
            leaf = np.concatenate([p[1] + (tree << (depth + 1)) for tree, p in enumerate(pairs)])
            order = np.lexsort((leaf, at))
            at, leaf = at[order], leaf[order]
            cuts = np.searchsorted(at, np.arange(len(found) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(leaf, pa.int32()))
            yield pa.record_batch({
                "leaf": pa.array(leaf, pa.int32()), "class": batch["class"].take(pa.array(at)),
                "weight": batch["weight"].take(pa.array(at)), "v": batch["v"].take(pa.array(at)), "leaves": lists.take(pa.array(at)),
            })

    kind = classes.schema["v"].dataType.simpleString()
    filed = classes.mapInArrow(file, f"leaf int, class long, weight long, v {kind}, leaves array<int>")
    # A leaf with more vectors than fit one comparison is cut into blocks, every two of which meet once.
    blocks = classes.select("class", "v").mapInArrow(_count_leaves(shared, depth), "leaf int, n long")
    blocks = blocks.groupBy("leaf").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    filed = filed.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    filed = filed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    filed = filed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")

    def compare(table: pa.Table) -> pa.Table:
        x, weight, ids = unit(matrix(table["v"])), table["weight"].to_numpy(), table["class"].to_numpy()
        block, leaf = table["block"].to_numpy(), table["leaf"][0].as_py()
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, False)
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= block[:, None] != block[None, :]
        rows = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(rows, rows)]
        root = first_linked(linked)
        # Pairs that share an earlier leaf were counted there.
        leaves = table["leaves"].combine_chunks().take(pa.array(rows))
        owner, early = np.repeat(np.arange(len(rows)), leaves.value_lengths().to_numpy()), leaves.flatten().to_numpy()
        known, place = np.unique(early[early < leaf], return_inverse=True)
        holds = np.zeros((len(rows), len(known)), np.float32)
        holds[owner[early < leaf], place] = 1
        links = (linked & (holds @ holds.T == 0)) @ weight[rows]
        return pa.table({"class": ids[rows], "links": links.astype(np.int64), "root": ids[rows][root]})

    found = saved(filed.groupBy("leaf", "low", "high").applyInArrow(compare, "class long, links long, root long"))
    groups = components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links")).join(groups, F.col("class") == F.col("node"), "left")
    classes = classes.join(links.select("class", "links", "component"), "class", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "class").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(classes, "v", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _count_leaves(shared, depth: int):
    def count(batches):
        for batch in batches:
            found = unit(matrix(batch["v"])) if batch.num_rows else np.empty((0, 1))
            leaf = np.concatenate([leaves_of(found, nodes)[1] + (tree << (depth + 1)) for tree, nodes in enumerate(shared.value)])
            known, times = np.unique(leaf, return_counts=True)
            yield pa.record_batch({"leaf": pa.array(known, pa.int32()), "n": pa.array(times, pa.int64())})
    return count


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components among all vectors whose cosine is at least 0.9, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
