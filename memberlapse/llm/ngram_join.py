"""Near-duplicate documents: a Jaccard join on word shingles, filtered under several global token orders.

Two documents can only reach the wanted similarity if, under any one order of all shingles, they share a
shingle among each document's first few (its prefix). The orders used here all put rare shingles first and
differ in how they arrange equally rare ones. A document whose prefix is filled by shingles that no other
document has can link with nothing, which settles most documents before any are compared. Pairs of the rest
must share a prefix shingle under every order, and only then are their whole sets compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.llm.graph import components, first_linked
from memberlapse.llm.shards import packed, saved, text_of, with_totals
from memberlapse.llm.words import mixed, narrowed, shingles, widened

ORDERS = 3
BLOCK = 1500  # documents of one candidate group compared at once
SEEN = 255  # document frequencies are counted up to this
WIDTH = 6  # bytes kept of each shingle's hash for the comparison


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
) -> DataFrame:
    """For each row of ``docs``: key, n_shingles and component_id, the smallest key reachable over links.

    Two documents link when they share at least ``percent`` % of their distinct ``words``-word shingles
    (intersection over union). Null and empty texts have no shingles and link with nothing. Repeated rows each
    get a row. A row without a key has no component_id and takes no part. An empty table gives no rows.
    """
    shards = packed(docs.select(key, text), key, text)

    def read(shard: dict) -> tuple:
        own, sizes = shingles(text_of(shard), shard["sizes"], words)
        return own, None, own, sizes

    def prefixes(shard: dict, totals: np.ndarray, own: np.ndarray, sizes: np.ndarray) -> pa.Table:
        """Each document's size, and if it may have links, the shingles that others have too and how many have them."""
        out = {name: [None] * len(sizes) for name in ("same", "shared", "often")}
        ends = np.cumsum(sizes)
        alone = np.cumsum(np.concatenate([[0], totals == 1]))
        alone = alone[ends] - alone[ends - sizes]
        first = sizes - -(-percent * sizes // 100) + 1 - alone
        for i in np.flatnonzero((sizes > 0) & (first > 0)):
            part = slice(ends[i] - sizes[i], ends[i])
            order = np.argsort(own[part])
            whole, often = own[part][order], totals[part][order]
            out["same"][i] = xxhash.xxh3_128_digest(whole.tobytes())
            out["shared"][i] = narrowed(whole[often > 1], WIDTH)
            out["often"][i] = often[often > 1].astype(np.uint8).tobytes()
        return pa.table({
            "id": pa.array(shard["ids"], pa.int64()), "n": pa.array(sizes, pa.int64()),
            **{name: pa.array(column, pa.binary()) for name, column in out.items()},
        })

    judged = saved(with_totals(
        shards, read, prefixes, "id long, n long, same binary, shared binary, often binary", width=3, most=SEEN))

    # Documents with equal sets form one class, represented by its smallest key.
    classes = saved(judged.where("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("first")))
    candidates = judged.join(classes, "same").where("id = first").dropDuplicates(["id"])
    candidates = saved(candidates.select("id", "n", "shared", "often"))
    links = saved(_links(candidates, percent))
    found = classes.join(components(links), F.col("first") == F.col("node"), "left")
    found = found.select("same", F.coalesce("component", "first").alias("component"))
    return judged.join(found, "same", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _links(candidates: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect every two documents whose sets are similar enough, found block by block."""

    def postings(batches):
        for batch in batches:
            tokens = [_prefix(*row, percent, 0) for row in zip(*(batch[c].to_pylist() for c in ("n", "shared", "often")))]
            yield pa.record_batch({
                "token": pa.array(np.concatenate([np.empty(0, np.uint64), *tokens]).astype(np.int64)),
                "id": pa.array(np.repeat(batch["id"].to_numpy(), [len(t) for t in tokens]), pa.int64()),
            })

    # Whatever shares a prefix shingle is in one group, so no link leaves its group.
    posted = saved(candidates.mapInArrow(postings, "token long, id long"))
    hubs = posted.groupBy("token").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    near = posted.join(hubs, "token").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    groups = components(near)
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = candidates.join(groups, F.col("id") == F.col("node")).join(blocks, "component")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # Every two blocks of a group meet once; a group of one block is a unit by itself.
    units = placed.select(
        "id", "n", "shared", "often", "component", "block",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    units = units.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    lots = 8 * int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units = units.withColumn("lot", F.pmod(F.xxhash64("component", "low", "high"), F.lit(lots)))

    def compare(table: pa.Table) -> pa.Table:
        unit = np.stack([table[c].to_numpy() for c in ("component", "low", "high")], axis=1)
        _, unit = np.unique(unit, axis=0, return_inverse=True)
        order = np.argsort(unit.ravel(), kind="stable")
        ids, sizes = table["id"].to_numpy(), table["n"].to_numpy()
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(unit.ravel()[order])) + 1):
            linked = _similar(sizes[rows], table["shared"].take(rows).to_pylist(), table["often"].take(rows).to_pylist(), percent)
            label = first_linked(linked)
            a.append(ids[rows])
            b.append(ids[rows][label])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return units.groupBy("lot").applyInArrow(compare, "a long, b long")


def _prefix(size: int, shared: bytes, often: bytes, percent: int, order: int) -> np.ndarray:
    """The shared shingles of a document's prefix under one of the orders: those few that the fewest documents have."""
    shared = widened(shared, WIDTH)
    first = size - -(-percent * size // 100) + 1 - (size - len(shared))
    return shared[np.lexsort((mixed(shared + np.uint64(order)), np.frombuffer(often, np.uint8)))[:first]]


def _shared(sets: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(elements, return_inverse=True, return_counts=True)
    place = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[place]
    owner, place = owner[place >= 0], place[place >= 0]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        part = slice(*np.searchsorted(place, (low, low + width)))
        held = np.zeros((len(sets), min(width, int(place[-1]) + 1 - low)), np.float32)
        held[owner[part], place[part] - low] = 1
        counts += held @ held.T
    return counts.astype(np.int64)


def _similar(sizes: np.ndarray, shared: list[bytes], often: list[bytes], percent: int) -> np.ndarray:
    """Which pairs link: sizes close enough, a shared prefix shingle under every order, then the exact test."""
    open_pairs = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    np.fill_diagonal(open_pairs, False)
    for k in range(ORDERS):
        if not open_pairs.any():
            return open_pairs
        open_pairs &= _shared([_prefix(*row, percent, k) for row in zip(sizes.tolist(), shared, often)]) > 0
    if open_pairs.any():
        common = _shared([widened(s, WIDTH) for s in shared])
        open_pairs &= 100 * common >= percent * (np.add.outer(sizes, sizes) - common)
    return open_pairs


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents: five-word shingles, similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
