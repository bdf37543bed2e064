"""Documents packed into shards, and totals of keys over all shards.

Some text operators ask, for every shingle, word pair or gram of a corpus, how
often it occurs anywhere. Shuffling one row for each would cost many times the
input. Here documents are packed into shards of a few megabytes. A shard sorts
its own distinct keys, which counts hot keys before anything moves, and sends
them in slices, one for each range of keys. The task that holds a range adds
the slices up and answers each with its totals in the same order, so an answer
needs no keys. The shard then meets its answers and works through its texts
with global totals at hand. Memory in any task is bounded by the shard size and
by the number of ranges, which follows ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.llm.words import narrowed, sorted_order, widened
from memberlapse.sources.store import workspace

SHARD_BYTES = 2 << 20
HIGH = 2  # bytes of the gap between two sorted keys that are small and compress; those below are random
SHARD_SCHEMA = "shard long, ids array<long>, flags array<boolean>, sizes array<int>, raw long, text binary"


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared checkpoint folder, so later steps neither repeat nor lose it."""
    workspace(frame.sparkSession)
    return frame.checkpoint()


def packed(
    docs: DataFrame, key: str, text: str, flag: Column | None = None, shard_bytes: int = SHARD_BYTES, keep: Column | None = None,
    level: int = 1,
) -> DataFrame:
    """Rows of ``docs`` in shards of about ``shard_bytes`` of text (one longer text makes a longer shard).

    Texts are compressed with zstd at ``level``. With ``keep`` each shard also has that column's values, as ``kept``: a way
    for other columns to travel with the texts.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("id"),
        F.col(text).cast("string").cast("binary").alias("text"),
        (F.lit(False) if flag is None else flag).alias("flag"),
        *([] if keep is None else [keep.alias("kept")]),
    )
    schema = T.StructType.fromDDL(SHARD_SCHEMA)
    if keep is not None:
        schema = schema.add("kept", T.ArrayType(rows.schema["kept"].dataType))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, flags, texts, others, held = [], [], [], [], 0

        def shard(kinds: pa.Schema) -> pa.RecordBatch:
            raw = b"".join(t for t in texts if t)
            more = {"kept": pa.array([others], pa.list_(kinds.field("kept").type))} if "kept" in kinds.names else {}
            return pa.record_batch({
                "shard": pa.array([number], pa.int64()),
                "ids": pa.array([ids], pa.list_(pa.int64())),
                "flags": pa.array([flags], pa.list_(pa.bool_())),
                "sizes": pa.array([[None if t is None else len(t) for t in texts]], pa.list_(pa.int32())),
                "raw": pa.array([len(raw)], pa.int64()),
                "text": pa.array([pa.Codec("zstd", level).compress(raw, asbytes=True)], pa.binary()),
                **more,
            })

        for batch in batches:
            for i, t, f, *other in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids.append(i)
                texts.append(t)
                flags.append(f)
                others += other
                held += len(t or b"")
                if held >= shard_bytes:
                    yield shard(batch.schema)
                    number += 1
                    ids, flags, texts, others, held = [], [], [], [], 0
        if ids:
            yield shard(batch.schema)

    return saved(rows.mapInArrow(pack, schema))


def text_of(shard: dict) -> bytes:
    """The joined texts of one shard row; ``sizes`` has their lengths, None for a null text."""
    return pa.decompress(shard["text"], decompressed_size=shard["raw"], codec="zstd", asbytes=True)


def squeezed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, compressed."""
    return pa.compress(narrowed(values, width), codec="zstd", asbytes=True)


def restored(data: bytes, width: int, count: int) -> np.ndarray:
    """The ``count`` values that ``squeezed`` has packed."""
    return widened(pa.decompress(data, decompressed_size=count * width, codec="zstd", asbytes=True), width)


def range_bits(frame: DataFrame) -> int:
    """log2 of the number of key ranges: four or more for each shuffle partition, at least 256."""
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(8, (4 * partitions - 1).bit_length())


def with_totals(
    shards: DataFrame,
    read: Callable[[dict], tuple],
    use: Callable[..., pa.Table],
    schema: str,
    width: int,
    most: int = 2**63 - 1,
) -> DataFrame:
    """Apply ``use`` to every shard with the totals, over all shards, of the keys it holds.

    ``read(shard)`` returns the shard's keys (unsigned 64-bit hashes, repeated as often as they occur), a mask of
    those that count or None for all, and whatever else ``use`` needs. It must give the same every time.
    ``use(shard, totals, *rest)`` gets ``totals`` for each key in that order, at most ``most``. Keys are told
    apart by their range and ``width`` further bytes, more than ``HIGH``. They travel sorted, as gaps between neighbours.
    """
    bits = range_bits(shards)
    size = np.min_scalar_type(most).itemsize
    low_width = width - HIGH
    shift = np.uint64(8 * low_width)

    def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order that sorts the keys, and where each distinct one begins."""
        order = sorted_order(keys)
        ordered = keys[order]
        return order, np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1]]))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                keys, counts, *_ = read(shard)
                order, begins = distinct(keys)
                if counts is None:
                    counts = np.diff(begins, append=len(keys))
                else:
                    counts = np.add.reduceat(counts[order].astype(np.int64), begins) if len(keys) else begins
                keys = keys[order[begins]]
                cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
                cuts = [0, *cuts.tolist(), len(keys)]
                rest = (keys << np.uint64(bits)) >> np.uint64(64 - 8 * width)
                counts = np.minimum(counts, most)
                full = [r for r in range(1 << bits) if cuts[r] < cuts[r + 1]]
                gaps = [np.diff(rest[cuts[r]:cuts[r + 1]], prepend=np.uint64(0)) for r in full]
                yield pa.record_batch({
                    "range": pa.array(full, pa.int32()),
                    "shard": pa.array([shard["shard"]] * len(full), pa.int64()),
                    "low": pa.array([narrowed(gap, low_width) for gap in gaps], pa.binary()),
                    "high": pa.array([squeezed(gap >> shift, HIGH) for gap in gaps], pa.binary()),
                    "counts": pa.array([squeezed(counts[cuts[r]:cuts[r + 1]], size) for r in full], pa.binary()),
                })

    def add(slices: pa.Table) -> pa.Table:
        low = [widened(part, low_width) for part in slices["low"].to_pylist()]
        high = [restored(part, HIGH, len(gap)) for part, gap in zip(slices["high"].to_pylist(), low)]
        counts = np.concatenate([restored(part, size, len(gap)) for part, gap in zip(slices["counts"].to_pylist(), low)])
        keys = np.concatenate([np.cumsum(a | b << shift, dtype=np.uint64) for a, b in zip(low, high)])
        order, begins = distinct(keys << np.uint64(64 - 8 * width))
        totals = np.minimum(np.add.reduceat(counts[order].astype(np.int64), begins), most)
        answers = np.empty(len(order), np.int64)
        answers[order] = np.repeat(totals, np.diff(begins, append=len(order)))
        cuts = np.cumsum([0, *map(len, low)])
        return pa.table({
            "shard": slices["shard"],
            "range": slices["range"],
            "size": pa.array([len(gap) for gap in low], pa.int32()),
            "totals": pa.array([squeezed(answers[a:b], size) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        })

    def meet(shards: pa.Table, answers: pa.Table) -> pa.Table:
        shard = shards.to_pylist()[0]
        keys, _, *rest = read(shard)
        order, begins = distinct(keys)
        parts = answers.sort_by("range").select(["totals", "size"]).to_pylist()
        totals = np.empty(len(keys), np.uint64)
        found = np.concatenate([totals[:0], *(restored(part["totals"], size, part["size"]) for part in parts)])
        totals[order] = np.repeat(found, np.diff(begins, append=len(keys)))
        return use(shard, totals, *rest)

    sent = shards.mapInArrow(send, "range int, shard long, low binary, high binary, counts binary")
    answers = sent.groupBy("range").applyInArrow(add, "shard long, range int, size int, totals binary")
    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(meet, schema)
