"""Removal of passages that occur more than once in a corpus, found with suffix arrays.

Every window of ``length`` bytes is filed under the smallest hash among its short grams, so equal windows
always meet, and neighbouring windows mostly share that gram and travel as one segment of text. Segments
whose gram occurs only once in the corpus are dropped at once. The others are gathered by gram into shards of
bounded size. Each shard sorts its suffixes by Larsson-Sadakane refinement, derives the common prefixes of
neighbours by Kasai's inequality, and so learns which windows repeat. Where segments of one range fill several
shards, sorted window keys are merged across them by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.llm.shards import packed, range_bits, text_of, with_totals
from memberlapse.llm.words import BACK, PIECE, STEP, byte_values, mixed, pieces, powers, sorted_order

GRAM = 24  # bytes hashed together to file windows
SHARD = 1 << 20  # bytes of segments sorted together
PLACE = np.uint64(20)  # bits for a place within a piece of text
END = 0xFF  # ends a segment; never part of UTF-8


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, columns: list[str] | None = None,
) -> DataFrame:
    """For each row: key, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay (binary).

    With ``columns`` each row also has these columns of ``docs``, in the struct ``row``.

    Removes every byte covered by a string of ``length`` bytes that also starts anywhere else in the table, in
    the same text included. Texts are UTF-8 bytes; strings do not cross texts and are judged on the input.
    Null and empty texts give no bytes. Repeated rows repeat each other's passages, so both lose them. A cut can
    fall inside a multi-byte character.
    """
    shards = packed(docs, key, text, keep=None if columns is None else F.struct(*columns))
    bits = range_bits(shards)

    def read(shard: dict) -> tuple:
        raw = text_of(shard)
        starts, counts, grams = _runs(raw, shard["sizes"], length)
        return grams, None, raw, starts, counts, grams

    def segments(shard: dict, totals: np.ndarray, raw: bytes, starts, counts, grams) -> pa.Table:
        """Text around the grams that occur elsewhere, by range of the gram; equal segments are sent once."""
        chosen = np.flatnonzero(totals > 1)
        chosen = chosen[sorted_order(grams[chosen])]
        ranges = (grams[chosen] >> np.uint64(64 - bits)).astype(np.int64)
        out = {name: [] for name in ("range", "starts", "counts", "which", "sizes", "text")}
        for part in np.split(chosen, np.flatnonzero(np.diff(ranges)) + 1) if len(chosen) else ():
            known, which = {}, []
            for start, count in zip(starts[part].tolist(), counts[part].tolist()):
                which.append(known.setdefault(raw[start:start + count + length - 1], len(known)))
            out["range"].append(int(grams[part[0]] >> np.uint64(64 - bits)))
            out["starts"].append(starts[part].astype(np.uint32).tobytes())
            out["counts"].append(counts[part].astype(np.uint16).tobytes())
            out["which"].append(np.array(which, np.uint32).tobytes())
            out["sizes"].append(np.array([len(s) for s in known], np.uint16).tobytes())
            out["text"].append(b"".join(known))
        return pa.table({
            "range": pa.array(out.pop("range"), pa.int32()),
            "shard": pa.array([shard["shard"]] * len(out["text"]), pa.int64()),
            **{name: pa.array(column, pa.binary()) for name, column in out.items()},
        })

    sent = with_totals(shards, read, segments, "range int, shard long, starts binary, counts binary, which binary, "
                       "sizes binary, text binary", width=4, most=2)

    def judge(slices: pa.Table) -> pa.Table:
        """For each shard, the starts and lengths of runs of windows that repeat."""
        known: dict[bytes, int] = {}
        weight, rows = [], []
        for row in slices.to_pylist():
            cuts = np.cumsum([0, *np.frombuffer(row["sizes"], np.uint16)]).tolist()
            own = [known.setdefault(row["text"][a:b], len(known)) for a, b in zip(cuts[:-1], cuts[1:])]
            which = np.array(own, np.int64)[np.frombuffer(row["which"], np.uint32)]
            weight.append(which)
            rows.append((row["shard"], np.frombuffer(row["starts"], np.uint32), which))
        weight = np.bincount(np.concatenate(weight), minlength=len(known))
        runs = _repeated_runs(list(known), weight, length)
        first = np.searchsorted(runs[:, 0], np.arange(len(known) + 1))
        out_shards, out_spans = [], []
        for shard, starts, which in rows:
            times = first[which + 1] - first[which]
            at = np.repeat(first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
            low = np.repeat(starts.astype(np.int64), times) + runs[at, 1]
            out_shards.append(shard)
            out_spans.append(np.stack([low, runs[at, 2]], axis=1).astype(np.uint32).tobytes())
        return pa.table({"shard": pa.array(out_shards, pa.int64()), "spans": pa.array(out_spans, pa.binary())})

    spans = sent.groupBy("range").applyInArrow(judge, "shard long, spans binary")

    def cut(shards: pa.Table, spans: pa.Table) -> pa.Table:
        shard = shards.to_pylist()[0]
        data = np.frombuffer(text_of(shard), np.uint8)
        change = np.zeros(len(data) + 1, np.int32)
        found = np.frombuffer(b"".join(spans["spans"].to_pylist()), np.uint32).reshape(-1, 2).astype(np.int64)
        np.add.at(change, found[:, 0], 1)
        np.add.at(change, found.sum(axis=1) + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        out, at = {"n_removed": [], "n_spans": [], "kept": []}, 0
        for size in shard["sizes"]:
            own = gone[at:at + (size or 0)]
            out["n_removed"].append(int(own.sum()))
            out["n_spans"].append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            out["kept"].append(data[at:at + (size or 0)][~own].tobytes())
            at += size or 0
        row = {} if columns is None else {"row": shards["kept"].combine_chunks().flatten()}
        return pa.table({
            "id": pa.array(shard["ids"], pa.int64()), "n_bytes": pa.array([s or 0 for s in shard["sizes"]], pa.int64()),
            "n_removed": pa.array(out["n_removed"], pa.int64()), "n_spans": pa.array(out["n_spans"], pa.int64()),
            "kept": pa.array(out["kept"], pa.binary()), **row,
        })

    schema = T.StructType.fromDDL("id long, n_bytes long, n_removed long, n_spans long, kept binary")
    if columns is not None:
        schema = schema.add("row", shards.schema["kept"].dataType.elementType)
    result = shards.groupBy("shard").cogroup(spans.groupBy("shard")).applyInArrow(cut, schema)
    return result.withColumnRenamed("id", key)


def _runs(raw: bytes, sizes: list[int | None], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same smallest gram: first start, number of windows, gram hash."""
    data, values = np.frombuffer(raw, np.uint8), byte_values(fold_case=False)
    sizes = np.array([size or 0 for size in sizes], np.int64)
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    gram = min(GRAM, length)
    span = length - gram + 1  # grams in a window

    def file(begin: int, sizes: np.ndarray) -> None:
        ends = np.cumsum(sizes)
        n = int(ends[-1])
        if n < length:
            return
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[begin:begin + n]] * powers(STEP, n), out=sums[1:])
        best = mixed((sums[gram:] - sums[:-gram]) * powers(BACK, n - gram + 1))
        best = (best >> PLACE << PLACE) | np.arange(len(best), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if span > width:
            best = np.minimum(best[:width - span], best[span - width:])
        inside = np.zeros(n + 2, np.int32)  # windows that end within their text
        enough = sizes >= length
        np.add.at(inside, (ends - sizes)[enough], 1)
        np.add.at(inside, (ends - length + 1)[enough], -1)
        starts = np.flatnonzero(np.cumsum(inside[:len(best)]))
        best = best[starts]
        new = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (np.diff(starts) > 1)]))
        out.append((starts[new] + begin, np.diff(new, append=len(starts)), mixed(best[new] >> PLACE)))

    at = 0
    for low, high in pieces(sizes):
        total = int(sizes[low:high].sum())
        if total <= PIECE:
            file(at, sizes[low:high])
        else:  # one long text, in parts that overlap so that each window is in one of them
            for part in range(0, total, PIECE):
                file(at + part, np.array([min(PIECE + length - 1, total - part)]))
        at += total
    return tuple(np.concatenate(column) for column in zip(*out))


def _suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffixes of ``data`` in full order, which common prefixes rely on (Larsson-Sadakane refinement).

    Ranks of the first h bytes, joined with those h bytes further on, give ranks of 2h bytes. Only suffixes that
    still share their rank are sorted again. Rank, next rank and position fit in one integer, so a plain sort does.
    """
    n = len(data)
    bits = np.uint64(21)
    place = np.arange(n, dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    first = np.zeros(n, np.uint64)
    for k in range(5):
        first = first << np.uint64(8) | padded[k:n + k]
    joined = np.sort(first << bits | place)
    order = (joined & np.uint64((1 << 21) - 1)).astype(np.int64)
    new = np.concatenate([[True], joined[1:] >> bits != joined[:-1] >> bits])
    rank = np.empty(n + 1, np.uint64)
    rank[n] = 0
    begin = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = begin + 1  # the first place of the group, from 1; past the end comes 0
    h = 5
    while True:
        open_ = ~(new & np.append(new[1:], True))
        at = np.flatnonzero(open_)
        if not len(at):
            return order
        suffix = order[at]
        following = rank[np.minimum(suffix + h, n)]
        joined = np.sort(rank[suffix] << np.uint64(42) | following << bits | suffix.astype(np.uint64))
        suffix = (joined & np.uint64((1 << 21) - 1)).astype(np.int64)
        order[at] = suffix
        fresh = np.concatenate([[True], joined[1:] >> bits != joined[:-1] >> bits])
        new[at] = fresh
        rank[suffix] = np.maximum.accumulate(np.where(fresh, at, 0)) + 1
        h *= 2


def _common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes (up to ``most``) each suffix in ``order`` shares with the one before it.

    Kasai's inequality: a suffix shares no fewer bytes than the suffix one place to its left, less one. It needs the
    full order of the suffixes. Places are visited in ever finer strides, each starting from what its left neighbour
    guarantees.
    """
    n = len(data)
    padded = np.concatenate([data, np.full(most + 8, END, np.uint8)])
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    stride = 256
    places = np.arange(0, n, stride)
    while True:
        at = places[before[places] >= 0]
        while len(at):
            mine, other = at + shared[at], before[at] + shared[at]
            same = (padded[mine] == padded[other]) & (shared[at] < most) & (other < n) & (mine < n)
            at = at[same]
            shared[at] += 1
        if stride == 1:
            return shared[order]
        stride //= 2
        places = np.arange(stride, n, 2 * stride)
        shared[places] = np.where(before[places] >= 0, np.maximum(shared[places - stride] - stride, 0), 0)


def _repeated_runs(segments: list[bytes], weight: np.ndarray, length: int) -> np.ndarray:
    """Runs of windows that start at more than one place: rows of segment, offset and number of windows."""
    sizes = np.array([len(s) for s in segments], np.int64)
    shards, runs = pieces(sizes + 1, SHARD), []
    values, marks, keys = byte_values(fold_case=False), [], []
    for low, high in shards:
        data = np.frombuffer(b"\xff".join(segments[low:high]) + b"\xff", np.uint8)
        ends = np.cumsum(sizes[low:high] + 1)
        begins = ends - sizes[low:high] - 1
        owner = np.repeat(np.arange(low, high), sizes[low:high] + 1)
        offset = np.arange(len(data)) - begins[owner - low]
        windows = offset <= sizes[owner] - length
        order = _suffix_order(data)
        group = np.cumsum(_common_prefixes(data, order, length) < length)
        times = np.bincount(group, weights=np.where(windows[order], weight[owner[order]], 0))
        repeated = np.zeros(len(data), bool)
        repeated[order] = times[group] > 1
        marks.append((repeated, windows, owner, offset))
        if len(shards) > 1:
            sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * powers(STEP, len(data)))])
            at = np.flatnonzero(windows)
            keys.append(mixed((sums[at + length] - sums[at]) * powers(BACK, len(data))[at]))
    ordered = [np.sort(k) for k in keys]
    for i, own in enumerate(keys):
        repeated, windows, *_ = marks[i]
        for j, other in enumerate(ordered):
            if i != j and len(other):
                found = np.searchsorted(other, own)
                repeated[np.flatnonzero(windows)[other[np.minimum(found, len(other) - 1)] == own]] = True
    for repeated, windows, owner, offset in marks:
        hit = np.concatenate([[False], repeated & windows, [False]])
        first, last = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(~hit[1:] & hit[:-1])
        runs.append(np.stack([owner[first], offset[first], last - first], axis=1))
    return np.concatenate(runs)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from each document, and a digest of what stays, for repeated strings of 200 bytes."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
