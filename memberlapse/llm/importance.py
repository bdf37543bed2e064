"""Documents drawn towards a target distribution by importance weights over hashed word n-grams.

Every run of one to three words falls in one of a fixed number of buckets. A bucket's gain is the log ratio of its
smoothed shares in the target texts and in the corpus; a document's weight is the sum of the gains of all its runs.
Seeded noise is added to the weights, so taking the highest scores samples without replacement in proportion to the
exponent of the weights. The cutoff among the scores is found by exact counts of ever narrower ranges, and only the
rows above it are put in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.llm.shards import saved
from memberlapse.operators.metrics import running_sums

BUCKETS = 10_000
SCALE = 1000  # scores are whole numbers of thousandths
PIECE = 1 << 17  # bytes of a text split into words at a time
CUTS = 31  # thresholds that one count job tries
LAST = 2**63 - 1

# What separates words becomes a space, A-Z become lower case; digits, letters and all bytes from 128 on stay.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text, how many words it has and the buckets of all runs that end in it."""
    folded = text.translate(FOLDED)
    at, one, two = 0, [], []  # checksums of the last word, and of the last two
    while at < len(folded):
        end = folded.find(b" ", at + PIECE)
        end = len(folded) if end < 0 else end
        words, at = folded[at:end].split(), end
        if words:
            # A run's checksum goes on from that of the run without its last word.
            more = [b" " + word for word in words]
            start = 1 - len(one)
            ones = list(map(crc32, words))
            twos = list(map(crc32, more[start:], one + ones))
            threes = list(map(crc32, more[0 if two else start + 1:], two + twos))
            one, two = ones[-1:], twos[-1:]
            yield len(words), np.array(ones + twos + threes, np.uint32) % BUCKETS


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    yield from (text.as_py() or b"" for text in batch.column("text"))
    pa.default_memory_pool().release_unused()  # what earlier batches have left


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of all ``texts`` fall in each bucket. Each task adds up its own before anything moves."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in _texts(batch):
                for _, found in features(body):
                    total += np.bincount(found, minlength=BUCKETS)
        full = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(full, pa.int32()), "n": pa.array(total[full], pa.int64())})

    rows = texts.select(F.col(text).cast("string").cast("binary").alias("text"))
    found = rows.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares, in thousandths and rounded down."""
    s, t = (counts.sum() + float(BUCKETS) for counts in (corpus, target))
    return np.array([math.floor(SCALE * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus, target)], np.int64)


def cutoff(rows: DataFrame, value: Column, wanted: int) -> int:
    """The largest number that at least ``wanted`` of the rows reach with ``value``, by exact counts.

    Each job counts at several thresholds at once and leaves the part between two of them.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + -((low - high) * i // CUTS) for i in range(1, CUTS + 1)})
        counts = rows.agg(*(F.count_if(value >= F.lit(cut)) for cut in cuts)).first()
        reached = sum(count >= wanted for count in counts)
        low, high = ([low] + cuts)[reached], (cuts + [high + 1])[reached] - 1
    return low


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5,
    least_words: int = 20, seed: int = 42,
) -> DataFrame:
    """One row per document: the key, n_words, n_features, weight, score, and rank for those drawn.

    Draws ``percent`` of the documents with at least ``least_words`` words, rounded down: those with the highest
    scores, and of equal scores those with the smallest keys, null keys last. Others have a null rank. Keys are whole
    numbers. Null and empty texts have no words and weight 0. Repeated rows are scored alike and fill a place each.
    Without target texts, common runs count against a document. An empty table gives no rows. Join the result on
    the key where texts or other columns are needed.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body in _texts(batch):
                words = runs = weight = 0
                for n, found in features(body):
                    words, runs, weight = words + n, runs + len(found), weight + int(gain[found].sum())
                rows.append((words, runs, weight))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").cast("binary").alias("text"))
    weighed = rows.mapInArrow(weigh, "key long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-SCALE * F.log(-F.log(chance))).cast("long")
    scored = saved(weighed.withColumn("score", F.col("weight") + noise))

    able = scored.where(F.col("n_words") >= least_words)
    wanted = able.count() * percent // 100
    rank = F.lit(None).cast("long")
    if not wanted:
        return scored.withColumn("rank", rank).withColumnRenamed("key", key)
    least = cutoff(able, F.col("score"), wanted)
    place = -F.coalesce("key", F.lit(LAST))
    tied = able.where(F.col("score") == least)
    last = cutoff(tied, place, wanted - able.where(F.col("score") > least).count())
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > least) | (F.col("score") == least) & (place >= last))
    ranked = running_sums(scored.where(drawn).withColumn("_one", F.lit(1)), [],
                          [F.col("score").desc(), F.col("key").asc_nulls_last()], {"rank": "_one"}).drop("_one")
    # Repeated rows in the last place can be one too many.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long"))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", rank)).withColumnRenamed("key", key)


def documents_like_benchmarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their weights towards the benchmark texts; the twentieth part drawn has ranks."""
    found = resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
