"""Language identification that knows words first and falls back to ever shorter character n-grams.

Each word adds its log frequency in every language. A word that training did not have is scored by its longest
character n-grams that training had in any word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
SAMPLE = 6_000  # labelled texts the model is fitted on, about, besides those that rare languages add
LEAST = 200  # texts of each language among them, about, or all it has
LONGEST = 5  # characters of the longest n-grams
CACHED = 500_000  # unseen words whose scores a task keeps
WORD = re.compile(r"[^\W\d_]+")


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between two spaces."""
    word = f" {word} "
    return [word[i:i + n] for i in range(len(word) - n + 1)]


def fit(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE, least: int = LEAST,
) -> dict:
    """Log frequencies of words and n-grams for each language, from about ``sample`` labelled rows.

    Languages have their part of the sample, but about ``least`` rows each, or all their rows if they have fewer, so
    every language in the table is learned. The rows are chosen by a hash of their key, and the model's size is bounded
    by theirs. Rows without a text or a label are ignored. Words and n-grams that occur once are left to shorter
    n-grams. What a language's rows do not have counts alike for all languages, however few rows they had.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("label"),
        F.pmod(F.xxhash64(key), F.lit(1_000_000)).alias("draw"))
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    shares = docs.sparkSession.createDataFrame(
        [(label, max(sample / sum(sizes.values()), least / size)) for label, size in sizes.items()], "label string, share double")
    chosen = labelled.join(F.broadcast(shares), "label").where(F.col("draw") < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for content, label in zip(*(column.to_pylist() for column in batch.columns)):
                words.update((label, word) for word in WORD.findall(content.lower()))
        found: Counter = Counter()
        for (label, word), times in words.items():
            found[label, 0, word] += times
            for n in range(1, LONGEST + 1):
                for gram in grams(word, n):
                    found[label, n, gram] += times
        rows = list(found)
        yield pa.record_batch({
            "label": pa.array([r[0] for r in rows], pa.string()), "n": pa.array([r[1] for r in rows], pa.int32()),
            "gram": pa.array([r[2] for r in rows], pa.string()), "times": pa.array(list(found.values()), pa.int64()),
        })

    counts = chosen.select("text", "label").mapInArrow(
        count, "label string, n int, gram string, times long")
    counts = counts.groupBy("label", "n", "gram").agg(F.sum("times").alias("times")).where("times > 1").toPandas()
    labels = sorted(counts["label"].unique())
    model = {"labels": labels, "levels": []}
    for n in range(LONGEST + 1):
        level = counts[counts["n"] == n]
        known = {gram: i for i, gram in enumerate(level["gram"].unique())}
        times = np.full((len(known), len(labels)), 0.5)
        times[level["gram"].map(known).to_numpy(int), level["label"].map(labels.index).to_numpy(int)] += level["times"]
        whole = times.sum(axis=0)
        times = np.where(times > 0.5, times / whole, 0.5 / whole.max(initial=1))
        model["levels"].append((known, np.log(times).astype(np.float32)))
    return model


def identify(docs: DataFrame, model: dict, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, lang_pred and score, the predicted language's probability among those learned.

    Only the text is read. Null texts and texts without a letter are ``und`` with score 0, as is everything if the
    model has learned no language. Repeated rows get equal answers; ties go to the first label in order. The key may have
    any type; a struct carries other columns along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, ((words, weights), *levels) = shared.value["labels"], shared.value["levels"]
        unseen: dict[str, np.ndarray] = {}

        def fallback(word: str) -> np.ndarray:
            for n, (known, table) in reversed(list(enumerate(levels, 1))):
                if found := [known[g] for g in grams(word, n) if g in known]:
                    return table[found].mean(axis=0)
            return np.zeros(len(labels), np.float32)

        def judge(content: str | None) -> tuple[str, float]:
            found = WORD.findall(content.lower()) if content else []
            if not labels or not any(c.isalpha() for word in found for c in word):  # signs like 2 above the line are no letters
                return UNKNOWN, 0.0
            total = np.zeros(len(labels))
            places = list(map(words.get, found))
            if None in places:
                for word in [w for w, place in zip(found, places) if place is None]:
                    if word not in unseen:
                        if len(unseen) >= CACHED:
                            unseen.clear()
                        unseen[word] = fallback(word)
                    total += unseen[word]
                places = [place for place in places if place is not None]
            total += weights[places].sum(axis=0, dtype=np.float64)
            odds = np.exp(total - total.max())
            return labels[int(odds.argmax())], float(odds.max() / odds.sum())

        for batch in batches:
            judged = [judge(content) for content in batch[1].to_pylist()]
            yield pa.record_batch({
                "id": batch[0], "lang_pred": pa.array([j[0] for j in judged], pa.string()),
                "score": pa.array([j[1] for j in judged], pa.float64()),
            })

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"]]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", key)


def tested(key: str = "doc_id") -> Column:
    """The quarter of the documents that training does not see, by a checksum of the document number."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, fit(docs.where(~tested())))
    return found.select("doc_id", tested().alias("held_out"), "lang_pred", "score")
