"""Preparation of a text corpus in five stages, each of which works on all that the one before it kept.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read again as the
next stage's documents. All but the last return the columns of the documents table. Rows are told apart by what they
hold, so documents without a number, or with the number of another one, are treated like all others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.llm import language_id, mixing, ngram_join, packing, suffix_dedup
from memberlapse.sources.store import join_path, workspace

LEAST_SURE = 0.5  # languages less probable than this are not accepted


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told, and sets ``lang`` to the language found.

    Where no document has a label to learn from, all with a letter stay and keep their ``lang``.
    """
    model = language_id.fit(docs)
    if not model["labels"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language_id.identify(rows, model, key="row").where(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SURE))
    return found.select("row.*", "lang_pred").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    Rows are compared under a hash of their number and text. Repeated rows share it, and one of them stays; should two
    different documents ever share one, both stay if either does.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = ngram_join.near_duplicates(keyed.select("_row", "text"), key="_row")
    kept = found.where("_row = component_id").select("_row").distinct()
    rows = keyed.repartition("_row").dropDuplicates(["_row", "doc_id", "text"])
    return rows.join(kept, "_row").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of 200 bytes that occur elsewhere out of the texts; documents without other text go."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    found = suffix_dedup.remove_repeats(docs, columns=others)
    # A cut can leave parts of a character, which are dropped too.
    text = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, F.translate(F.make_valid_utf8(text), "�", "")).otherwise(text)
    found = found.select("row.*", text.alias("text")).where(F.col("text").rlike(r"\S"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents for a flatter mix of sources, languages and topics."""
    return mixing.mix(docs, mixing.marginals()).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences of 2,048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is kept in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = join_path(workspace(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
