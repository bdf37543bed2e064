"""How differently the sources of each language use words: divergences between sources, and each source's own terms.

Texts are split, encoded and counted with Arrow's compute functions inside each task, so only counts are shuffled. The
terms that enough documents of a language have are then dealt into shards, each a block of terms by sources, where all
sources are compared at once and partial divergences are added up.

A source gives each term a smoothed share p in billionths, and the divergence of two sources is the sum of
(p - q)^2 / (p + q), rounded down term by term. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlapse.llm.shards import saved

BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # all ASCII but letters
LEAST_DOCUMENTS = 10
TOP = 10
PIECE = 4 << 20  # bytes of text split at a time
SHARD_TERMS = 20_000
CELLS = 1 << 20  # of a block of terms by sources


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, n, documents) of all terms; a row with an empty term stands for each group that occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(ends // PIECE, prepend=0)) if len(ends) else ends
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                if low < high:
                    yield from _counted(batch.slice(low, high - low)).to_batches()

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    found = rows.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _counted(rows: pa.RecordBatch) -> pa.Table:
    """Counts of the terms in a few documents, by language and source."""
    split = pc.split_pattern_regex(pc.ascii_lower(rows.column("text")), BETWEEN)
    terms = pc.dictionary_encode(pc.list_flatten(split))
    table = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices})
    by_document = table.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    # A document that begins or ends with other signs has empty terms, which are none.
    by_document = by_document.filter(pc.not_equal(terms.dictionary.take(by_document["term"]), ""))
    groups = [rows.column(name).dictionary_encode() for name in ("lang", "source")]
    keys = {name: g.indices.take(by_document["row"]) for name, g in zip(("lang", "source"), groups)}
    counted = pa.table({**keys, "term": by_document["term"], "n": by_document["count_all"]})
    counted = counted.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    names = [g.dictionary.take(counted[name].combine_chunks()) for name, g in zip(("lang", "source"), groups)]
    found = pa.table({"lang": names[0], "source": names[1], "term": terms.dictionary.take(counted["term"].combine_chunks()),
                      "n": counted["n_sum"], "documents": counted["n_count"]})
    present = pa.table({"lang": rows.column("lang"), "source": rows.column("source")}).group_by(["lang", "source"]).aggregate([])
    zero = pa.array(np.zeros(len(present), np.int64))
    marks = {"lang": present["lang"], "source": present["source"], "term": pa.array([""] * len(present)), "n": zero, "documents": zero}
    return pa.concat_tables([found, pa.table(marks)])


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), three digits at a time so that no product overflows."""
    divisor = total + 2 * terms
    out, rest = np.zeros(np.broadcast(counts, divisor).shape, np.int64), counts + 2
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, divisor)
        out = out * 1000 + more
    return out + 1


def divergences(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_documents: int = LEAST_DOCUMENTS,
    top: int = TOP,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` has every other source of the language with the divergence from it, largest first. Part ``term`` has
    the ``top`` terms that add most to the source's divergence from its whole language, of those it uses more.
    Terms are runs of letters, A-Z in lower case, that occur in at least ``least_documents`` documents of the language; all
    signs beyond ASCII count as letters. Null texts, languages and sources count as empty ones. Repeated rows count as often as they occur.
    Equal values go by item. A language without such terms has pairs of value 0; an empty table gives no rows.
    """
    counts = saved(term_counts(docs, text, lang, source))
    kept = counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
    kept = saved(kept.where(F.col("documents") >= least_documents).drop("documents"))
    shards = 1 + kept.count() // SHARD_TERMS
    kept = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int"))

    used = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("_one")).groupBy(
        "lang", F.col("_one.sources").alias("source")).agg(F.sum("_one.counts").alias("n"))
    groups = counts.where("term = ''").select("lang", "source", F.lit(0).cast("long").alias("n")).union(used)
    groups = groups.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    # One row for each language and shard: the totals of all its sources.
    langs = groups.groupBy("lang").agg(F.collect_list("source").alias("names"), F.collect_list("n").alias("totals"))
    langs = langs.join(terms, "lang", "left").fillna(0, ["terms"]).withColumnRenamed("lang", "of").withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def compare(block: pa.Table, about: pa.Table) -> pa.Table:
        return _compared(block, about.to_pylist()[0], top)

    found = kept.groupBy("lang", "shard").cogroup(langs.groupBy("of", "at")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def _compared(block: pa.Table, about: dict, top: int) -> pa.Table:
    """Partial divergences of all pairs of sources over a shard's terms, and the shard's top terms of each source."""
    names, total, terms = pa.array(about["names"], pa.string()), np.array(about["totals"], np.int64), about["terms"]
    width, step = len(names), max(1, CELLS // len(names))
    between = np.zeros((width, width), np.int64)
    sources, items, values = [], [], []
    for low in range(0, len(block), step):
        part = block.slice(low, step)
        where = pc.index_in(pc.list_flatten(part["sources"]), names).to_numpy()
        counts = np.zeros((len(part), width), np.int64)
        counts[pc.list_parent_indices(part["sources"]).to_numpy(), where] = pc.list_flatten(part["counts"]).to_numpy()
        p = shares(counts, total, terms)
        whole = shares(counts.sum(axis=1), total.sum(), terms)
        by_name = np.argsort(pc.rank(part["term"].cast(pa.binary()), tiebreaker="dense").to_numpy())
        for i in range(width):
            q = p[:, i, None]
            between[i, i + 1:] += ((p[:, i + 1:] - q) ** 2 // (p[:, i + 1:] + q)).sum(axis=0)
            more = by_name[(counts[by_name, i] > 0) & (p[by_name, i] > whole[by_name])]
            value = (p[more, i] - whole[more]) ** 2 // (p[more, i] + whole[more])
            best = np.argsort(-value, kind="stable")[:top]
            sources += [i] * len(best)
            items.append(part["term"].take(pa.array(more[best])))
            values.append(value[best])
    between += between.T
    rows, others = np.nonzero(~np.eye(width, dtype=bool)) if len(block) or about["at"] == 0 else ([], [])
    found = len(sources)
    return pa.table({
        "lang": pa.array([about["of"]] * (found + len(rows)), pa.string()),
        "source": names.take(pa.array([*sources, *rows], pa.int64())),
        "part": pa.array(["term"] * found + ["pair"] * len(rows), pa.string()),
        "item": pa.chunked_array([*(c for column in items for c in column.chunks), names.take(pa.array(others, pa.int64()))], pa.string()),
        "value": pa.array(np.concatenate([*values, between[rows, others]]).astype(np.int64)),
    })


def document_source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergences between all sources of the documents of each language, and each source's ten most typical terms."""
    return divergences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
