"""Language-model scores of documents from a weighted backoff automaton over word triples.

The model is learned from part of the documents and scores all of them. Its states are the word pairs and the words
seen in training and one empty state. From a pair's state, each triple seen in training is an arc to the state of its
last two words; every other word takes the failure arc to the state of the pair's second word. From there each pair
seen in training is an arc, and the failure arc leads to the empty state, which has an arc for each word. Weights are
log10 probabilities, interpolated so that they sum to one over all next words:

    p(w | g h) = share * count(g h w) / count(g h) + (1 - share) * p(w | h)
    p(w | h) = share * count(h w) / count(h) + (1 - share) * p(w)      p(w) = (count(w) + 0.1) / (N + 0.1 (V + 1))

No task holds the whole automaton. Each shard of documents fetches the counts of its own words, pairs and triples, which are
exactly the arcs its texts can take, and walks its texts from left to right over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.llm.shards import packed, range_bits, text_of, with_totals
from memberlapse.llm.words import MIX, mixed, narrowed, widened, word_hashes

END = np.uint64(0x1B873593CC9E2D51)  # the token that ends every text and stands before its first word
PAIR = np.uint64(1 << 63)  # set in the keys of pairs and triples, clear in those of words
ADDED = 0.1
SHARE = 0.25
LEVEL = 6  # of text compression: the texts are stored once and sent once
WORDS = 1 << 20  # new words that a task holds before it merges them into those it knows
MOST_WORDS = 1 << 22  # words that a task knows before it sends them


def score_texts(
    docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", share: float = SHARE,
) -> DataFrame:
    """For each row: key, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Learns from the rows where ``held_out`` is not true and scores all. Tokens are words in ASCII lower case and
    one end token for each text; a null or empty text is its end token alone. ``score`` is the automaton's log10
    probability of the text, ``base_score`` that of single words. Without training rows both count all
    words as unseen. Repeated rows count as often as they occur. An empty table gives no rows.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    shards = packed(docs.withColumns({"_held": held_out}).select(key, text, "_held"), key, text, F.col("_held"), level=LEVEL)

    def tokens(shard: dict) -> tuple[np.ndarray, np.ndarray]:
        """Token keys of all texts, each text ended by END, and the number of tokens of each."""
        hashes, counts = word_hashes(text_of(shard), shard["sizes"])
        out = np.full(len(hashes) + len(counts), END >> np.uint64(1), np.uint64)
        word = np.ones(len(out), bool)
        word[np.cumsum(counts + 1) - 1] = False
        out[word] = hashes >> np.uint64(1)
        return out, counts + 1

    def read(shard: dict) -> tuple:
        words, counts = tokens(shard)
        before = np.concatenate([words[-1:], words[:-1]])  # the end token stands before each first word
        pairs = mixed(before * MIX + words) | PAIR
        later = _later(counts)
        triples = mixed(pairs[later - 1] * MIX + words[later]) | PAIR
        learned = ~np.repeat(np.array(shard["flags"], bool), counts)
        return np.concatenate([words, pairs, triples]), np.concatenate([learned, learned, learned[later]]), counts

    # The number of distinct training words, one range of keys at a time.
    bits = range_bits(shards)

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct training words of all shards of a task, which repeat most of each other's words."""
        known, new, total = np.empty(0, np.uint64), [], 0

        def ranges(known: np.ndarray, total: int) -> pa.RecordBatch:
            part = (known >> np.uint64(63 - bits)).astype(np.int64)
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            return pa.record_batch({
                "range": pa.array(part[begins], pa.int32()),
                "tokens": pa.array([total] + [0] * (len(begins) - 1) if len(begins) else [], pa.int64()),
                "keys": pa.array([narrowed(k, 8) for k in np.split(known, begins[1:])] if len(begins) else [], pa.binary()),
            })

        for shard in (row for batch in batches for row in batch.to_pylist()):
            words, counts = tokens(shard)
            words = words[~np.repeat(np.array(shard["flags"], bool), counts)]
            total += len(words)
            new.append(np.unique(words))
            if sum(map(len, new)) >= WORDS:
                known, new = np.unique(np.concatenate([known, *new])), []
            if len(known) >= MOST_WORDS:
                yield ranges(known, total)
                known, total = known[:0], 0
        yield ranges(np.unique(np.concatenate([known, *new])), total)

    def count(slices: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([widened(part, 8) for part in slices["keys"].to_pylist()]))
        return pa.table({"types": [len(keys)], "tokens": [sum(slices["tokens"].to_pylist())]})

    seen = shards.mapInArrow(vocabulary, "range int, tokens long, keys binary").groupBy("range")
    size = seen.applyInArrow(count, "types long, tokens long").agg(F.sum("types"), F.sum("tokens")).first()
    types, total = size[0] or 0, size[1] or 0
    floor = total + ADDED * (types + 1)

    def walk(shard: dict, totals: np.ndarray, counts: np.ndarray) -> pa.Table:
        """One pass over the texts: the state is the two words before, or the last of them, if training had them."""
        n = int(counts.sum())
        word, pair, triple = np.split(totals.astype(np.float64), [n, 2 * n])
        single = (word + ADDED) / floor
        ends = np.cumsum(counts)
        state = np.concatenate([word[-1:], word[:-1]])  # how often the state before each token was seen
        failure = np.where(state > 0, 1 - share, 1.0)
        arc = failure * single + share * pair / np.maximum(state, 1)
        later = _later(counts)  # a text's first token has only the end token before it
        state = pair[later - 1]
        arc[later] = np.where(state > 0, 1 - share, 1.0) * arc[later] + share * triple / np.maximum(state, 1)
        base = np.add.reduceat(np.log10(single), ends - counts)
        return pa.table({
            "id": pa.array(shard["ids"], pa.int64()), "held_out": pa.array(shard["flags"], pa.bool_()),
            "n_tokens": pa.array(counts, pa.int64()),
            "n_known": pa.array(np.add.reduceat((word > 0).astype(np.int64), ends - counts)),
            "train_tokens": pa.array(np.full(len(counts), total, np.int64)),
            "base_score": pa.array(base), "score": pa.array(np.add.reduceat(np.log10(arc), ends - counts)),
        })

    scored = with_totals(
        shards, read, walk, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double", width=5, most=2**40)
    return scored.withColumnRenamed("id", key)


def _later(counts: np.ndarray) -> np.ndarray:
    """Places of all tokens but the first of each text."""
    first = np.zeros(int(counts.sum()), bool)
    first[np.cumsum(counts) - counts] = True
    return np.flatnonzero(~first)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them, chosen by a checksum of the document number."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
