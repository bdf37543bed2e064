"""Packing of tokenized documents into training sequences of fixed capacity by harmonic classes.

A document is cut into pieces of capacity / k tokens: whole sequences first, then halves, quarters and so on, and
one short rest. Pieces are classed by the reciprocal k of the share of a sequence they take, and a sequence of
class k holds exactly k of them. Each task fills its own sequences, so nothing is shuffled.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 2048
SHORTEST = 64  # only a document's last piece is shorter
END = 1  # the id that ends a document
CACHED = 1_000_000  # words whose ids a worker process keeps
#: How byte-level vocabularies write the bytes that are not printable.
SHOWN = {b: 256 + n for n, b in enumerate(b for b in range(256) if b < 33 or 126 < b < 161 or b == 173)}


class WordIds(dict):
    """The ids of words by a byte-level BPE tokenizer, as bytes; each word is encoded when first asked for."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.encoder = Tokenizer.from_file(tokenizer)
        self.pairs = self.encoder.model
        #: Tokens that the tokenizer finds in a text before it splits it into words.
        self.added = [token.content.lower() for token in self.encoder.get_added_tokens_decoder().values()]

    def of_text(self, text: str) -> bytes:
        """The ids of a text: word by word, unless it may contain an added token or a letter that folds to two."""
        lower = text.lower()
        if "\u0130" in text or any(token in lower for token in self.added):
            return array("I", self.encoder.encode(text, add_special_tokens=False).ids).tobytes()
        # Python folds sigma by its context, the vocabulary does not.
        words = text if "\u03a3" in text else lower
        return b"".join(map(self.__getitem__, words.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if stem != word and stem[-1:].isalnum():  # punctuation after a word is a token of its own
            ids = self[stem] + self[word[len(stem):]]
        elif word.isalpha() and (word.isascii() or max(word) < "\u0250") and word == word.lower():
            # Latin letters in lower case pass the normalizer and the splitter unchanged.
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(SHOWN)
            ids = array("I", [token.id for token in self.pairs.tokenize(shown)]).tobytes()
        else:
            ids = array("I", self.encoder.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= CACHED:
            self.clear()
        self[word] = ids
        return ids


@functools.lru_cache(1)
def _word_ids(tokenizer: str) -> WordIds:
    """Kept between the tasks of a worker process."""
    return WordIds(tokenizer)


def pack(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
    capacity: int = CAPACITY, shortest: int = SHORTEST, end: int = END, with_ids: bool = True,
) -> DataFrame:
    """One row for each piece: key, start, length, ids_crc32, doc_tokens, sequence_id, offset and ``ids``.

    ``tokenizer`` is the path of a tokenizers file, on every worker: a byte-level BPE vocabulary that ignores case and
    splits at white space and between letters, digits and punctuation. No special tokens are added but ``end`` after
    each document, so null and empty texts have one id. Added tokens of the vocabulary that stand in a text get their
    own ids. ``capacity`` is a power of two. Every id is in one piece; a sequence's pieces follow each other without
    gaps. Repeated rows are packed as often as they occur. Without ``with_ids`` the ids themselves are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, last = _word_ids(tokenizer).of_text, np.array([end], "<u4").tobytes()
        classes: dict[int, list[tuple]] = {}
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for piece in pieces:
                rows.append((*piece, number, offset))
                offset += piece[2]
            number += 1

        def place(doc: tuple, ids: np.ndarray, start: int, length: int) -> None:
            piece, k = (doc, start, length, ids[start:start + length]), capacity // length
            held = classes.setdefault(k, [])
            held.append(piece)
            if len(held) == k:
                close(held)
                classes[k] = []

        def table() -> pa.RecordBatch:
            out = {
                "id": pa.array([r[0][0] for r in rows], pa.int64()), "start": pa.array([r[1] for r in rows], pa.int64()),
                "length": pa.array([r[2] for r in rows], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(r[3]) for r in rows], pa.int64()),
                "doc_tokens": pa.array([r[0][1] for r in rows], pa.int64()),
                "sequence_id": pa.array([r[4] for r in rows], pa.int64()), "offset": pa.array([r[5] for r in rows], pa.int64()),
            }
            if with_ids:
                out["ids"] = pa.array([r[3].astype(np.int32) for r in rows], pa.list_(pa.int32()))
            rows.clear()
            return pa.record_batch(out)

        for batch in batches:
            for doc, content in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                ids = np.frombuffer(ids_of(content or "") + last, "<u4")
                start, left, size = 0, len(ids), capacity
                while left >= shortest:
                    while size > left:
                        size //= 2
                    place((doc, len(ids)), ids, start, size)
                    start, left = start + size, left - size
                if left:
                    place((doc, len(ids)), ids, start, left)
                if len(rows) > 10_000:
                    yield table()
        # Pieces of classes that did not fill up follow each other, cut where a sequence is full; what remains
        # at the very end goes to sequences whose lengths are powers of two.
        rest = [piece for held in classes.values() for piece in held]
        left = sum(piece[2] for piece in rest)
        room, open_ = min(capacity, 1 << left.bit_length() >> 1), []
        for doc, start, length, ids in rest:
            at = 0
            while at < length:
                size = min(room, length - at)
                open_.append((doc, start + at, size, ids[at:at + size]))
                at, room, left = at + size, room - size, left - size
                if not room:
                    close(open_)
                    room, open_ = min(capacity, 1 << left.bit_length() >> 1), []
        if rows:
            yield table()

    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, schema + ", ids array<int>" * with_ids).withColumnRenamed("id", key)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens; the vocabulary file lies in the folder TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, with_ids=False)
