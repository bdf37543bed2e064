"""Chat training examples: one for each assistant turn, with all turns before it as context.

An example is the conversation's text up to and including one assistant turn, and only that reply is trainable. A turn is
written as

    ### role:
    text
    </turn>

Where a text itself holds ``### `` or ``</turn>``, one backslash is put before it, after any backslashes that stand
there already; reading takes one away. The real marks follow a line break, never a backslash, so both are exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"
CONTROL = re.compile(rf"(\\*)({START}|{END})")
ESCAPED = re.compile(rf"\\(\\*)({START}|{END})")
TURN = re.compile(rf"{START}([^:\n]*):\n(.*?)\n{END}\n", re.DOTALL)
BATCH = 4 << 20  # characters of examples sent on together

EXAMPLES = "conv_id long, example int, text string, loss_start long, loss_end long"


def escaped(text: str) -> str:
    return CONTROL.sub(r"\\\1\2", text) if START in text or END in text else text


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text) if START in text or END in text else text


def role_name(role: str) -> str:
    """A role as one line without colon, whatever it holds."""
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace(":", "\\c")


def role_of(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "c": ":"}.get(m[1], m[1]), name)


def turns_of(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of an example's text."""
    return [(role_of(m[1]), unescaped(m[2])) for m in TURN.finditer(text)]


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "example": pa.int32(), "text": pa.string(), "loss_start": pa.int64(), "loss_end": pa.int64()}
    return pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), zip(*rows))})


def examples(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """For each assistant turn: conv_id, example (from 0), text, and the part [loss_start, loss_end) that is trainable.

    Positions count characters. A conversation that doesn't end with an assistant turn has one more example with all
    its turns and null positions: nothing in it is trainable. A null text or role is empty; turns with the same number
    go by role and text; rows without a conversation form one. An empty table gives no rows.

    A conversation's examples follow each other in one partition. Its turns are sorted by Spark and pass one at a time,
    so memory holds one conversation's text, however many examples it has.
    """
    rows = turns.select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    rows = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").drop("turn")

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """The examples of all turns, which come conversation by conversation."""
        conv, said, last, number = None, [], None, 0
        for batch in batches:
            for key, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if last is not None and key != conv:
                    if last != "assistant":
                        yield conv, number, "".join(said), None, None
                    said, number = [], 0
                conv, last, text = key, role, escaped(text)
                said.append(f"{START}{role_name(role)}:\n")
                if role == "assistant":
                    before = "".join(said)
                    said = [f"{before}{text}\n{END}\n"]
                    yield conv, number, said[0], len(before), len(before) + len(text)
                    number += 1
                else:
                    said.append(f"{text}\n{END}\n")
        if last not in (None, "assistant"):
            yield conv, number, "".join(said), None, None

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for example in expanded(batches):
            out.append(example)
            held += len(example[2])
            if held >= BATCH:
                yield batch_of(out)
                out, held = [], 0
        if out:
            yield batch_of(out)

    return rows.mapInArrow(write, EXAMPLES)


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in the examples of each conversation, as counts and SHA-256 digests.

    ``formatted`` comes straight from :func:`examples`, whose rows lie in order. Turns are read from a
    conversation's last example, which has all of them, and trainable texts from each example's own positions.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, conv, last, size, trained, reply = [], None, None, 0, 0, hashlib.sha256()

        def close() -> None:
            turns = turns_of(last)
            whole = hashlib.sha256()
            for role, text in turns:
                whole.update(f"{role}\n{text}\n".encode())
            found.append((conv, len(turns), whole.hexdigest(), trained, reply.hexdigest(), size))

        for batch in batches:
            for key, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_start", "loss_end"))):
                if last is not None and key != conv:
                    close()
                    size, trained, reply = 0, 0, hashlib.sha256()
                conv, last, size = key, text, size + len(text)
                if start is not None:
                    said = unescaped(text[start:end])
                    trained += len(said)
                    reply.update(said.encode())
        if last is not None:
            close()
            names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
            yield pa.record_batch({name: pa.array(column) for name, column in zip(names, zip(*found))})

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations of ``turns`` and reads them back: one row for each."""
    return digests(examples(turns))
