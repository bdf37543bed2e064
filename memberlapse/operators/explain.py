"""Why a boosted-tree model gives a row its score: exact Shapley values of the input columns.

A column's contribution is its average effect on the log-odds over all orders in which the columns switch, one by one,
from a reference row's values to the explained row's, averaged over all reference rows. Pairing every row with every
reference row would be quadratic, and is not needed: the log-odds are a sum over leaves, and a leaf asks its conditions
of a few columns only (two in trees of depth two). Whether a reference row meets each of them is its truth pattern at
that leaf. One pass counts the reference rows by leaf and pattern; from these counts follows what each pattern of an
explained row contributes, and a second pass adds that up for every row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have the package installed

ROWS = 1000  # rows whose leaves are looked at together


class Leaves:
    """The leaves of a boosted model: their values, the conditions of each, and the input columns these ask.

    ``columns`` has up to ``width`` input columns for each leaf (-1 where it asks fewer), and ``tests`` the conditions
    of each of them: all must hold for the column's bit of the truth pattern to be set.
    """

    def __init__(self, model: dict, inputs: list[int]):
        self.values: list[float] = []
        asked: list[dict[int, list[int]]] = []
        conditions: dict[tuple, int] = {}  # (place in the vector, value, is a category, holds on the left)
        for nodes in model["trees"]:
            waiting = [(0, {})]
            while waiting:
                number, path = waiting.pop()
                place, value, left, right, leaf = nodes[number]
                if place < 0:
                    self.values.append(leaf)
                    asked.append(path)
                    continue
                for child, on_left in ((left, True), (right, False)):
                    test = conditions.setdefault((place, value, place >= model["numeric"], on_left), len(conditions))
                    waiting.append((child, {**path, inputs[place]: [*path.get(inputs[place], []), test]}))
        self.width = max((len(path) for path in asked), default=0)
        self.columns = np.full((len(asked), self.width), -1)
        # Condition number len(conditions) always holds, and pads columns that are asked less often than others.
        depth = max((len(tests) for path in asked for tests in path.values()), default=0)
        self.tests = np.full((len(asked), self.width, depth), len(conditions))
        for leaf, path in enumerate(asked):
            for i, (column, tests) in enumerate(path.items()):
                self.columns[leaf, i] = column
                self.tests[leaf, i, :len(tests)] = tests
        self.conditions = list(conditions)

    def patterns(self, x: np.ndarray) -> np.ndarray:
        """Each row's truth pattern at each leaf: bit i is set if the leaf's conditions on its column i hold."""
        held = np.ones((len(x), len(self.conditions) + 1), bool)
        for i, (place, value, category, on_left) in enumerate(self.conditions):
            held[:, i] = (x[:, place] == value if category else x[:, place] <= value) == on_left
        out = np.zeros((len(x), len(self.values)), np.uint8 if self.width <= 8 else np.int64)
        for i in range(self.width):
            met = held[:, self.tests[:, i, 0]]
            for more in self.tests[:, i, 1:].T:
                met &= held[:, more]
            out |= met.astype(out.dtype) << i
        return out

    def effects(self, counts: np.ndarray) -> np.ndarray:
        """What each column of each leaf contributes to a row of each pattern, from the reference rows' pattern counts.

        A leaf counts for a mix of two rows if every column's conditions hold in the row it is taken from. Columns
        that only the explained row meets must have switched, and those that only the reference row meets must not.
        """
        share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        out = np.zeros((*counts.shape, self.width))
        every = (1 << self.width) - 1
        for own in range(every + 1):
            for other in range(every + 1):
                if own | other != every:
                    continue
                gained, lost = own & ~other, other & ~own
                m, n = gained.bit_count(), lost.bit_count()
                for i in range(self.width):
                    if gained >> i & 1:
                        out[:, own, i] += share[:, other] * (factorial(m - 1) * factorial(n) / factorial(m + n))
                    elif lost >> i & 1:
                        out[:, own, i] -= share[:, other] * (factorial(m) * factorial(n - 1) / factorial(m + n))
        return out * np.array(self.values)[:, None, None]


def input_columns(model: PipelineModel) -> list[str]:
    """The input column behind each place of the vector that the model's classifier gets."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    sizes = {s.getOutputCol(): len(s.vocabulary) for s in model.stages if hasattr(s, "vocabulary")}
    return [name.split("_", 2)[2] for name in assembler.getInputCols() for _ in range(sizes.get(name, 1))]


def explain(model: PipelineModel, rows: DataFrame, reference: DataFrame, key: str = "member_id") -> DataFrame:
    """(key, column_name, contribution, baseline) for each of ``rows`` and each input column of a boosted-tree model.

    ``baseline`` is the mean log-odds of the ``reference`` rows; with a row's contributions it adds up to the row's own
    log-odds. Columns that the model never asks contribute 0. Repeated rows are explained alike. Without reference
    rows there is nothing to compare with, and contributions and baseline are null.
    """
    fitted = model.stages[-1].fitted
    if fitted["kind"] != "boosting":
        raise ValueError("only boosted trees can be explained, as their log-odds are a sum over leaves")
    places = input_columns(model)
    names = list(dict.fromkeys(places))
    leaves = Leaves(fitted, [names.index(name) for name in places])
    patterns = 1 << leaves.width
    prepared = PipelineModel(model.stages[:-1])
    encoded = lambda frame, *keep: prepared.transform(frame).select(*keep, vector_to_array("features").alias("x"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen, first = np.zeros(len(leaves.values) * patterns, np.int64), 0, np.arange(len(leaves.values)) * patterns
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                x = np.stack(batch["x"].iloc[i:i + ROWS])
                total += np.bincount((leaves.patterns(x) + first).ravel(), minlength=len(total))
                seen += len(x)
        full = np.flatnonzero(total)
        yield pd.DataFrame({"at": [-1, *full], "n": [seen, *total[full]]})

    # As many rows as the model has leaves and patterns, whatever the number of reference rows.
    found = encoded(reference).mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    at, n = found["at"].to_numpy(), found["n"].to_numpy()
    compared = bool(n[at < 0].sum())
    counts = np.zeros(len(leaves.values) * patterns)
    counts[at[at >= 0]] = n[at >= 0]
    counts = counts.reshape(-1, patterns)
    effects = leaves.effects(counts)
    baseline = fitted["base"] + float(np.array(leaves.values) @ (counts[:, -1] / np.maximum(counts.sum(axis=1), 1)))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = np.arange(len(leaves.values))
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                part = batch.iloc[i:i + ROWS]
                found, own = np.zeros((len(names), len(part))), leaves.patterns(np.stack(part["x"]))
                for k in range(leaves.width):
                    asked = every[leaves.columns[:, k] >= 0]
                    order = asked[np.argsort(leaves.columns[asked, k], kind="stable")]
                    columns, begins = np.unique(leaves.columns[order, k], return_index=True)
                    found[columns] += np.add.reduceat(effects[order, own[:, order], k].T, begins, axis=0)
                yield pd.DataFrame({"key": part["key"], "values": list(found.T)})

    kind = rows.schema[key].dataType.simpleString()
    explained = encoded(rows.withColumn("_key", F.col(key)), F.col("_key").alias("key")).mapInPandas(
        add_up, f"key {kind}, values array<double>")
    value = F.arrays_zip(F.array(*(F.lit(n) for n in names)).alias("column_name"), F.col("values").alias("contribution"))
    out = explained.select(F.col("key").alias(key), F.inline(value))
    shown = (F.col("contribution"), F.lit(baseline)) if compared else (F.lit(None).cast("double"), F.lit(None).cast("double"))
    return out.select(key, "column_name", shown[0].alias("contribution"), shown[1].alias("baseline"))
