"""Tree ensembles and a Gaussian-kernel classifier, each fitted inside one Spark task.

A search fits hundreds of candidates on the same bounded sample of labelled rows, so each candidate gets a task of
its own and its sample as arrays. Input rows hold the numeric columns first, then the category number of each nominal
column. A split asks either whether a number is at most a threshold, or whether a row has one category. Fitted
models are plain dicts, which :class:`FittedClassifier` applies to any number of rows.
"""

from __future__ import annotations

import heapq
import json
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have the package installed

BINS = 32  # of each numeric column
CELLS = 1024  # most combinations of values that columns counted together may have
FEW_ROWS = 600  # so many rows of a node are counted for each column by itself


@dataclass
class Limits:
    """What a tree may grow to: depth, leaves, least rows in a leaf and in a split node, least second-order weight in
    a leaf, L2 penalty of leaf values, least gain of a split, and the share of slots looked at for each split."""

    depth: int
    leaves: int = sys.maxsize
    leaf_rows: int = 1
    split_rows: int = 2
    leaf_weight: float = 0.0
    l2: float = 0.0
    gain: float = 0.0
    slots: float = 1.0


class Binned:
    """Rows with each value replaced by its place in a common histogram of all columns.

    With ``least`` rows wanted on both sides of every split, categories of fewer rows can never be split off. They share
    the last place, ``size``, and take no time.
    """

    def __init__(self, x: np.ndarray, sizes: list[int], least: int = 1):
        self.numeric = numeric = x.shape[1] - len(sizes)
        self.edges = []
        for values in x[:, :numeric].T:
            known = np.unique(values)
            if len(known) > BINS:
                known = np.unique(np.quantile(values, np.linspace(0, 1, BINS + 1)[1:], method="inverted_cdf"))
            self.edges.append((known[:-1] + known[1:]) / 2 if len(known) < BINS else known[:-1])
        starts = numeric * BINS + np.concatenate([[0], np.cumsum(np.add(sizes, 1))]).astype(int)
        places = [np.searchsorted(e, v) + BINS * i for i, (e, v) in enumerate(zip(self.edges, x.T))]
        places += [start + v.astype(int) for start, v in zip(starts, x.T[numeric:])]
        places, size = np.stack(places), int(starts[-1])
        column = np.concatenate([np.repeat(np.arange(numeric), BINS), numeric + np.repeat(
            np.arange(len(sizes)), np.add(sizes, 1).astype(int))]).astype(int)
        # Slots are what one-hot encoding makes columns: one for each numeric column and for each category.
        slot = np.concatenate([np.repeat(np.arange(numeric), BINS), np.arange(numeric, numeric + size - numeric * BINS)])
        self.slots = int(slot[-1]) + 1
        kept = (np.arange(size) < numeric * BINS) | (np.bincount(places.ravel(), minlength=size) >= least)
        value = np.arange(size) - np.concatenate([np.arange(numeric) * BINS, starts[:-1]]).astype(int)[column]
        self.size, self.column, self.slot, self.value = int(kept.sum()), column[kept], slot[kept], value[kept]
        self.places = np.where(kept, np.cumsum(kept) - 1, self.size)[places]  # a row for each column
        self._combine()

    def _combine(self) -> None:
        """Put columns together while few combinations of their values occur: these are counted first, then their places."""
        self.cells, spread, first = [], [], 0
        waiting = [p for p in self.places if p.min() != p.max() or p[0] < self.size]
        while waiting:
            _, cells = np.unique(waiting[0], return_inverse=True)
            taken = 1
            for more in waiting[1:]:
                found, joint = np.unique(cells * (self.size + 1) + more, return_inverse=True)
                if len(found) > CELLS:
                    break
                cells, taken = joint, taken + 1
            count = int(cells.max()) + 1
            for column in waiting[:taken]:
                place = np.empty(count, int)
                place[cells] = column
                spread.append((np.arange(first, first + count), place))
            self.cells.append((cells, count))
            waiting, first = waiting[taken:], first + count
        self.spread = [np.concatenate(v) for v in zip(*spread)]

    def totals(self, rows: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Sums of ``g`` and ``h`` and the number of rows at each place."""
        g, h = g[rows], h[rows]
        if len(rows) <= FEW_ROWS:
            places, width = self.places[:, rows].ravel(), len(self.places)
            found = [np.bincount(places, v, self.size + 1) for v in (np.tile(g, width), np.tile(h, width), None)]
        else:
            cells = [(c[rows], count) for c, count in self.cells]
            by_cell = [np.concatenate([np.bincount(c, v, count) for c, count in cells]) for v in (g, h, None)]
            found = [np.bincount(self.spread[1], v[self.spread[0]], self.size + 1) for v in by_cell]
        return np.stack(found)[:, :self.size]

    def best_split(self, sums: np.ndarray, whole: tuple[float, float, int], limits: Limits, rng) -> tuple[float, int]:
        """The largest gain among the allowed splits of a node with these totals, and its place (the first of equals); the
        gain is -inf if there is none."""
        k, (gs, hs, n) = self.numeric * BINS, whole
        left = sums.copy()  # a threshold has all smaller bins on its left, a category only itself
        left[:, :k] = np.cumsum(sums[:, :k].reshape(3, self.numeric, BINS), 2).reshape(3, k)
        gl, hl, nl = left
        allowed = (np.minimum(nl, n - nl) >= limits.leaf_rows) & (np.minimum(hl, hs - hl) >= max(limits.leaf_weight, 1e-12))
        if limits.slots < 1:
            drawn = np.zeros(self.slots, bool)
            drawn[rng.choice(self.slots, max(1, round(self.slots * limits.slots)), replace=False)] = True
            allowed &= drawn[self.slot]
        at = np.flatnonzero(allowed)
        if not len(at):
            return -np.inf, -1
        l2, gl, hl = limits.l2, gl[at], hl[at]
        gains = gl ** 2 / (hl + l2) + (gs - gl) ** 2 / (hs - hl + l2) - gs ** 2 / (hs + l2)
        best = int(np.argmax(gains))
        return float(gains[best]), int(at[best])

    def goes_left(self, rows: np.ndarray, place: int) -> np.ndarray:
        column = self.column[place]
        at = self.places[column][rows]
        return at <= place if column < self.numeric else at == place

    def grow(self, rows: np.ndarray, g: np.ndarray, h: np.ndarray, limits: Limits, rng, used: np.ndarray) -> list[list]:
        """One tree, the node with the largest gain split first: [column, value, left, right, leaf value] for each node.

        Leaf values are sum(g) / (sum(h) + l2). Gains are added to ``used`` by slot.
        """
        nodes, waiting = [], []
        # Splits are judged by rounded values, whose sums are exact in any order and by subtraction; leaf values are not rounded.
        even = [np.round(v * 2.0 ** 32) / 2.0 ** 32 for v in (g, h)]
        # Nodes too small for two leaves are left out, unless that would change which slots are drawn later.
        least = limits.split_rows if limits.slots < 1 else max(limits.split_rows, 2 * limits.leaf_rows)

        def splits(rows: np.ndarray, depth: int) -> bool:
            return depth < limits.depth and len(rows) >= least and leaves < limits.leaves

        def add(rows: np.ndarray, depth: int, sums: np.ndarray | None) -> int:
            number = len(nodes)
            nodes.append([-1, 0.0, 0, 0, float(g[rows].sum() / max(h[rows].sum() + limits.l2, 1e-12))])
            if splits(rows, depth):
                gain, place = self.best_split(sums, (*(v[rows].sum() for v in even), len(rows)), limits, rng)
                if gain > max(limits.gain, 1e-9):
                    heapq.heappush(waiting, (-gain, number, place, depth, rows, sums))
            return number

        leaves = 1
        add(rows, 0, self.totals(rows, *even))
        while waiting and leaves < limits.leaves:
            gain, number, place, depth, rows, sums = heapq.heappop(waiting)
            left, column = self.goes_left(rows, place), int(self.column[place])
            value = int(self.value[place])
            nodes[number][:2] = [column, float(self.edges[column][value] if column < self.numeric else value)]
            leaves += 1
            parts, totals = (rows[left], rows[~left]), [None, None]
            if any(splits(part, depth + 1) for part in parts):  # the smaller part is counted, the other is the rest
                small = int(len(parts[1]) < len(parts[0]))
                totals[small] = self.totals(parts[small], *even)
                totals[1 - small] = sums - totals[small]
            nodes[number][2:4] = [add(part, depth + 1, total) for part, total in zip(parts, totals)]
            used[self.slot[place]] -= gain
        return nodes


def tree_values(nodes: list[list], x: np.ndarray, numeric: int) -> np.ndarray:
    """The leaf value of each row of ``x``."""
    out, waiting = np.empty(len(x)), [(0, np.arange(len(x)))]
    while waiting:
        at, rows = waiting.pop()
        column, value, left, right, leaf = nodes[at]
        if column < 0:
            out[rows] = leaf
        elif len(rows):
            goes = x[rows, column] <= value if column < numeric else x[rows, column] == value
            waiting += [(left, rows[goes]), (right, rows[~goes])]
    return out


def _importances(binned: Binned, used: np.ndarray, sizes: list[int]) -> dict[str, float]:
    """Share of the gain by slot, numbered as in one-hot encoding without places for unseen categories."""
    places = binned.numeric + np.concatenate([np.append(np.arange(s), -1) + sum(sizes[:i]) for i, s in enumerate(sizes)]
                                             or [np.array([], int)])
    numbers = np.concatenate([np.arange(binned.numeric), places]).astype(int)
    return {str(numbers[i]): float(used[i] / used.sum()) for i in np.flatnonzero(used)}


def fit_boosting(x, y, w, sizes, limits: Limits, rounds: int, rate: float, rows_share: float = 1.0, seed: int = 42) -> dict:
    """Boosted trees for the logistic loss, from the weighted share of class 1 on."""
    rng, binned = np.random.default_rng(seed), Binned(x, sizes, limits.leaf_rows)
    used, share = np.zeros(binned.slots), np.clip(np.average(y, weights=w), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    margin, trees = np.full(len(y), base), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        rows = np.flatnonzero(rng.random(len(y)) < rows_share) if rows_share < 1 else np.arange(len(y))
        tree = binned.grow(rows, w * (y - p), w * p * (1 - p), limits, rng, used)
        for node in tree:
            node[4] *= rate
        margin += tree_values(tree, x, binned.numeric)
        trees.append(tree)
    return {"kind": "boosting", "numeric": binned.numeric, "base": base, "trees": trees,
            "importances": _importances(binned, used, sizes)}


def fit_forest(x, y, w, sizes, limits: Limits, trees: int, seed: int = 42) -> dict:
    """Trees on bootstrap samples that lower the Gini impurity; the score is their mean share of class 1."""
    rng, binned = np.random.default_rng(seed), Binned(x, sizes)
    used = np.zeros(binned.slots)
    limits.slots = 1 / np.sqrt(len(used))
    grown = [binned.grow(rng.integers(0, len(y), len(y)), w * y, w, limits, rng, used) for _ in range(trees)]
    return {"kind": "forest", "numeric": binned.numeric, "trees": grown, "importances": _importances(binned, used, sizes)}


def _kernel(a: np.ndarray, b: np.ndarray, sizes: list[int], gamma: float) -> np.ndarray:
    """exp(-gamma |a - b|^2) of one-hot encoded rows; categories unseen when fitting are all zeros."""
    k = a.shape[1] - len(sizes)
    d = (a[:, :k] ** 2).sum(1)[:, None] + (b[:, :k] ** 2).sum(1) - 2 * a[:, :k] @ b[:, :k].T
    if sizes:  # each known category adds 1, unless the other row has the same
        known = [v[:, k:] < sizes for v in (a, b)]
        codes = [np.where(at, v[:, k:], unseen).astype(np.int32).T.copy() for at, v, unseen in zip(known, (a, b), (-1, -2))]
        same = np.zeros(d.shape, np.int16)
        for one, other in zip(*codes):
            same += one[:, None] == other
        d += known[0].sum(1)[:, None] + known[1].sum(1) - 2 * same
    d *= -gamma
    return np.exp(np.minimum(d, 0, out=d), out=d)


def _solve(kernel: np.ndarray, sign: np.ndarray, most: np.ndarray, rng, passes: int = 300) -> np.ndarray:
    """Signed dual weights of the hinge loss by coordinate ascent; the kernel includes the constant for the bias."""
    margin, change = np.zeros(len(sign)), np.empty(len(sign))
    weights, signs, tops, own = [0.0] * len(sign), sign.tolist(), most.tolist(), kernel.diagonal().tolist()
    for _ in range(passes):
        worst = 0.0
        for i in rng.permutation(len(sign)).tolist():
            old = weights[i]
            new = min(max(old + (1 - signs[i] * margin.item(i)) / own[i], 0.0), tops[i])
            if abs(new - old) > 1e-9:
                weights[i] = new
                margin += np.multiply(kernel[i], (new - old) * signs[i], out=change)
                worst = max(worst, abs(new - old) * own[i])
        if worst < 1e-3:
            break
    return np.array(weights) * sign


def _sigmoid(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (never negative) and intercept of P(1) by the margin, with smoothed targets."""
    ones = y.sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    z, at = np.stack([margin, np.ones(len(y))], 1), np.array([0.0, np.log((ones + 1) / (len(y) - ones + 1))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ at))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-9 * np.eye(2), z.T @ (target - p))
        at = at + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return (float(at[0]), float(at[1])) if at[0] > 0 else (0.0, float(np.log(target.mean() / (1 - target.mean()))))


def fit_kernel_svm(x, y, w, sizes, gamma: float, c: float, seed: int = 42, calibrate: bool = True) -> dict:
    """Support vectors of all rows; the sigmoid is fitted to margins of rows left out in turn."""
    rng, kernel, sign = np.random.default_rng(seed), _kernel(x, x, sizes, gamma) + 1, np.where(y == 1, 1.0, -1.0)
    weights = _solve(kernel, sign, c * w, rng)
    slope, intercept = 1.0, 0.0
    if calibrate:
        part, margin = np.empty(len(y), int), np.empty(len(y))
        for label in (0, 1):
            rows = np.flatnonzero(y == label)
            part[rng.permutation(rows)] = np.arange(len(rows)) % 5
        for i in range(5):
            out, rest = part == i, part != i
            margin[out] = kernel[np.ix_(out, rest)] @ _solve(kernel[np.ix_(rest, rest)], sign[rest], c * w[rest], rng)
        slope, intercept = _sigmoid(margin, y)
    held = weights != 0
    return {"kind": "svm", "gamma": gamma, "sizes": list(sizes), "vectors": x[held].tolist(), "weights": weights[held].tolist(),
            "slope": slope, "intercept": intercept}


def staged_scores(model: dict, x: np.ndarray, counts: list[int]) -> dict[int, np.ndarray]:
    """Scores after each number of trees in ``counts``, as a shorter fit would have given: margins of a boosted model, mean
    shares of class 1 of a forest."""
    total, out = np.full(len(x), model.get("base", 0.0)), {}
    for n, tree in enumerate(model["trees"], 1):
        total = total + tree_values(tree, x, model["numeric"])
        if n in counts:
            out[n] = total / n if model["kind"] == "forest" else total
    return out


def probabilities(model: dict, x: np.ndarray) -> np.ndarray:
    """P(class 1) of each row."""
    if model["kind"] == "svm":
        vectors = np.array(model["vectors"]).reshape(-1, x.shape[1])
        weights = np.array(model["weights"])
        margin = np.concatenate([_kernel(x[i:i + 250], vectors, model["sizes"], model["gamma"]) @ weights
                                 for i in range(0, len(x), 250)] or [np.zeros(0)]) + weights.sum()
        return 1 / (1 + np.exp(-np.clip(model["slope"] * margin + model["intercept"], -700, 700)))
    total = np.zeros(len(x))
    for tree in model["trees"]:
        total += tree_values(tree, x, model["numeric"])
    return total / len(model["trees"]) if model["kind"] == "forest" else 1 / (1 + np.exp(-model["base"] - total))


def ranking(y: np.ndarray, score: np.ndarray) -> tuple[float | None, float | None]:
    """ROC AUC and average precision, equal scores taken together; None where a class is missing."""
    values, at = np.unique(-score, return_inverse=True)
    tp, fp = (np.cumsum(np.bincount(at, y == label, len(values))) for label in (1, 0))
    if not len(y) or not tp[-1] or not fp[-1]:
        return None, None
    gained = np.diff(tp, prepend=0)
    area = np.sum(np.diff(fp, prepend=0) * (tp - gained / 2)) / (tp[-1] * fp[-1])
    return float(area), float(np.sum(gained * tp / (tp + fp)) / tp[-1])


class FittedClassifier(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (of both classes) to rows with ``features``; saved as text with its pipeline."""

    model = Param(Params._dummy(), "model", "the fitted model as JSON", TypeConverters.toString)

    def __init__(self, model: dict | None = None):
        super().__init__()
        if model is not None:
            self._set(model=json.dumps(model))

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.model))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.fitted

        @F.pandas_udf("double")
        def positive(rows: pd.Series) -> pd.Series:
            return pd.Series(probabilities(model, np.stack(rows)) if len(rows) else np.zeros(0))

        p = positive(vector_to_array("features"))
        return dataset.withColumn("probability", array_to_vector(F.array(1 - p, p)))
