"""Thinned curves and mergeable summaries against the full rows, on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from memberlapse.operators import metrics as M
from memberlapse.plans import summaries as S


def test_thinned_curves_stay_within_the_error(spark):
    draw = random.Random(6)
    rows = [(s, int(draw.random() < x), round(x, 5)) for s in ("train", "test") for x in (draw.random() for _ in range(8000))]
    rows += [("one class", 1, 0.5), ("few", 1, 0.4), ("few", 0, 0.4)]
    scored = spark.createDataFrame(rows, "result_set string, label int, score double")
    full = {}
    for r in M.roc_curve(scored).collect():
        full.setdefault((r.result_set, "roc"), []).append((r.threshold, r.fpr, r.tpr))
    for r in M.pr_curve(scored).collect():
        full.setdefault((r.result_set, "pr"), []).append((r.threshold, r.recall, r.precision))
    for r in M.threshold_curves(scored).collect():
        full.setdefault((r.result_set, r.metric), []).append((r.threshold, r.threshold, r.value))
    found = {}
    for r in M.drawn_curves(scored).collect():
        found.setdefault((r.result_set, r.curve), []).append((r.x, r.y))
    assert set(found) == {(s, c) for s in ("train", "test", "few") for c in ("roc", "pr", "precision", "recall")}
    for key, points in found.items():
        every = full[key]
        known = [t for t, _, _ in every if t is not None]
        ends = {(x, y) for t, x, y in every if t in (None, min(known), max(known))}
        assert ends <= set(points) <= {(x, y) for _, x, y in every} and len(points) <= min(len(every), 1000)
        assert all(any(abs(x - a) <= 0.01 and abs(y - b) <= 0.01 for a, b in points) for _, x, y in every[::7])


def test_periods_come_from_the_summaries_of_their_windows(spark):
    draw = random.Random(7)
    stops = [dt.date(y, 8, 31) for y in (2020, 2021, 2022)]
    sizes = {stops[0]: 7, stops[1]: 6000, stops[2]: 9}
    rows = [(stop, f"m{draw.randint(0, 4000)}", draw.choice([None, float("nan"), *[draw.gauss(0, 1)] * 6]), None)
            for stop, n in sizes.items() for _ in range(n)]
    frame = spark.createDataFrame(rows, "window_stop date, member_id string, a double, empty long")
    runs = [(stops[i], stops[j]) for i in range(3) for j in range(i, 3)]
    periods = spark.createDataFrame([(a, b, s) for a, b in runs for s in stops if a <= s <= b],
                                    "first_window date, last_window date, window_stop date")
    found = S.merge_periods(S.summarise(frame, ["a", "empty"]), periods).collect()
    assert len(found) == 12
    for r in found:
        own = [x for x in rows if r.first_window <= x[0] <= r.last_window]
        values = sorted(x[2] for x in own if x[2] is not None and x[2] == x[2]) if r.column_name == "a" else []
        members = len({x[1] for x in own})
        assert (r.rows, r.missing) == (len(own), len(own) - len(values))
        assert abs(r.members - members) <= (0 if members < 20 else 0.05 * members)
        if not values:
            assert (r.min, r.q1, r.median, r.q3, r.max) == (None,) * 5
            continue
        assert (r.min, r.max) == (values[0], values[-1])
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert abs(values.index(q) - (len(values) - 1) * p) <= max(0.5, 0.01 * len(values))
