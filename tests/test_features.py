"""Stored feature windows: schema, restart, and equality with the plan that builds them."""

import datetime as dt

from memberlapse.functions.expressions import ObservationWindow
from memberlapse.plans import features as P
from memberlapse.sources.store import missing_windows
from memberlapse.sources.tables import load_tables

from helpers import spark_rows


def test_stored_window_is_what_was_built(spark, sf01, odd):
    for root in (sf01, odd):
        df = P.build_features(spark, root)
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in P.FEATURE_SCHEMA]
        built = P.features_of(load_tables(spark, root), ObservationWindow.of("2020-01-01", "2020-08-31"))
        assert spark_rows(df) == spark_rows(built) and df.count() > 0


def test_backfill_builds_only_what_is_missing(spark, sf001, tmp_path):
    path = str(tmp_path / "windows")
    first = P.backfill_feature_windows(spark, sf001, P.BACKFILL_WINDOWS[:1], path)
    before = set(first.inputFiles())
    every = P.backfill_feature_windows(spark, sf001, path=path)
    assert before < set(every.inputFiles())  # the first window's files stay as they are
    stops = [dt.date(2020, 8, 31), dt.date(2021, 8, 31), dt.date(2022, 8, 31)]
    assert missing_windows(spark, path, stops, P.FEATURE_WINDOW_SCHEMA) == []
    assert sorted({r.window_stop for r in every.select("window_stop").distinct().collect()}) == stops
