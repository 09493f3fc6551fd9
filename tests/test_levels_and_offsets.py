"""The lasting vocabulary, the daily level summaries and recalibrated models."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwright.operators import calibration, encode, prepare
from clickwright.plans import levels, logs, published
from clickwright.sources import versions


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_stored_indices_never_change(spark, sf0001, tmp_path, monkeypatch):
    shown = logs.impressions(spark, sf0001)
    first, second, late = levels.log_days(shown)[1], levels.log_days(shown)[2], levels.log_days(shown)[0]
    path = str(tmp_path / "vocabulary")
    levels.merge_day(shown, path, first)
    alone = encode.build_vocabulary(encode.field_level_counts(
        prepare.unlabelled_examples(shown.where(F.col("log_date") == first))))
    assert (rows_of(levels.read_vocabulary(spark, path).select(*encode.VOCABULARY_COLUMNS))
            == rows_of(alone.select(*encode.VOCABULARY_COLUMNS)))
    stored = rows_of(levels.read_vocabulary(spark, path))

    with monkeypatch.context() as stop, pytest.raises(RuntimeError):
        # The second day's numbers are written, its counts are not.
        def write_and_stop(table, to):
            versions.write_next(table, to)
            raise RuntimeError("stopped")
        stop.setattr(levels, "write_next", write_and_stop)
        levels.merge_day(shown, path, second)
    assert rows_of(levels.read_vocabulary(spark, path)) == stored
    for day in (second, late, first):
        levels.merge_day(shown, path, day)
    everything = rows_of(levels.read_vocabulary(spark, path))
    assert [r[0] for r in everything] == list(range(len(everything)))
    assert [r[:4] for r in everything[:len(stored)]] == [r[:4] for r in stored]
    whole = encode.field_level_counts(prepare.unlabelled_examples(shown.where(F.col("log_date").isin(first, second, late))))
    assert sorted((r[1], r[2], r[6]) for r in everything) == rows_of(whole.select("field", "value", "count"))


def test_level_estimates_are_close(spark, sf001, tmp_path):
    """Against the exact number of levels over the same days."""
    found = levels.level_counts_from_daily_summaries(spark, sf001, str(tmp_path)).collect()
    rows = prepare.unlabelled_examples(logs.impressions(spark, sf001), keep=("log_date",))
    seen: dict = {}
    for r in encode.field_values(rows, carry=("log_date",)).select("field", "log_date", "value").distinct().collect():
        seen.setdefault((r["field"], r["log_date"]), set()).add(r["value"])
    assert {(r["field"], r["log_date"]) for r in found} == seen.keys()
    for r in found:
        for name, days in (("day_levels", 1), ("week_levels", 7), ("total_levels", 10_000)):
            since = r["log_date"] - datetime.timedelta(days=days)
            exact = set().union(*(v for (f, d), v in seen.items() if f == r["field"] and since < d <= r["log_date"]))
            assert r[name] == pytest.approx(len(exact), rel=0.05)


def test_offsets_match_expected_and_observed_clicks(spark):
    """Scores of any size, one model of a single class and one whose rows all score alike."""
    rng = np.random.default_rng(5)
    rows = [("usual", float(z), int(c)) for z, c in zip(rng.normal(2, 3, 400), rng.random(400) < 0.2)]
    rows += [("far", 900.0, 0), ("far", 900.5, 1), ("far", -700.0, 0), ("far", -700.0, 1), ("far", 3.0, 1)]
    rows += [("alike", 4.0, c) for c in (0, 0, 0, 1)] + [("clicked", 1.0, 1)] * 3
    found = dict(calibration.fit_offsets(spark.createDataFrame(rows, "segment string, z double, click int")).collect())
    assert found.keys() == {"usual", "far", "alike"}
    assert found["alike"] == pytest.approx(np.log(1 / 3) - 4)
    for segment, offset in found.items():
        z, clicks = np.array([r[1:] for r in rows if r[0] == segment]).T
        assert np.exp(-np.logaddexp(0, -(z + offset))).sum() == pytest.approx(clicks.sum(), rel=1e-9)


def test_corrected_models_start_from_the_published_ones(spark, sf0001, tmp_path):
    path = str(tmp_path / "corrected")
    first = {r["segment"]: r for r in published.recalibrate_published_models(spark, sf0001, path).collect()}
    published.recalibrate_published_models(spark, sf0001, path)
    table = versions.read_latest(spark, path)
    assert versions.versions(spark, path) == [1, 2]
    before = {r[:2]: r[2] for r in map(tuple, published.merge_runs(
        None, published.published_weights(spark, sf0001)).select("segment", "token", "weight").collect())}
    after = {r[:2]: r[2] for r in map(tuple, table.select("segment", "token", "weight").collect())}
    offsets = {s: r["offset"] for s, r in first.items() if r["offset"] is not None}
    assert offsets and after.keys() == before.keys() | {(s, "bias") for s in offsets}
    for (segment, token), weight in after.items():
        moved = offsets.get(segment, 0.0) if token == "bias" else 0.0
        assert weight == pytest.approx(before.get((segment, token), 0.0) + moved)
    assert all(r["clicks"] in (0, r["rows"]) for r in first.values() if r["offset"] is None)
