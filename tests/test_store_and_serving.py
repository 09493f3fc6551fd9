"""The lasting example store, the next-day backtest and the serving decisions."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwright.config import EXAMPLE_COLUMNS
from clickwright.operators import metrics, prepare
from clickwright.plans import logs, published, serving, store
from clickwright.sources import versions


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_store_survives_stops_and_repeated_days(spark, sf0001, tmp_path, monkeypatch):
    shown, clicked = logs.impressions(spark, sf0001), logs.clicks(spark, sf0001)
    days = sorted({r[0] for r in shown.select("log_date").union(clicked.select("log_date")).distinct().collect()})
    for day in days:
        store.merge_day(shown, clicked, str(tmp_path / "once"), day)
    want = rows_of(store.read_store(spark, str(tmp_path / "once")))
    assert len(want) == logs.examples(spark, sf0001).select("adrequestid").distinct().count()

    path = str(tmp_path / "stopped")
    for day in days[:3]:
        store.merge_day(shown, clicked, path, day)
    before = rows_of(store.read_store(spark, path))
    with monkeypatch.context() as stop, pytest.raises(RuntimeError):
        # The clicks of the fourth day are written, its examples are not.
        stop.setattr(prepare, "labelled_examples", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
        store.merge_day(shown, clicked, path, days[3])
    assert rows_of(store.read_store(spark, path)) == before
    for day in days[3:]:
        store.merge_day(shown, clicked, path, day)
    store.merge_day(shown, clicked, path, days[1])
    assert rows_of(store.read_store(spark, path)) == want


def test_stored_labels_are_those_of_the_whole_logs(spark, sf0001, tmp_path):
    store.example_store_daily_merge(spark, sf0001, str(tmp_path))
    stored = store.read_store(spark, str(tmp_path)).select(*EXAMPLE_COLUMNS)
    examples = logs.examples(spark, sf0001)
    assert stored.schema.names == examples.schema.names
    assert stored.join(examples, list(EXAMPLE_COLUMNS[:1]) + ["adrequestid", "click"], "left_anti").where(
        "maindsrowid IS NOT NULL").count() == 0


def test_log_loss_stays_finite(spark):
    rows = spark.createDataFrame([(1000.0, 0), (-1000.0, 1), (1000.0, 1), (0.0, 1)], "z double, click int")
    assert [r[0] for r in rows.select(metrics.log_loss(F.col("z"))).collect()] == pytest.approx([1000, 1000, 0, math.log(2)])


def test_serving_table_follows_the_decisions(spark, sf0001, tmp_path):
    path = str(tmp_path / "serving")
    checked = {r["segment"]: r for r in serving.model_release_check(spark, sf0001, path).collect()}
    assert {"roll_back", "keep_new"} <= {r["decision"] for r in checked.values()}
    serving.model_release_check(spark, sf0001, path)
    assert versions.versions(spark, path) == [1, 2]
    table = versions.read_latest(spark, path)
    assert rows_of(table) == rows_of(spark.read.parquet(f"{path}/version=1"))
    newest = dict(published.current_runs(published.published_weights(spark, sf0001)).collect())
    served = dict(table.select("segment", "model_id").distinct().collect())
    assert served == {s: checked[s]["old_model_id"] if s in checked and checked[s]["decision"] == "roll_back" else m
                      for s, m in newest.items()}
