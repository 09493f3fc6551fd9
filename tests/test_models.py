"""Per-creative model fits checked against closed forms and an independent
Newton solve of the same objective."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from clickwright.config import JobConfig
from clickwright.operators import encode, logistic
from clickwright.operators.model import one_hot_vectors
from clickwright.plans import logs
from clickwright.plans.training import ClickModelRun


def _design(run: ClickModelRun, segment):
    """Dense 0/1 design matrix and labels of one creative's training rows."""
    width = run.vocabulary_rows
    rows = (run.indexed.where((F.col("split") == "train") & (F.col("segment") == segment))
            .select("indices", "click").collect())
    x = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        x[i, r["indices"]] = 1.0
    return x, np.array([r["click"] for r in rows], dtype=float)


def _newton(x, y, reg):
    """Minimise mean log-loss + reg/2 * sum(v_j w_j^2) (v_j the unbiased
    sample variance; intercept unpenalised); constant columns get 0."""
    n = len(y)
    var = x.var(axis=0, ddof=1)
    live = var > 0
    z = x[:, live]
    v = var[live]
    w = np.zeros(z.shape[1])
    b = 0.0
    for _ in range(200):
        p = 1.0 / (1.0 + np.exp(-(z @ w + b)))
        g_w = z.T @ (p - y) / n + reg * v * w
        g_b = np.mean(p - y)
        s = p * (1 - p) / n
        h = np.zeros((len(w) + 1, len(w) + 1))
        h[:-1, :-1] = (z * s[:, None]).T @ z + np.diag(reg * v)
        h[:-1, -1] = h[-1, :-1] = z.T @ s
        h[-1, -1] = s.sum()
        step = np.linalg.solve(h + 1e-12 * np.eye(len(h)), np.append(g_w, g_b))
        w -= step[:-1]
        b -= step[-1]
        if np.max(np.abs(step)) < 1e-12:
            break
    full = np.zeros(x.shape[1])
    full[live] = w
    return full, b


def _mean_log_loss(x, y, w, b):
    z = x @ w + b
    return float(np.mean(np.logaddexp(0, z) - y * z))


def _dense(weights, segment, width):
    """One creative's weights as a vector, and its bias."""
    own = {r["index"]: r["weight"] for r in weights if r["segment"] == segment}
    w = np.zeros(width)
    for index, weight in own.items():
        if index is not None:
            w[index] = weight
    return w, own[None]


@pytest.fixture(scope="module")
def examples(spark, sf001):
    return logs.examples(spark, sf001)


@pytest.fixture(scope="module")
def three_places(spark):
    """Made-up rows of one model: tokens 0-3, 4-8 and 9-10, and whether they were clicked."""
    draw = np.random.default_rng(7)
    tokens = np.stack([draw.integers(0, 4, 600), draw.integers(4, 9, 600), draw.integers(9, 11, 600)], axis=1)
    clicks = (draw.random(600) < 1 / (1 + np.exp(-draw.normal(size=11)[tokens].sum(axis=1)))).astype(int)
    rows = [("a", i, int(c), t) for i, (t, c) in enumerate(zip(tokens.tolist(), clicks))]
    return tokens, clicks, spark.createDataFrame(rows, "segment string, row_id long, click int, indices array<int>")


def test_stored_descent_is_small_and_goes_on_alike():
    draw = np.random.default_rng(5)
    rows = np.stack([draw.integers(0, 900, 4000), 900 + draw.integers(0, 100, 4000)], axis=1)
    clicks = (draw.random(4000) < 0.3).astype(float)
    objective = logistic.Objective(len(rows), np.bincount(rows.ravel(), minlength=1000), JobConfig())
    descent = logistic.Descent(np.zeros(1001), 0.0, 100, changes_as=np.float32)

    def advance(objective, descent):
        descent.advance(*objective.evaluate(descent.trial, *logistic.loss_sums(rows, clicks, *objective.weights(descent.trial))))

    for _ in range(15):
        advance(objective, descent)
    stored = pickle.dumps((objective, descent))
    assert len(stored) < 120 * 1000  # bytes for each token
    objective_again, again = pickle.loads(stored)
    for _ in range(3):
        advance(objective, descent)
        advance(objective_again, again)
    assert again.value == descent.value and np.array_equal(again.trial, descent.trial)


def test_unpenalised_log_loss_equals_that_of_mllib(examples):
    run = ClickModelRun(examples, JobConfig(negatives_to_remove=300))
    weights = run.weights.collect()
    sizes = [r["block_size"] for r in encode.field_blocks(run.vocabulary).orderBy("field_pos").collect()]
    for seg in sorted({r["segment"] for r in weights})[:3]:
        rows = run.indexed.where((F.col("split") == "train") & (F.col("segment") == seg))
        reference = LogisticRegression(maxIter=100, tol=1e-6).fit(one_hot_vectors(rows, sizes))
        x, y = _design(run, seg)
        best = _mean_log_loss(x, y, reference.coefficients.toArray(), reference.intercept)
        assert _mean_log_loss(x, y, *_dense(weights, seg, x.shape[1])) == pytest.approx(best, rel=1e-3, abs=1e-4)


def test_solver_reaches_a_finite_optimum_without_penalty():
    """A larger problem without a penalty, whose optimum lies at finite weights."""
    draw = np.random.default_rng(4)
    rows = np.stack([draw.integers(0, 6, 5000), 6 + draw.integers(0, 9, 5000)], axis=1).astype(np.int32)
    truth = draw.normal(size=15)
    clicks = (draw.random(5000) < 1 / (1 + np.exp(-truth[rows].sum(axis=1)))).astype(float)
    x = np.zeros((5000, 15))
    np.put_along_axis(x, rows, 1.0, axis=1)
    w, b = logistic.solve(rows, clicks, np.bincount(rows.ravel()), JobConfig())
    assert _mean_log_loss(x, clicks, w, b) == pytest.approx(_mean_log_loss(x, clicks, *_newton(x, clicks, 1e-9)), rel=1e-6)


def test_scores_follow_from_weights(examples):
    run = ClickModelRun(examples, JobConfig(negatives_to_remove=300, reg_param=0.01))
    scored = run.scored.where(F.col("split") == "test").limit(50).collect()
    weights = {(r["segment"], r["index"]): r["weight"] for r in run.weights.collect()}
    idx = {r["row_id"]: r["indices"] for r in run.indexed.select("row_id", "indices").collect()}
    for r in scored:
        z = weights[(r["segment"], None)] + sum(weights.get((r["segment"], i), 0.0)
                                                 for i in idx[r["row_id"]])
        assert r["probability"] == pytest.approx(1 / (1 + np.exp(-z)), rel=1e-9)
        assert r["prediction"] == int(r["probability"] > 0.5)


def test_summary_statuses_and_quality(examples):
    run = ClickModelRun(examples, JobConfig(negatives_to_remove=0, reg_param=0.01))
    s = {r["segment"]: r for r in run.summary.collect()}
    assert s[None]["status"] == "null_segment"
    ok = [r for r in s.values() if r["status"] == "ok"]
    assert ok
    for r in ok:
        assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == r["test_dp"]
        assert r["train_dp"] == r["train_click"] + r["train_non_click"]
    rocs = [r["roc"] for r in ok if r["roc"] is not None]
    assert np.mean(rocs) > 0.5
    largest = max(ok, key=lambda r: r["train_dp"])
    assert largest["roc"] > 0.55
    for r in s.values():
        if r["status"] != "ok":
            assert r["roc"] is None and r["tp"] is None
