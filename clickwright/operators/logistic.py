"""Logistic regression of many models at once.

The training rows of all models are dealt into blocks of bounded size.  Each
block is solved on its own, which is the whole answer for a model with one
block.  The other models start from the average of their blocks' answers and
take quasi-Newton steps together: in every pass each block adds up the gradient
of its rows, one grouped aggregation sums them per model, and each model takes
its own step and stops on its own.  So the number of Spark jobs depends on the
hardest model, not on how many there are.  The blocks stay where they were
written: a pass sends them the weights, which are far smaller than the rows.
What the descents remember is many times larger than the weights, so it stays in
the executors' memory and is written only once in several passes.

A model minimises its mean log-loss plus, per token, ``reg_param / 2`` times the
squared weight, scaled by the token's variance if ``standardization`` is on.
The bias has no penalty, and a token that all rows or none have gets weight 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwright.config import JobConfig
from clickwright.session import materialize

MEMORY = 10  # steps that the direction of the next one is worked out from
WRITTEN_EVERY = 10  # passes that are made again at most if an executor is lost
ALL = -1  # stands for the place left out by a model that leaves none out


@dataclass
class Descent:
    """L-BFGS on a convex function, advanced by one evaluation at a time.

    ``trial`` is the point whose value and gradient ``advance`` takes next."""

    trial: np.ndarray
    tol: float
    max_iter: int
    done: bool = False
    accepted: int = 0
    point: np.ndarray | None = None
    value: float = np.inf
    gradient: np.ndarray | None = None
    direction: np.ndarray | None = None
    length: float = 1.0
    changes: list = field(default_factory=list)  # (step, change of the gradient, their product)
    changes_as: type = np.float64  # they only shape the next direction, so half the digits do where they are stored

    def advance(self, value: float, gradient: np.ndarray) -> None:
        if self.point is not None:
            expected = self.length * (self.gradient @ self.direction)
            if not value <= self.value + 1e-4 * expected + 1e-14 * abs(self.value):
                self.length /= 4
                self.trial = self.point + self.length * self.direction
                self.done = self.length < 1e-9
                return
            step = (self.trial - self.point).astype(self.changes_as, copy=False)
            change = (gradient - self.gradient).astype(self.changes_as, copy=False)
            if (product := step @ change) > 0:
                self.changes = [*self.changes, (step, change, product)][-MEMORY:]
            self.accepted += 1
        self.point, self.value, self.gradient = self.trial, value, gradient
        self.done = self.accepted >= self.max_iter or np.linalg.norm(gradient) <= self.tol
        self.length = 1.0
        self._aim()

    def _aim(self) -> None:
        self.direction = -self._inverse_hessian_times(self.gradient)
        self.trial = self.point + self.length * self.direction

    def __getstate__(self) -> dict:
        """What cannot be worked out again."""
        return self.__dict__ if self.point is None else self.__dict__ | {"trial": None, "direction": None}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        if self.trial is None:
            self._aim()

    def _inverse_hessian_times(self, vector: np.ndarray) -> np.ndarray:
        vector, parts = vector.copy(), []
        for step, change, product in reversed(self.changes):
            parts.append(step @ vector / product)
            vector -= parts[-1] * change
        if self.changes:
            _, change, product = self.changes[-1]
            vector *= product / (change @ change)
        for (step, change, product), part in zip(self.changes, reversed(parts)):
            vector += (part - change @ vector / product) * step
        return vector


@dataclass
class Objective:
    """A model's objective over standardised, centred tokens, from sums over its rows.

    ``counts`` says how many of the ``n`` rows have each token.  A point holds
    one number for each token and the bias last."""

    n: int
    counts: np.ndarray
    config: JobConfig

    def __post_init__(self):
        self.mean = self.counts / self.n
        variance = self.mean * (1 - self.mean) * self.n / max(self.n - 1, 1)
        with np.errstate(divide="ignore"):
            self.scale = np.where(variance > 0, variance**-0.5, 0.0)
        self.penalty = self.config.reg_param * (1.0 if self.config.standardization else self.scale**2)

    def __reduce__(self):
        return Objective, (self.n, self.counts, self.config)

    def weights(self, point: np.ndarray) -> tuple[np.ndarray, float]:
        weights = point[:-1] * self.scale
        return weights, point[-1] - weights @ self.mean

    def point(self, weights: np.ndarray, bias: float) -> np.ndarray:
        scaled = np.divide(weights, self.scale, out=np.zeros_like(weights), where=self.scale > 0)
        return np.append(scaled, bias + weights @ self.mean)

    def evaluate(self, point: np.ndarray, loss: float, residual: float, by_token: np.ndarray) -> tuple[float, np.ndarray]:
        by_scaled = (by_token - self.mean * residual) * self.scale / self.n
        value = loss / self.n + np.sum(self.penalty * point[:-1] ** 2) / 2
        return value, np.append(by_scaled + self.penalty * point[:-1], residual / self.n)


def loss_sums(rows: np.ndarray, clicks: np.ndarray, weights: np.ndarray, bias: float) -> tuple[float, float, np.ndarray]:
    """Log-loss and residuals summed over ``rows`` (token positions), and residuals per token."""
    z = weights[rows].sum(axis=1) + bias
    residual = np.exp(-np.logaddexp(0, -z)) - clicks
    by_token = np.bincount(rows.ravel(), np.repeat(residual, rows.shape[1]), len(weights))
    return float(np.sum(np.logaddexp(0, z) - clicks * z)), float(residual.sum()), by_token


def solve(rows: np.ndarray, clicks: np.ndarray, counts: np.ndarray, config: JobConfig,
          near: tuple[np.ndarray, float] | None = None) -> tuple[np.ndarray, float]:
    """Weights and bias of one model whose ``rows`` all lie in memory; ``near`` are those of a similar model."""
    objective = Objective(len(rows), counts, config)
    share = min(max(clicks.mean(), 0.5 / len(rows)), 1 - 0.5 / len(rows))
    start = objective.point(*near) if near else np.append(np.zeros(len(counts)), np.log(share / (1 - share)))
    descent = Descent(start, config.tol, config.max_iter)
    while not descent.done:
        descent.advance(*objective.evaluate(descent.trial, *loss_sums(rows, clicks, *objective.weights(descent.trial))))
    return objective.weights(descent.point)


def _with(keys: list, schema: T.StructType, columns: str) -> T.StructType:
    return T.StructType([schema[k] for k in keys] + T._parse_datatype_string(columns).fields)


def _solved_blocks(rows: DataFrame, keys: list, config: JobConfig, left_out: tuple) -> DataFrame:
    """One row per block and model: the block's answer.  If its models have
    several blocks, the first of these rows also holds the block's rows."""

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        tokens, places = np.unique(np.stack(block["indices"].to_numpy()), return_inverse=True)
        places = places.reshape(len(block), -1).astype(np.int32)
        clicks = block["click"].to_numpy(dtype=float)
        answers, full = [], None
        for without in (ALL, *left_out):
            used = places if without == ALL else np.delete(places, without, axis=1)
            counts = np.bincount(used.ravel(), minlength=len(tokens))
            weights, bias = solve(used, clicks, counts, config, full)
            full = full or (weights, bias)
            has = counts > 0
            answers.append((without, bias, tokens[has], counts[has], weights[has]))
        out = pd.DataFrame(answers, columns=["without", "bias", "tokens", "counts", "weights"])
        out = out.assign(**{k: block[k].iloc[0] for k in keys}, _blocks=block["_blocks"].iloc[0], n=len(block), places=None, clicks=None)
        if block["_blocks"].iloc[0] > 1:
            out.at[0, "places"], out.at[0, "clicks"] = places.tobytes(), clicks.astype(np.int8).tobytes()
        return out

    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / config.rows_per_block).alias("_blocks"))
    dealt = rows.select(*keys, "row_id", "click", "indices").join(sizes, keys).withColumn(
        "_block", F.pmod(F.xxhash64("row_id"), F.col("_blocks")))
    out = _with(keys, rows.schema, "without int, _blocks long, n long, bias double, tokens array<int>, counts array<long>, "
                                   "weights array<double>, places binary, clicks binary")
    return materialize(dealt.groupBy(*keys, "_block").applyInPandas(solve_block, out), "solved-blocks")


def _averages(blocks: DataFrame, keys: list, config: JobConfig) -> DataFrame:
    """A descent for each model, starting from its blocks' answers averaged by rows."""
    by_token = (blocks.select(*keys, F.inline(F.arrays_zip("tokens", "counts", "weights")))
                .groupBy(*keys, "tokens").agg(F.sum("counts").alias("count"),
                                              (F.sum(F.col("counts") * F.col("weights")) / F.sum("counts")).alias("weight"))
                .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("tokens", "count", "weight"))).alias("found")))
    totals = blocks.groupBy(*keys).agg((F.sum(F.col("bias") * F.col("n")) / F.sum("n")).alias("bias"), F.sum("n").alias("n"))

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                objective = Objective(row["n"], np.array(row["counts"], dtype=np.int64), config)
                start = objective.point(np.array(row["weights"]), row["bias"])
                weights, bias = objective.weights(start)
                yield pd.DataFrame([row[keys]]).assign(
                    bias=bias, tokens=[row["tokens"]], weights=[weights], done=False,
                    state=pickle.dumps((objective, Descent(start, config.tol, config.max_iter, changes_as=np.float32))))

    found = by_token.join(totals, keys).select(
        *keys, "n", "bias", F.col("found.tokens").alias("tokens"), F.col("found.count").alias("counts"),
        F.col("found.weight").alias("weights"))
    return found.mapInPandas(begin, _state_schema(keys, blocks.schema))


def _state_schema(keys: list, schema: T.StructType) -> T.StructType:
    return _with(keys, schema, "bias double, tokens array<int>, weights array<double>, done boolean, state binary")


def _sums(blocks: DataFrame, models: DataFrame, keys: list, several: bool = True) -> DataFrame:
    """Log-loss and residuals of each block's rows by each of its models, per token.

    The weights are sent to the blocks, whose rows are not shuffled again.
    ``several`` says whether a value of ``keys`` can have more than one model."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                clicks = np.frombuffer(row["clicks"], dtype=np.int8)
                places = np.frombuffer(row["places"], dtype=np.int32).reshape(len(clicks), -1)
                for model in row["models"]:
                    # A model has no weight for the tokens of the place it leaves out.
                    known = np.isin(row["tokens"], model["tokens"])
                    weights = np.zeros(len(known))
                    weights[known] = np.asarray(model["weights"])[np.searchsorted(model["tokens"], row["tokens"][known])]
                    loss, residual, by_token = loss_sums(places, clicks, weights, model["bias"])
                    # The totals stand under no token.
                    out = pd.DataFrame({"token": pd.array([None, *row["tokens"][known]], dtype="Int32"),
                                        "residual": np.append(residual, by_token[known]), "loss": 0.0})
                    out.loc[0, "loss"] = loss
                    yield out.assign(without=model["without"], **{k: row[k] for k in keys})[
                        [*keys, "without", "token", "residual", "loss"]]

    model = F.struct("without", "bias", "tokens", "weights")
    # The weights of a key's only model need no grouping.
    now = models.groupBy(*keys).agg(F.collect_list(model).alias("models")) if several else models.select(*keys, F.array(model).alias("models"))
    return blocks.select(*keys, "tokens", "places", "clicks").join(F.broadcast(now), keys).mapInPandas(
        add_up, _with(keys, blocks.schema, "without int, token int, residual double, loss double"))


def _pass(blocks: DataFrame, models: DataFrame, descents: DataFrame, keys: list, several: bool = True) -> DataFrame:
    """``models`` after one more evaluation of each over all its rows, with their descents.

    The sums are sent to the descents, which are many times larger and are not shuffled."""
    parts, keys = _sums(blocks, models, keys, several), [*keys, "without"]

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, row in batch.iterrows():
                objective, descent = pickle.loads(row["state"])
                by_token = np.zeros(len(row["tokens"]))
                by_token[np.searchsorted(row["tokens"], row["sum_tokens"])] = row["sum_residuals"]
                descent.advance(*objective.evaluate(descent.trial, row["loss"], row["residual"], by_token))
                weights, bias = objective.weights(descent.point if descent.done else descent.trial)
                yield pd.DataFrame([row[keys]]).assign(bias=bias, tokens=[row["tokens"]], weights=[weights], done=descent.done,
                                                       state=pickle.dumps((objective, descent)))

    sums = parts.groupBy(*keys, "token").agg(F.sum("residual").alias("residual"), F.sum("loss").alias("loss"))
    token = F.col("token").isNotNull()
    sums = sums.groupBy(*keys).agg(
        F.max(F.when(~token, F.col("loss"))).alias("loss"), F.max(F.when(~token, F.col("residual"))).alias("residual"),
        # Both lists are filled row by row, so they stand in the same order.
        F.collect_list(F.when(token, F.col("token"))).alias("sum_tokens"),
        F.collect_list(F.when(token, F.col("residual"))).alias("sum_residuals"))
    joined = descents.drop("bias", "weights", "done").join(F.broadcast(sums), keys).select(
        *keys, "tokens", "state", "loss", "residual", "sum_tokens", "sum_residuals")
    return joined.mapInPandas(step, _state_schema(keys, blocks.schema))


def fit_models(rows: DataFrame, keys=("segment",), config: JobConfig = JobConfig(), left_out=()) -> DataFrame:
    """(keys, index, weight) of one model for each value of ``keys``.

    ``rows`` has ``keys``, ``row_id``, ``click`` (0 or 1) and ``indices``, the
    same number of distinct token numbers in every row.  The result has one row
    for each token of a model's rows and one with a null ``index`` for its bias.
    The weights of one model and a block of rows must fit into a task's memory,
    and those of all models with more than one block into an executor's.

    ``left_out`` names places in ``indices``.  For each, every value of ``keys``
    gets one more model, which does not see the tokens there.  The result then
    has the column ``without``, with that place or ``ALL``.
    """
    keys, models_of = [*keys, "without"], list(keys)
    blocks = _solved_blocks(rows, models_of, config, tuple(left_out))
    answers = [blocks.where("_blocks = 1")]
    several = blocks.where("_blocks > 1")
    if not several.isEmpty():
        held = several.where("places IS NOT NULL")
        models = descents = materialize(_averages(several, keys, config), "descents")
        for number in count(1):
            before, descents = descents, _pass(held, models, descents, models_of, bool(left_out))
            if number % WRITTEN_EVERY:
                models = materialize(descents.persist().drop("state"), "weights")
            else:
                models = descents = materialize(descents, "descents")
            before.unpersist()
            some_done, all_done = models.agg(F.bool_or("done"), F.bool_and("done")).first()
            if some_done:
                answers.append(models.where("done"))
            if all_done:
                descents.unpersist()
                break
            models = models.where("not done")
    found = [a.select(*keys, F.explode(F.arrays_zip(
        F.concat(F.array(F.lit(None).cast("int")), "tokens").alias("index"),
        F.concat(F.array("bias"), "weights").alias("weight"))).alias("t")).select(*keys, "t.index", "t.weight") for a in answers]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out if left_out else out.drop("without")
