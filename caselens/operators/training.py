"""L2-regularised logistic regression fitted by full-batch gradient descent.

Objective over documents with presence features x (no intercept, no averaging):

    J(w) = sum_d [ ln(1 + e^z_d) - y_d z_d ] + l2 * |w|^2,     z_d = x_d . w
    g(w) = sum_d x_d (sigmoid(z_d) - y_d) + 2 l2 w

Each iteration is one pass over packed examples (see ``examples``), from which only K-sized
sums return to the driver. There the update, the "bold driver" rate rule (x1.05 after a fall in
cost, otherwise x0.5) and the stop test run.

Iteration t: compute J_t and g_t at the current weights, set w <- w - r_t g_t,
s_t = |r_t g_t|; stop if s_t < tolerance (converged) or t = max_iter. A rise in
cost is not undone.
"""

from __future__ import annotations

import io
import math
import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caselens.operators.examples import data_terms, held_arrays
from caselens.operators.vocabulary import bounded_broadcast

HISTORY_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("step_norm", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
])

WEIGHT_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])


@dataclass(frozen=True)
class TrainSettings:
    """Solver settings; the defaults are those of the original training job."""
    learning_rate: float = 1e-7
    l2: float = 10.0
    tolerance: float = 1e-3
    max_iter: int = 400
    grow: float = 1.05
    shrink: float = 0.5


@dataclass
class TrainState:
    """Everything needed to continue a run after iteration ``iteration``."""
    weights: np.ndarray
    iteration: int = 0
    next_rate: float = 1e-7
    last_cost: float = math.inf
    finished: bool = False
    history: list[dict] = field(default_factory=list)


@dataclass
class TrainResult:
    weights: np.ndarray
    history: list[dict]
    iterations: int
    converged: bool
    final_cost: float
    finished: bool = True


def _weights_frame(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    pdf = pd.DataFrame({"pos": np.arange(weights.shape[0], dtype=np.int32),
                        "weight": weights.astype(np.float64)})
    return spark.createDataFrame(pdf, schema=WEIGHT_SCHEMA)


def objective(examples: DataFrame | RDD, weights: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    """Regularised cost and gradient at ``weights``."""
    terms, = data_terms(examples, [weights], curved=False)
    return terms.loss + l2 * float(weights @ weights), terms.gradient + 2.0 * l2 * weights


def step(state: TrainState, examples: DataFrame | RDD, settings: TrainSettings) -> TrainState:
    """Run one iteration from ``state`` and return the following state."""
    t = state.iteration + 1
    rate = state.next_rate
    cost, grad = objective(examples, state.weights, settings.l2)
    delta = rate * grad
    new_weights = state.weights - delta
    step_norm = float(np.linalg.norm(delta))
    next_rate = rate * (settings.grow if cost < state.last_cost else settings.shrink)
    converged = step_norm < settings.tolerance
    finished = converged or t >= settings.max_iter
    record = {"iteration": t, "cost": cost, "learning_rate": rate,
              "step_norm": step_norm, "converged": converged}
    return TrainState(weights=new_weights, iteration=t, next_rate=next_rate, last_cost=cost,
                      finished=finished, history=state.history + [record])


def initial_state(k: int, settings: TrainSettings) -> TrainState:
    return TrainState(weights=np.zeros(k, dtype=np.float64), next_rate=settings.learning_rate)


def train(examples: DataFrame, k: int, settings: TrainSettings = TrainSettings(),
          state_store: "StateStore | None" = None, stop_after: int | None = None) -> TrainResult:
    """Fit from zero weights (or from the last state saved in ``state_store``).

    ``stop_after`` ends the run early after that iteration, leaving a resumable
    state behind; it exists so that an interrupted run can be reproduced.
    """
    state = state_store.load(k, settings) if state_store else None
    state = state or initial_state(k, settings)
    with held_arrays(examples) as arrays:
        while not state.finished:
            if stop_after is not None and state.iteration >= stop_after:
                break
            state = step(state, arrays, settings)
            if state_store:
                state_store.save(state)
    last = state.history[-1] if state.history else None
    return TrainResult(
        weights=state.weights, history=state.history,
        iterations=last["iteration"] if last else 0,
        converged=bool(last["converged"]) if last else False,
        final_cost=last["cost"] if last else math.nan,
        finished=state.finished)


class StateStore:
    """Per-iteration training state as small files in a folder on the shared file system.

    After iteration N the driver writes ``iteration-N.npz`` holding the weights,
    the next rate, the last cost and the history so far (all K-sized or smaller),
    through the Hadoop file-system API so the folder may live on any storage the
    cluster uses. A file is written under a temporary name and renamed into place,
    so a crash never leaves a half-written state; the previous iteration's file is
    removed once the new one exists, if this store wrote it.
    """

    PATTERN = re.compile(r"^iteration-(\d+)\.npz$")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._written: list = []
        # Looked up once, because every call to the JVM takes its time and each iteration saves.
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def save(self, state: TrainState) -> None:
        history = np.array([[h["iteration"], h["cost"], h["learning_rate"], h["step_norm"],
                             float(h["converged"])] for h in state.history], dtype=np.float64)
        meta = np.array([state.iteration, state.next_rate, state.last_cost, float(state.finished)])
        buf = io.BytesIO()
        np.savez(buf, weights=state.weights, history=history.reshape(-1, 5), meta=meta)
        final = self._path(f"{self.folder}/iteration-{state.iteration:06d}.npz")
        temporary = self._path(f"{self.folder}/_writing-{uuid.uuid4().hex}")
        stream = self._fs.create(temporary, False)
        try:
            stream.write(bytearray(buf.getvalue()))
        finally:
            stream.close()
        if self._fs.exists(final):
            self._fs.delete(final, False)
        if not self._fs.rename(temporary, final):
            raise OSError(f"could not save training state to {final.toString()}")
        for old in self._written:
            self._fs.delete(old, False)
        self._written = [final]

    def load(self, k: int, settings: TrainSettings) -> TrainState | None:
        """The state after the last completed iteration, or None for a fresh run."""
        folder = self._path(self.folder)
        if not self._fs.exists(folder):
            return None
        saved = []
        for status in self._fs.listStatus(folder):
            m = self.PATTERN.match(status.getPath().getName())
            if m:
                saved.append((int(m.group(1)), status.getPath().toString()))
        if not saved:
            return None
        _, path = max(saved)
        stream = self._fs.open(self._path(path))
        try:
            data = bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        arrays = np.load(io.BytesIO(data))
        weights, meta, hist = arrays["weights"], arrays["meta"], arrays["history"]
        if weights.shape[0] != k:
            raise ValueError(f"saved state has {weights.shape[0]} weights, expected {k}")
        history = [{"iteration": int(r[0]), "cost": float(r[1]), "learning_rate": float(r[2]),
                    "step_norm": float(r[3]), "converged": bool(r[4])} for r in hist]
        return TrainState(weights=weights.astype(np.float64), iteration=int(meta[0]),
                          next_rate=float(meta[1]), last_cost=float(meta[2]),
                          finished=bool(meta[3]), history=history)


def history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    """The per-iteration history as a DataFrame."""
    rows = [(int(h["iteration"]), float(h["cost"]), float(h["learning_rate"]),
             float(h["step_norm"]), bool(h["converged"])) for h in history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def weights_with_words(spark: SparkSession, weights: np.ndarray, vocab: DataFrame) -> DataFrame:
    """(pos, word, weight) for every dictionary position."""
    k = weights.shape[0]
    w_df = _weights_frame(spark, weights)
    return (bounded_broadcast(vocab.select("pos", "word"), k)
            .join(w_df, "pos", "inner").select("pos", "word", "weight"))
