"""Linear binary classifiers: full-batch gradient descent, L-BFGS, and scoring.

Gradient descent
----------------
The training rows are turned into NumPy blocks once and cached, each feature as its
different values and a short code for every row; an iteration is one pass over them. Every task computes the partial gradient sums of
*all* candidates at once (one matrix product per block). The blocks are an RDD,
since a pass then needs neither a new query plan nor a new conversion of the rows.

The tasks' sums are small for a few candidates and are then added up on the driver,
which leaves a pass with a single stage. Otherwise a tree of tasks adds them up.

A grid of very many candidates is trained the other way round, as long as its rows are
few: every task gets all rows, equal ones once, and takes its share of the runs to
their end without any exchange.

A candidate may be limited to some parts of the rows, and may scale the features
in its own way. Candidates on different rows so share their passes.

Candidates that share loss, penalty, regularization, step and stopping rule
form one *run*: the step size depends on the iteration number only, so the
weights after T iterations are a snapshot of any longer run. A sweep over
iteration counts therefore costs one run per regularization value, and all
runs advance together in the same pass.

Update rule, for t = 1..T with eta = step / sqrt(t) and g the mean of r * x:

* logistic loss   r = 1 / (1 + exp(-w.x)) - y
* hinge loss      z = 2y - 1;  r = -z when z * (w.x) < 1, else 0
* L2 penalty      w' = w * (1 - eta * reg) - eta * g
* L1 penalty      v = w - eta * g;  w' = sign(v) * max(0, |v| - eta * reg)
* from t = 2, stop and keep w' once ||w' - w|| < tol * max(||w'||, 1)

L-BFGS
------
``fit_lbfgs`` uses Spark ML's ``LogisticRegression``: its optimizer already
aggregates the loss and gradient across the cluster.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The per-batch functions below run in Python workers on the executors. Pickling
# them by value lets executors run them without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOSSES = ("logistic", "hinge")
PENALTIES = ("l2", "l1")

# Rows x candidates held in one NumPy margin block inside a task; few enough to stay in a core's cache.
BLOCK_CELLS = 1 << 18
# The most bytes of gradient sums that the tasks of one pass send to the driver.
GATHERED_BYTES = 1 << 24
# Tasks of a pass for each core.
TASKS_PER_CORE = 2
# Training rows up to this size, equal ones counted once, may be sent to every task to train many candidates apart.
COPIED_BYTES = 1 << 26
# Runs from which on this is tried, and how many of them a task then trains.
MANY_RUNS = 256
RUNS_PER_TASK = 64


@dataclass(frozen=True)
class GradientDescent:
    """One training candidate for ``fit_gradient_descent``.

    ``parts`` limits it to rows with these values in the part column. ``scale``
    divides each feature, 0.0 leaving it out; the weights are those of the scaled features.
    """

    loss: str = "logistic"
    penalty: str = "l2"
    reg_param: float = 0.00001
    num_iterations: int = 100
    step_size: float = 1.0
    tolerance: float = 0.001
    early_stop: bool = True
    parts: tuple[int, ...] | None = None
    scale: tuple[float, ...] | None = None

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(f"loss must be one of {LOSSES}, not {self.loss!r}")
        if self.penalty not in PENALTIES:
            raise ValueError(f"penalty must be one of {PENALTIES}, not {self.penalty!r}")
        if self.num_iterations < 1:
            raise ValueError("num_iterations must be at least 1")

    def run_key(self) -> tuple:
        return (self.loss, self.penalty, self.reg_param, self.step_size, self.tolerance, self.early_stop, self.parts, self.scale)

    def factors(self, d: int) -> np.ndarray:
        """What each feature is multiplied by."""
        scale = np.ones(d) if self.scale is None else np.array(self.scale)
        return np.divide(1.0, scale, out=np.zeros(d), where=scale != 0.0)


@dataclass
class FitResult:
    """Weights of one candidate and the iteration its run stopped at."""

    spec: GradientDescent
    weights: np.ndarray
    iterations_run: int


@dataclass
class RunState:
    """Progress of one run: its weights after ``t`` iterations, saved snapshots and stop point.

    Keeping the state lets a later request for more iterations continue the
    run instead of starting over: the step size depends only on ``t``.
    """

    spec: GradientDescent
    weights: np.ndarray
    t: int = 0
    stopped_at: int | None = None
    snapshots: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, spec: GradientDescent, d: int) -> "RunState":
        return cls(spec, np.zeros(d))

    def result(self, spec: GradientDescent) -> FitResult | None:
        """The weights for ``spec`` if this run already reached them."""
        if spec.num_iterations in self.snapshots:
            return FitResult(spec, self.snapshots[spec.num_iterations].copy(), spec.num_iterations)
        if self.stopped_at is not None and self.stopped_at <= spec.num_iterations:
            return FitResult(spec, self.weights.copy(), self.stopped_at)
        return None


def prepare_design(df: DataFrame, features: list[str], label: str, part: Column | None = None, binary: bool = True) -> DataFrame:
    """Project to (y double, x array<double>, part int, copies double): the layout the training passes read.

    One array column reaches Python as a single flat Arrow buffer per batch,
    which NumPy views as a rows x d matrix without copying.

    Reading the result fails on a null or NaN feature and, if the label is ``binary``, on one other than 0 and 1.
    """

    def unfit(x: Column) -> Column:
        named = F.array(*[F.lit(f) for f in features]).cast("array<string>")
        names = F.filter(named, lambda _, i: x[i].isNull() | F.isnan(x[i]))
        return F.raise_error(F.concat(F.lit("feature "), F.array_join(names, ", "), F.lit(" is null or NaN"))).cast("array<double>")

    y = F.col(label).cast("double")
    if binary:
        y = F.when(y.isin(0.0, 1.0), y).otherwise(F.raise_error(F.lit(f"label {label} must be 0 or 1")).cast("double"))
    x = F.array(*[F.col(f).cast("double") for f in features]).cast("array<double>")
    rows = df.select(y.alias("y"), x.alias("x"), (F.lit(0) if part is None else part).cast("int").alias("part"), F.lit(1.0).alias("copies"))
    # One check of the whole array, which is null if a value is: a check of each feature makes code too long to be compiled.
    fit = F.coalesce(~F.array_contains("x", F.lit(float("nan"))), F.lit(False))
    return rows.withColumn("x", F.when(fit, F.col("x")).otherwise(unfit(F.col("x"))))


def prepare_sparse_design(df: DataFrame, indices: str, values: str, label: str) -> DataFrame:
    """Like ``prepare_design`` for rows that list only some features: their ascending 0-based positions and their values."""
    return df.select(
        F.col(label).cast("double").alias("y"),
        F.col(indices).cast("array<int>").alias("indices"),
        F.col(values).cast("array<double>").alias("values"),
        F.lit(0).alias("part"),
        F.lit(1.0).alias("copies"),
    )


class SparseRows:
    """Rows of mostly absent features, with the few matrix operations that a training pass needs."""

    # Leaves products with NumPy arrays to this class.
    __array_ufunc__ = None

    def __init__(self, starts: np.ndarray, indices: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.indices, self.values, self.width = starts, indices, values, width

    def __getitem__(self, rows: slice) -> "SparseRows":
        first, last, _ = rows.indices(len(self.starts) - 1)
        starts = self.starts[first : last + 1]
        return SparseRows(starts - starts[0], self.indices[starts[0] : starts[-1]], self.values[starts[0] : starts[-1]], self.width)

    def _rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        rows, n = self._rows(), len(self.starts) - 1
        return np.column_stack([np.bincount(rows, self.values * w[self.indices], n) for w in weights.T])

    def __rmatmul__(self, residuals: np.ndarray) -> np.ndarray:
        rows = self._rows()
        return np.vstack([np.bincount(self.indices, self.values * r[rows], self.width) for r in residuals])


def _sparse_blocks(design: DataFrame, d: int) -> RDD:
    """The rows of a sparse design table, as ``_blocks`` gives those of a dense one."""

    def pack(batches):
        for batch in batches:
            y, part, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 3, 4))
            starts = np.concatenate([[0], np.cumsum(batch.column(1).value_lengths().to_numpy(zero_copy_only=False))])
            indices, values = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (1, 2))
            arrays = {"starts": starts.astype(np.int64), "indices": indices, "values": values, "y": y, "part": part.astype(np.int32), "copies": copies}
            yield pa.RecordBatch.from_pydict({name: pa.array([a.tobytes()], pa.binary()) for name, a in arrays.items()})

    def unpack(row):
        x = SparseRows(np.frombuffer(row["starts"], np.int64), np.frombuffer(row["indices"], np.int32), np.frombuffer(row["values"]), d)
        return x, np.frombuffer(row["y"]), np.frombuffer(row["part"], np.int32), np.frombuffer(row["copies"])

    return design.mapInArrow(pack, "starts binary, indices binary, values binary, y binary, part binary, copies binary").rdd.map(unpack)


def collapsed(design: DataFrame) -> DataFrame:
    """A design table with equal rows as one, which counts as often as there are ``copies``."""
    return design.groupBy("y", "x", "part").agg(F.sum("copies").alias("copies")).select("y", "x", "part", "copies")


def _matrix(batch: pa.RecordBatch, d: int) -> tuple[np.ndarray, np.ndarray]:
    """(X, y) of a design batch."""
    y = batch.column(0).to_numpy(zero_copy_only=False)
    flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, d) if d else np.zeros((batch.num_rows, 0)), y


def coded(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of ``column`` and the place among them of each row's value, in as few bytes as it needs."""
    values, places = np.unique(column, return_inverse=True)
    return values, places.astype(np.min_scalar_type(len(values)))


def decoded(columns: list[tuple[np.ndarray, np.ndarray]], rows: int) -> np.ndarray:
    """The matrix (rows x features) whose columns ``coded`` took."""
    out = np.empty((len(columns), rows))
    for line, (values, places) in zip(out, columns, strict=True):
        values.take(places, out=line, mode="clip")
    return out.T


def packed_rows(design: DataFrame, d: int) -> RDD:
    """The rows of a dense design table in compact blocks, for several trainings and counts over the same rows.

    Most features have few different values, so a block takes a fraction of the room of its rows.
    The blocks are dealt evenly to the tasks, as every pass waits for the slowest.
    """

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = _matrix(batch, d)
                part, copies = (coded(batch.column(i).to_numpy(zero_copy_only=False)) for i in (2, 3))
                block = [coded(column) for column in x.T], coded(y), part, copies
                yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block, pickle.HIGHEST_PROTOCOL)], pa.binary())})

    blocks = design.mapInArrow(pack, "block binary").rdd
    return blocks.repartition(TASKS_PER_CORE * blocks.context.defaultParallelism)


def unpacked(row) -> tuple:
    """A block of ``packed_rows`` as NumPy arrays: features (rows x d), labels, parts and copies."""
    columns, *others = pickle.loads(row["block"])
    y, part, copies = (values[places] for values, places in others)
    return decoded(columns, len(y)), y, part, copies


def row_count(packed: RDD) -> int:
    """The number of rows in blocks of ``packed_rows``."""
    return packed.map(lambda row: len(pickle.loads(row["block"])[1][1])).sum()


def _logistic_residuals(margins: np.ndarray, y: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-m)) - y, computed in place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(margins, out=margins), out=margins)
    margins += 1.0
    np.reciprocal(margins, out=margins)
    margins -= y[:, None]
    return margins


def _hinge_residuals(margins: np.ndarray, y: np.ndarray) -> np.ndarray:
    """-z where z * m < 1, else 0, for z = 2y - 1."""
    z = (2.0 * y - 1.0)[:, None]
    margins *= z
    return np.where(margins < 1.0, -z, 0.0)


class Descent:
    """The runs of a training at their present iterations; every array has a row for each run."""

    def __init__(self, runs: list[RunState], targets: list[set[int]], d: int):
        specs = [r.spec for r in runs]
        self.targets = targets
        self.horizon = np.array([max(t) for t in targets])
        self.reg = np.array([s.reg_param for s in specs])
        self.step = np.array([s.step_size for s in specs])
        self.tol = np.array([s.tolerance for s in specs])
        self.early = np.array([s.early_stop for s in specs])
        self.l2 = np.array([s.penalty == "l2" for s in specs])
        self.losses = np.array([LOSSES.index(s.loss) for s in specs])
        self.factors = np.vstack([s.factors(d) for s in specs])
        self.parts = [s.parts for s in specs]
        self.weights = np.vstack([r.weights for r in runs])
        self.t = np.array([r.t for r in runs])
        self.stopped = np.array([r.stopped_at is not None for r in runs])
        self.snapshots: dict[tuple[int, int], np.ndarray] = {}

    def active(self) -> np.ndarray:
        return np.flatnonzero(~self.stopped & (self.t < self.horizon))

    def sums(self, blocks: Iterable[tuple]) -> np.ndarray:
        """Sum r * x over the rows of ``blocks`` for each active run, with its number of rows as the last column."""
        active = self.active()
        weights, losses = self.weights[active] * self.factors[active], self.losses[active]
        kinds = [(np.flatnonzero(losses == i), r) for i, r in enumerate((_logistic_residuals, _hinge_residuals))]
        limited = any(self.parts[i] is not None for i in active)
        k, d = weights.shape
        sums, block_rows = np.zeros((k, d + 1)), max(1024, BLOCK_CELLS // max(k, 1))
        for block in blocks:
            for start in range(0, len(block[1]), block_rows):
                x, y, part, copies = (a[start : start + block_rows] for a in block)
                counts = np.repeat(copies[:, None], k, axis=1) if limited else copies[:, None]
                if limited:
                    for j, i in enumerate(active):
                        if self.parts[i] is not None:
                            counts[~np.isin(part, self.parts[i]), j] = 0.0
                counted = x if limited or (copies == 1.0).all() else x * copies[:, None]
                for kind, residuals in kinds:
                    if kind.size:
                        r = residuals(x @ weights[kind].T, y)
                        sums[kind, :d] += (r * counts[:, kind] if limited else r).T @ counted
                sums[:, d] += counts.sum(axis=0)
        return sums

    def advance(self, sums: np.ndarray) -> None:
        """Take one step with the ``sums`` over all rows; all active runs are updated by one set of array operations."""
        active = self.active()
        n, w = sums[:, -1:], self.weights[active]
        g = np.where(n > 0, sums[:, :-1] / np.maximum(n, 1), 0.0) * self.factors[active]
        t = self.t[active] + 1
        eta = (self.step[active] / np.sqrt(t))[:, None]
        reg = self.reg[active][:, None]
        v = w - eta * g
        soft = np.sign(v) * np.maximum(0.0, np.abs(v) - eta * reg)
        new = np.where(self.l2[active][:, None], (1.0 - eta * reg) * w - eta * g, soft)
        moved = np.linalg.norm(new - w, axis=1)
        self.weights[active], self.t[active] = new, t
        self.stopped[active] |= self.early[active] & (t >= 2) & (moved < self.tol[active] * np.maximum(np.linalg.norm(new, axis=1), 1.0))
        for row, i in enumerate(active.tolist()):
            if int(t[row]) in self.targets[i]:
                self.snapshots[i, int(t[row])] = new[row].copy()

    def progress(self) -> tuple:
        """What ``keep`` needs, as plain arrays that any process can read."""
        return self.weights, self.t, self.stopped, self.snapshots


def keep(runs: list[RunState], weights: np.ndarray, iterations: np.ndarray, stopped: np.ndarray, snapshots: dict[tuple[int, int], np.ndarray]) -> None:
    """Write the progress of a descent back to its ``runs``."""
    for i, run in enumerate(runs):
        run.weights, run.t = weights[i].copy(), int(iterations[i])
        run.stopped_at = run.t if stopped[i] else None
    for (i, t), kept in snapshots.items():
        runs[i].snapshots[t] = kept


def _pass(blocks: RDD, descent: Descent) -> np.ndarray:
    """The gradient sums over all rows, by one Spark job."""
    shared = blocks.context.broadcast(cloudpickle.dumps(descent))
    try:
        sums = blocks.mapPartitions(lambda part: [cloudpickle.loads(shared.value).sums(part)])
        return added(sums, (descent.active().size, descent.weights.shape[1] + 1))
    finally:
        shared.destroy()


def added(arrays: RDD, shape: tuple[int, int]) -> np.ndarray:
    """The sum of one array of each task, on the driver if all are small and else by a tree of tasks."""
    if arrays.getNumPartitions() * shape[0] * shape[1] * 8 <= GATHERED_BYTES:
        return sum(arrays.collect(), np.zeros(shape))
    return arrays.treeReduce(np.add)


def _advance(design: DataFrame, descent: Descent, d: int, packed: RDD | None = None) -> None:
    """Take ``descent`` to the end of all its runs over the rows of ``design``, which may be ``packed`` already."""
    sparse = "indices" in design.columns
    own = None if packed is not None else (_sparse_blocks if sparse else packed_rows)(design, d).persist(StorageLevel.MEMORY_AND_DISK)
    rows = packed if own is None else own
    blocks = rows if sparse else rows.map(unpacked)
    try:
        while descent.active().size:
            descent.advance(_pass(blocks, descent))
    finally:
        if own is not None:
            own.unpersist()


def _copied_rows(design: DataFrame, d: int) -> list[tuple] | None:
    """All rows of ``design`` as NumPy blocks, equal ones once, or None if they exceed ``COPIED_BYTES``."""
    rows = collapsed(design).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return packed_rows(rows, d).map(unpacked).collect() if rows.count() * (d + 3) * 8 <= COPIED_BYTES else None
    finally:
        rows.unpersist()


def _train_apart(context, rows: list[tuple], runs: list[RunState], targets: list[set[int]], d: int) -> None:
    """Take all ``runs`` to their ends, a few in each task."""
    shared = context.broadcast(rows)
    tasks = -(-len(runs) // RUNS_PER_TASK)
    # Neighbours in a grid take about as long, so they go to different tasks.
    shares = [(i, cloudpickle.dumps(Descent(runs[i::tasks], targets[i::tasks], d))) for i in range(tasks)]

    def train(part):
        for i, share in part:
            descent = cloudpickle.loads(share)
            while descent.active().size:
                descent.advance(descent.sums(shared.value))
            yield i, descent.progress()

    try:
        for i, progress in context.parallelize(shares, tasks).mapPartitions(train).collect():
            keep(runs[i::tasks], *progress)
    finally:
        shared.destroy()


def fit_gradient_descent(
    df: DataFrame,
    features: list[str],
    label: str,
    specs: list[GradientDescent],
    cached: bool = False,
    state: dict[tuple, RunState] | None = None,
    packed: RDD | None = None,
) -> list[FitResult]:
    """Train every candidate in ``specs`` on ``df`` by full-batch gradient descent.

    The training rows are persisted once as NumPy blocks (memory, spilling to
    disk) and released afterwards. ``cached`` says that ``df`` already is the
    design table of ``prepare_design`` or ``prepare_sparse_design``. ``packed``
    holds its rows as ``packed_rows`` gives them, if the caller keeps them for more than this training.

    ``state`` (run key -> RunState) carries runs between calls on the same
    rows: a run that already passed a requested iteration count answers from
    its snapshot, and a shorter run is continued rather than restarted.
    """
    if not specs:
        return []
    d = len(features)
    state = {} if state is None else state
    results: dict[int, FitResult] = {}
    pending: dict[int, RunState] = {}
    targets: dict[int, set[int]] = {}
    owner: dict[int, int] = {}
    fresh: dict[tuple, RunState] = {}
    for i, spec in enumerate(specs):
        key = spec.run_key()
        run = state.get(key)
        done = run.result(spec) if run is not None else None
        if done is not None:
            results[i] = done
            continue
        if run is None or run.t > spec.num_iterations:
            # No run yet, or the run already went past this count without keeping it: start one.
            run = fresh.get(key) or RunState.start(spec, d)
            fresh[key] = run
            state.setdefault(key, run)
        pending[id(run)] = run
        targets.setdefault(id(run), set()).add(spec.num_iterations)
        owner[i] = id(run)
    if pending:
        runs = list(pending.values())
        ends = [targets[id(r)] for r in runs]
        design = df if cached else prepare_design(df, features, label)
        if len(runs) >= MANY_RUNS and "indices" not in design.columns and (rows := _copied_rows(design, d)) is not None:
            _train_apart(design.sparkSession.sparkContext, rows, runs, ends, d)
        else:
            descent = Descent(runs, ends, d)
            _advance(design, descent, d, packed)
            keep(runs, *descent.progress())
    for i, spec in enumerate(specs):
        if i not in results:
            run = pending[owner[i]]
            results[i] = run.result(spec) or FitResult(spec, run.weights.copy(), run.t)
    return [results[i] for i in range(len(specs))]


def lbfgs_model(
    df: DataFrame,
    features: list[str] | None,
    label: str,
    fit_intercept: bool = False,
    reg_param: float = 0.0,
    max_iter: int = 100,
    tol: float = 1e-6,
    vector_col: str | None = None,
):
    """Fit logistic regression by L-BFGS (Spark ML) and return the fitted model.

    Either ``features`` (numeric columns, assembled into a dense vector) or
    ``vector_col`` (an existing vector column, dense or sparse) is used. The
    model's ``transform`` predicts 1.0 when the probability is above 0.5,
    that is when the margin is above 0.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    if vector_col is None:
        assembler = VectorAssembler(inputCols=list(features), outputCol="__features")
        data = assembler.transform(df.select(F.col(label).cast("double").alias("__label"), *features))
        vector_col = "__features"
    else:
        data = df.select(F.col(label).cast("double").alias("__label"), F.col(vector_col))
    lr = LogisticRegression(
        featuresCol=vector_col,
        labelCol="__label",
        family="binomial",
        fitIntercept=fit_intercept,
        regParam=reg_param,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
    )
    return lr.fit(data)


def fit_lbfgs(
    df: DataFrame,
    features: list[str] | None,
    label: str,
    fit_intercept: bool = False,
    reg_param: float = 0.0,
    max_iter: int = 100,
    tol: float = 1e-6,
    vector_col: str | None = None,
) -> tuple[np.ndarray, float]:
    """Logistic regression by L-BFGS; returns (weights, intercept). See ``lbfgs_model``."""
    model = lbfgs_model(df, features, label, fit_intercept, reg_param, max_iter, tol, vector_col)
    return np.array(model.coefficients.toArray(), dtype=float), float(model.intercept)


def margin_expr(features: list[str], weights, intercept: float = 0.0) -> Column:
    """w.x + intercept as one expression over the feature columns."""
    terms = [F.col(f).cast("double") * F.lit(float(w)) for f, w in zip(features, weights)]
    total = terms[0] if terms else F.lit(0.0)
    for term in terms[1:]:
        total = total + term
    if intercept:
        total = total + F.lit(float(intercept))
    return total


def score(df: DataFrame, features: list[str], weights, intercept: float = 0.0) -> DataFrame:
    """Add ``margin`` (w.x + b) and ``prediction`` (1.0 when the margin is above 0, else 0.0)."""
    scored = df.withColumn("margin", margin_expr(features, weights, intercept))
    return scored.withColumn("prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def weights_frame(spark, features: list[str], weights, intercept: float | None = None) -> DataFrame:
    """One row per feature position: (position, feature, weight[, intercept])."""
    rows = [(j, f, float(w)) for j, (f, w) in enumerate(zip(features, weights))]
    schema = "position int, feature string, weight double"
    out = spark.createDataFrame(rows, schema)
    if intercept is not None:
        out = out.withColumn("intercept", F.lit(float(intercept)))
    return out


def candidate_cell_counts(design: DataFrame | RDD, weights: np.ndarray, parts: list[tuple[int, ...]] | None = None) -> np.ndarray:
    """Count (label, prediction) cells of every candidate in one pass over a design table or its ``packed_rows``.

    ``weights`` is K x d. Returns K x 4 counts in the order tn, fp, fn, tp,
    with prediction 1.0 when w.x > 0. Each task counts its rows for all
    candidates, and these counts are added up. ``parts`` limits
    each candidate to rows of some parts.
    """
    w_all = np.atleast_2d(np.asarray(weights, dtype=float))
    k, d = w_all.shape
    block_rows = max(1024, BLOCK_CELLS // max(k, 1))

    def count(blocks):
        cells = np.zeros((4, k))
        for x_all, y_all, part_all, copies_all in blocks:
            for part in np.unique(part_all):
                rows = np.flatnonzero(part_all == part)
                own = np.array([parts is None or part in parts[i] for i in range(k)])
                for start in range(0, len(rows), block_rows):
                    at = rows[start : start + block_rows]
                    sides = np.vstack([(y_all[at] == label) * copies_all[at] for label in (0.0, 1.0)])
                    positive = sides @ ((x_all[at] @ w_all.T) > 0.0)
                    fp, tp = positive * own
                    n0, n1 = sides.sum(axis=1)
                    cells += np.vstack([n0 * own - fp, fp, n1 * own - tp, tp])
        yield cells

    packed = packed_rows(design, d) if isinstance(design, DataFrame) else design
    return added(packed.map(unpacked).mapPartitions(count), (4, k)).T.astype(np.int64)
