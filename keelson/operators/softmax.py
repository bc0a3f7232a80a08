"""Multinomial logistic regression: a weight vector and an intercept for each class.

The training rows are the compact blocks of ``linear.packed_rows``, whose label is
the number of the class. Every evaluation of the loss is one pass over them, in
which each task adds up the loss and its slope with one matrix product per block.
The weights themselves are few and are improved on the driver by L-BFGS.

Features that rise and fall together make this slow. Its first guess of the loss's
curvature is therefore the exact one at the start, without what links the classes,
which needs the correlations of the features only once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
from pyspark import RDD, cloudpickle

from keelson.operators.linear import BLOCK_CELLS, added, unpacked

# Executors run the functions below without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Steps that the guess of the curvature is learned from, and over which the loss must still fall.
MEMORY = 10


def class_sums(x: np.ndarray, y: np.ndarray, origin: np.ndarray, classes: int) -> np.ndarray:
    """For each class the sums of its rows' features, less ``origin``, and the number of its rows."""
    return np.eye(classes)[y].T @ np.column_stack([x - origin, np.ones(len(y))])


def loss_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
    """The slope of the summed loss for the weights and the intercept of each class, and the loss itself in a last row."""
    k, d = weights.shape
    out, own = np.zeros((k + 1, d + 1)), np.arange(len(y))
    # A line for each class.
    p = weights @ x.T + intercepts[:, None]
    p -= p.max(axis=0)
    out[k, d] = -p[y, own].sum()
    np.exp(p, out=p)
    total = p.sum(axis=0)
    out[k, d] += np.log(total).sum()
    p /= total
    p[y, own] -= 1.0
    out[:k, :d], out[:k, d] = p @ x, p.sum(axis=1)
    return out


def summed(rows: RDD, shape: tuple[int, int], classes: int, term: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``term`` (features, class numbers) over all rows, taken a few rows at a time, by one Spark job."""
    at_once = max(1, BLOCK_CELLS // max(classes, shape[1]))

    def of_task(blocks):
        total = np.zeros(shape)
        for x, y, _, _ in blocks:
            for start in range(0, len(y), at_once):
                total += term(x[start : start + at_once], y[start : start + at_once].astype(np.int64))
        yield total

    return added(rows.map(unpacked).mapPartitions(of_task), shape)


def fit_softmax(rows: RDD, d: int, classes: int, reg_param: float, max_iterations: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """(weights, intercepts) of ``classes`` classes, each of which occurs in ``rows``, on features as they are.

    They minimize the mean negative log likelihood plus half of ``reg_param`` times the squared weights of the
    features scaled by their sample standard deviation. A constant feature has weight 0. The search ends
    when ``MEMORY`` steps lower the loss by less than ``tolerance`` times the first loss.
    """
    if classes < 2:
        return np.zeros((classes, d)), np.zeros(classes)
    # Sums of distances to one of the rows are exactly 0 for a constant feature.
    origin = rows.map(unpacked).map(lambda block: block[0][0].copy()).first()
    sums = summed(rows, (classes, d + 1), classes, lambda x, y: class_sums(x, y, origin, classes))
    counts, n = sums[:, d], sums[:, d].sum()
    mean = origin + sums[:, :d].sum(axis=0) / n
    products = summed(rows, (d, d), classes, lambda x, y: (x - mean).T @ (x - mean))
    deviation = np.sqrt(np.diag(products) / max(n - 1, 1))
    factors = np.divide(1.0, deviation, out=np.zeros(d), where=deviation > 0)
    spread, axes = np.linalg.eigh(products * np.outer(factors, factors) / n)
    shares = (counts / n * (1 - counts / n))[:, None]
    curvature = shares * np.maximum(spread, 0.0) + max(reg_param, 1e-9)

    def plain(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = point[:, :d] * factors
        return weights, point[:, d] - weights @ mean

    def loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercepts = plain(point)
        found = summed(rows, (classes + 1, d + 1), classes, lambda x, y: loss_sums(x, y, weights, intercepts)) / n
        slope = found[:classes]
        slope[:, :d] = (slope[:, :d] - np.outer(slope[:, d], mean)) * factors + reg_param * point[:, :d]
        return found[classes, d] + reg_param / 2 * (point[:, :d] ** 2).sum(), slope

    def flattened(slope: np.ndarray) -> np.ndarray:
        return np.column_stack([(slope[:, :d] @ axes / curvature) @ axes.T, slope[:, d:] / shares])

    start = np.column_stack([np.zeros((classes, d)), np.log(counts / n)])
    return plain(lbfgs(loss, flattened, start, max_iterations, tolerance))


def lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], flattened: Callable[[np.ndarray], np.ndarray], point: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """The lowest point of a convex ``loss``, which gives its value and slope; ``flattened`` divides a slope by a first guess of the curvature."""
    value, slope = loss(point)
    values, steps = [value], []
    for _ in range(max_iterations):
        way, used = slope.copy(), []
        for step, change in reversed(steps):
            used.append((step * way).sum() / (step * change).sum())
            way -= used[-1] * change
        way = flattened(way)
        if steps:
            step, change = steps[-1]
            way *= (step * change).sum() / (change * flattened(change)).sum()
        for (step, change), share in zip(steps, reversed(used), strict=True):
            way += (share - (change * way).sum() / (step * change).sum()) * step
        descent, length = (way * slope).sum(), 1.0
        while True:
            new = point - length * way
            new_value, new_slope = loss(new)
            if new_value <= value - 1e-4 * length * descent:
                break
            if length * descent <= 1e-15 * max(abs(value), 1e-300) or length < 1e-12:
                return point
            # The lowest point of the parabola through what is known, within bounds.
            length *= float(np.clip(length * descent / (2 * (new_value - value + length * descent)), 0.1, 0.5))
        step, change = new - point, new_slope - slope
        if (step * change).sum() > 0:
            steps = [*steps, (step, change)][-MEMORY:]
        point, value, slope = new, new_value, new_slope
        values.append(value)
        if len(values) > MEMORY and values[-MEMORY - 1] - value <= tolerance * values[0]:
            break
    return point
