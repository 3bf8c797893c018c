"""Gaussian mixtures over many points in the plane."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.clustering import GaussianMixtureModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame

EPSILON = np.finfo(float).eps
# Fewer points than this do not repay a task of their own.
TASK_POINTS = 50_000


def _log_density(weight: float, mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """The weighted log density as coefficients of 1, x, y, x*x, x*y and y*y.  Directions in
    which a component has no width are left out, as in Spark's own mixtures."""
    values, axes = np.linalg.eigh(cov)
    wide = values > EPSILON * values.max() * len(values)
    if not wide.any():
        raise ValueError("a component of the mixture has no width in any direction")
    inverse = (axes[:, wide] / values[wide]) @ axes[:, wide].T
    level = np.log(max(weight, np.finfo(float).tiny)) - 0.5 * (len(mean) * np.log(2 * np.pi) + np.log(values[wide]).sum())
    pull = inverse @ mean
    return np.array([level - 0.5 * mean @ pull, *pull, -0.5 * inverse[0, 0], -inverse[0, 1], -0.5 * inverse[1, 1]])


def _expectation(batches: Iterator[pa.RecordBatch], densities: np.ndarray, centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What a task's points add to each mixture: per component the sums of 1, x, y, x*x, x*y and
    y*y by its share in them, and the log likelihood."""
    mixtures, k, terms = densities.shape
    sums, likelihood = np.zeros((mixtures * k, terms)), np.zeros(mixtures)
    for batch in batches:
        x, y = (batch.column(i).to_numpy(zero_copy_only=False) - centre[i] for i in range(2))
        powers = np.column_stack([np.ones_like(x), x, y, x * x, x * y, y * y])
        shares = (np.exp(powers @ densities.reshape(-1, terms).T) + EPSILON).reshape(len(x), mixtures, k)
        total = shares.sum(axis=2)
        likelihood += np.log(total).sum(axis=0)
        shares /= total[:, :, None]
        sums += shares.reshape(len(x), -1).T @ powers
    yield pa.RecordBatch.from_pydict({"sums": pa.array([np.append(sums.ravel(), likelihood)], pa.list_(pa.float64()))})


def _model(start: GaussianMixtureModel, weights, means, covs) -> GaussianMixtureModel:
    """A model with the columns and settings of ``start`` and other components."""
    sc = SparkContext.getOrCreate()
    gaussian = "org.apache.spark.ml.stat.distribution.MultivariateGaussian"
    parts = [JavaWrapper._new_java_obj(gaussian, _py2java(sc, DenseVector(m)), _py2java(sc, DenseMatrix(2, 2, c.ravel())))
             for m, c in zip(means, covs)]
    java = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.clustering.GaussianMixtureModel", start.uid,
        JavaWrapper._new_java_array([float(w) for w in weights], sc._gateway.jvm.double),
        JavaWrapper._new_java_array(parts, getattr(sc._gateway.jvm, gaussian)))
    return start._copyValues(GaussianMixtureModel(java))


def go_on(starts: list[GaussianMixtureModel], points: DataFrame, coords: list[str], max_iter: int, tol: float) -> list[GaussianMixtureModel]:
    """The mixtures that Spark's estimator would reach after ``max_iter`` iterations, from those
    that it has fitted to ``points`` in one.  ``coords`` are the columns of the two coordinates.

    The estimator handles every point and component by itself, which takes most of a long fit.
    Here blocks of points are handled together, and all mixtures in one pass.
    """
    weights = np.array([m.weights for m in starts])
    means = np.array([[g.mean.toArray() for g in m.gaussians] for m in starts])
    covs = np.array([[g.cov.toArray() for g in m.gaussians] for m in starts])
    likelihood = np.array([m.summary.logLikelihood for m in starts])
    # Powers of coordinates lose fewer digits when these are small.
    centre = (weights[0][:, None] * means[0]).sum(axis=0)
    means -= centre
    places = points.select(*coords).coalesce(points.count() // TASK_POINTS + 1)
    active, k = np.arange(len(starts)), weights.shape[1]
    for _ in range(1, max_iter):
        densities = np.array([[_log_density(*c) for c in zip(weights[i], means[i], covs[i])] for i in active])
        tasks = places.mapInArrow(partial(_expectation, densities=densities, centre=centre), "sums array<double>").collect()
        found = np.sum([t.sums for t in tasks], axis=0)
        sums, now = found[:-len(active)].reshape(len(active), k, -1), found[-len(active):]
        share = sums[:, :, 0]
        weights[active] = share / share.sum(axis=1, keepdims=True)
        means[active] = mean = sums[:, :, 1:3] / share[:, :, None]
        covs[active] = (sums[:, :, [3, 4, 4, 5]] / share[:, :, None]).reshape(len(active), k, 2, 2) - mean[..., :, None] * mean[..., None, :]
        moving = np.abs(now - likelihood[active]) > tol
        likelihood[active] = now
        active = active[moving]
        if not len(active):
            break
    return [_model(*parts) for parts in zip(starts, weights, means + centre, covs)]
