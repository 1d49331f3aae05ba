"""Logistic regression by a fixed number of full-batch gradient descent steps, in a few passes.

Run sequentially, 600 steps take 600 passes over the data. Instead, the whole optimization path is
solved for at once by applying Newton's method across time (as in parareal integrators; Lions, Maday
and Turinici, 2001):

1. One pass evaluates the gradient at every point of an estimated path, and the Hessian at a few.
2. Gradient descent is replayed from those values alone, correcting each gradient by the Hessian
   times the displacement from the point where it was evaluated. This gives an improved path.

At a fixed point all corrections are zero, so the path matches sequential gradient descent at every
step. Each pass gains about three digits of accuracy, and early passes evaluate only a few points.
"""

from functools import partial

import numpy as np

from riskloom.model import LogisticModel
from riskloom.training.examples import TrainingSet, sigmoid
from riskloom.training.logistic import L2

STEPS = 600
LEARNING_RATE = 0.08

_CURVATURE_POINTS = 80
# Thresholds on the change in the path: below the first, evaluate all steps; below the second, stop.
_COARSE_TOLERANCE = 0.1
_CONVERGENCE_TOLERANCE = 1e-9
# Rows per chunk, sized so that their probabilities at all points fit in the CPU cache.
_CHUNK_ROWS = 128


def _compute_gradients_and_hessians(
    points: np.ndarray, curved: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return summed log-loss gradients at ``points`` followed by Hessians at ``points[curved]``."""
    dim = points.shape[1]
    gradients = np.zeros_like(points)
    hessians = np.zeros((len(curved), dim * dim))
    for start in range(0, len(labels), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        x = np.column_stack([features[chunk], np.ones(len(labels[chunk]))])
        probs = sigmoid(points @ x.T)
        gradients += (probs - labels[chunk]) @ x
        # The Hessian only affects the convergence rate, not the solution, so float32 is sufficient.
        x_f32 = x.astype(np.float32)
        probs_f32 = probs[curved].astype(np.float32)
        outer_products = np.einsum("ni,nj->nij", x_f32, x_f32).reshape(len(x), -1)
        hessians += (probs_f32 * (1 - probs_f32)) @ outer_products
    return np.concatenate([gradients.ravel(), hessians.ravel()])


def _interpolate_steps(
    values: np.ndarray, known_steps: np.ndarray, steps: int
) -> np.ndarray:
    """Linearly interpolate the rows of ``values``, sampled at ``known_steps``, to every step."""
    weights = [
        np.interp(np.arange(steps), known_steps, basis)
        for basis in np.eye(len(known_steps))
    ]
    return np.tensordot(np.transpose(weights), values, axes=1)


def _replay_descent(
    offsets: np.ndarray, hessians: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Return the descent path from zero for the loss gradients offsets[k] + hessians[k] @ x."""
    steps, dim = offsets.shape
    penalty = np.append(np.full(dim - 1, L2), 0)
    path = np.zeros((steps + 1, dim))
    for step, point in enumerate(path[:-1]):
        gradient = offsets[step] + hessians[step] @ point + penalty * point
        path[step + 1] = point - learning_rate * gradient
    return path


def fit_by_descent(
    data: TrainingSet, steps: int = STEPS, learning_rate: float = LEARNING_RATE
) -> LogisticModel:
    """Fit a model with exactly ``steps`` gradient steps from zero on the production objective."""
    dim = len(data.mean) + 1
    # The path curves most at the start, so sample the Hessian more densely there.
    knots = np.unique(np.geomspace(1, steps, _CURVATURE_POINTS).round().astype(int)) - 1
    eval_steps = knots
    path = np.zeros((steps + 1, dim))
    with data.in_memory(data.dealt()) as blocks:
        for _ in range(2 * steps + 1):
            knot_indices = np.searchsorted(eval_steps, knots)
            means = blocks.mean_of(
                partial(_compute_gradients_and_hessians, path[eval_steps], knot_indices)
            )
            gradients, hessians = np.split(means, [len(eval_steps) * dim])
            hessians = _interpolate_steps(hessians.reshape(-1, dim, dim), knots, steps)
            offsets = gradients.reshape(-1, dim) - np.einsum(
                "kij,kj->ki", hessians[eval_steps], path[eval_steps]
            )
            new_path = _replay_descent(
                _interpolate_steps(offsets, eval_steps, steps), hessians, learning_rate
            )
            max_delta, path = np.abs(new_path - path).max(), new_path
            if max_delta < _CONVERGENCE_TOLERANCE and len(eval_steps) == steps:
                *weights, bias = path[-1].tolist()
                return LogisticModel(weights, bias, data.mean, data.scale)
            if max_delta < _COARSE_TOLERANCE:
                eval_steps = np.arange(steps)
    raise ArithmeticError(
        f"the descent does not settle at a learning rate of {learning_rate}"
    )
