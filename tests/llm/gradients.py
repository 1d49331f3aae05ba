"""Gradient checking with finite differences."""

from collections.abc import Callable

import numpy as np
import pytest


def assert_gradient(
    loss_fn: Callable[[], float], param: np.ndarray, gradient: np.ndarray
) -> None:
    """Assert that ``gradient`` matches a central finite difference along a random direction.

    ``loss_fn`` must read ``param``, which is perturbed in place and then restored.
    """
    step = 1e-6 * np.random.default_rng(0).normal(size=param.shape)
    param += step
    loss_plus = loss_fn()
    param -= 2 * step
    loss_minus = loss_fn()
    param += step
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient * step).sum(), rel=1e-4
    )
