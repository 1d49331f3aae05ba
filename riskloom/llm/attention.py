"""Forward and backward passes of a one-layer causal self-attention network over sliding windows.

A text is split into chunks of ``STRIDE`` tokens. A window spans two adjacent chunks and predicts
only the second, so each token is scored once, with at least one chunk of context. Positions are
encoded as a learned relative position bias. With a single head, the query and key matrices are
fused into ``match``, and the value and output matrices into ``value``.
"""

import math
from typing import NamedTuple

import numpy as np

from riskloom.llm.adam import Weights, random_matrix

STRIDE = 16
WINDOW = 2 * STRIDE
_RELATIVE_POSITIONS = STRIDE + np.arange(STRIDE)[:, None] - np.arange(WINDOW)
_CAUSAL_MASK = _RELATIVE_POSITIONS >= 0
# Logits are base 2. This limit keeps their exponentials, and sums of those, within float range.
_LOGIT_LIMIT = 50
_LOGITS_PER_BLOCK = 1 << 17
_CACHE_LINE = 64
# For u in [2.5, 3.5], (u**3 + a * u + b)**2 is proportional to 2**u, and near 2**14.
_CUBIC_A = np.array(24.79709, np.float32)
_CUBIC_B = np.array(48.04327, np.float32)
# Adding this rounds a float32 to an integer n and leaves n - 14 in the sum's low mantissa bits.
_ROUNDING_BIAS = np.array(1.5 * 2**23 - 14, np.float32)
_CENTRED_ROUNDING_BIAS = np.array(_ROUNDING_BIAS + 3)
_MANTISSA_BITS = np.array(23, np.uint32)


class Windows(NamedTuple):
    """A batch of consecutive chunks, one per row. ``inputs`` has an extra leading context chunk.

    ``opens`` marks chunks that start a text and so must not attend to the previous chunk. ``real``
    is the padding mask: 1 for a token and 0 for padding.
    """

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    opens: np.ndarray

    def part(self, start: int, count: int) -> "Windows":
        """Return a slice of up to ``count`` chunks, beginning at ``start``."""
        rows = slice(start, start + count)
        inputs = self.inputs[start : start + count + 1]
        return Windows(inputs, self.targets[rows], self.real[rows], self.opens[rows])


def initial_weights(
    rng: np.random.Generator, n_embeddings: int, embed_dim: int, n_classes: int
) -> Weights:
    """Initialise random weights, with a position bias that favours nearby tokens."""
    return {
        "embedding": random_matrix(rng, n_embeddings, embed_dim, inputs=4 * embed_dim),
        "match": random_matrix(rng, embed_dim, embed_dim, inputs=embed_dim * embed_dim),
        "distance": -np.log2(1 + np.arange(WINDOW, dtype=np.float32)),
        "value": random_matrix(rng, embed_dim, embed_dim, inputs=embed_dim),
        "expand": random_matrix(rng, embed_dim, 2 * embed_dim, inputs=embed_dim),
        "contract": random_matrix(rng, 2 * embed_dim, embed_dim, inputs=4 * embed_dim),
        "output": random_matrix(rng, embed_dim, n_classes, inputs=embed_dim),
    }


class ScratchBuffers:
    """Named buffers that are reused across passes so that they stay in the CPU cache."""

    def __init__(self, dtype: np.dtype) -> None:
        self._dtype, self._stores = dtype, {}

    def array(self, name: str, *shape: int) -> np.ndarray:
        """Return a cache-line-aligned array, invalidating the previous array with this name."""
        buffer = self._stores.get(name, b"")
        n_bytes = math.prod(shape) * self._dtype.itemsize
        if len(buffer) < n_bytes:
            buffer = np.empty(n_bytes + _CACHE_LINE, np.uint8)
            buffer = self._stores[name] = buffer[-buffer.ctypes.data % _CACHE_LINE :]
        return np.ndarray(shape, self._dtype, buffer)

    def product(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute ``left @ right`` into the named buffer."""
        return np.matmul(
            left, right, out=self.array(name, *left.shape[:-1], right.shape[-1])
        )


def _fast_exp2_float32(
    logits: np.ndarray, rounded: np.ndarray, temp: np.ndarray
) -> None:
    """Approximate ``2**logits`` in place, up to a constant factor.

    A squared cubic handles the fractional part; the integer part is added to the exponent bits.
    """
    np.add(logits, _ROUNDING_BIAS, out=rounded)
    logits -= np.subtract(rounded, _CENTRED_ROUNDING_BIAS, out=temp)
    np.multiply(logits, logits, out=temp)
    temp += _CUBIC_A
    logits *= temp
    logits += _CUBIC_B
    logits *= logits
    bits = logits.view(np.uint32)
    exponents = rounded.view(np.uint32)
    exponents <<= _MANTISSA_BITS
    bits += exponents


def _odds(logits: np.ndarray, scratch: ScratchBuffers) -> np.ndarray:
    """Convert logits in place to unnormalised probabilities, proportional to ``2**logits``.

    On most CPUs ``np.exp2`` is not vectorised and costs as much as all the matrix multiplications,
    so float32 input uses a vectorised approximation with a relative error below 3e-5.
    """
    flat = logits.ravel()
    if flat.max() > _LOGIT_LIMIT or flat.min() < -_LOGIT_LIMIT:
        flat.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=flat)
    if flat.dtype != np.float32:
        return np.exp2(logits, out=logits)
    rounded, temp = scratch.array("spare", 2, _LOGITS_PER_BLOCK)
    for start in range(0, len(flat), _LOGITS_PER_BLOCK):
        block = flat[start : start + _LOGITS_PER_BLOCK]
        _fast_exp2_float32(block, rounded[: len(block)], temp[: len(block)])
    return logits


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[-1], matrix.dtype)


def _reshape_to_chunks(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, STRIDE, rows.shape[1])


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, rows: np.ndarray
) -> None:
    """Apply ``np.add.at(table, row_indices, rows)`` by column, as it is only fast on 1-D arrays.

    Where possible, pairs of columns are processed together as complex numbers.
    """
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        rows = rows.view(complex_dtype)
    for target_column, source_column in zip(table.T, rows.T, strict=True):
        np.add.at(target_column, row_indices, source_column)


class AttentionPass:
    """A forward pass over a batch of windows. 2-D activations have one row per token.

    The activations are valid only until the next pass that uses the same ``scratch``.
    """

    def __init__(
        self, weights: Weights, windows: Windows, scratch: ScratchBuffers | None = None
    ) -> None:
        self._weights, self._windows = weights, windows
        self._scratch = scratch = scratch or ScratchBuffers(weights["embedding"].dtype)
        n_chunks = len(windows.targets)
        embed_dim = weights["embedding"].shape[1]
        embeddings = scratch.array("tokens", n_chunks + 1, STRIDE, embed_dim)
        weights["embedding"].take(windows.inputs, axis=0, out=embeddings, mode="clip")
        shape = (n_chunks, WINDOW, embed_dim)
        self._seen = np.ndarray(
            shape, embeddings.dtype, embeddings, strides=embeddings.strides
        )
        self._tokens = embeddings[1:].reshape(-1, embed_dim)
        self._queries = _reshape_to_chunks(
            scratch.product("queries", self._tokens, weights["match"])
        )
        self._affinity = _odds(
            scratch.product("affinity", self._queries, self._seen.mT), scratch
        )
        self._affinity *= (
            np.exp2(weights["distance"]).take(_RELATIVE_POSITIONS) * _CAUSAL_MASK
        )
        self._affinity[windows.opens, :, :STRIDE] = 0
        self._scale = 1 / _row_sums(self._affinity.reshape(-1, WINDOW))[:, None]
        self._context = scratch.product("context", self._affinity, self._seen).reshape(
            -1, embed_dim
        )
        self._context *= self._scale
        self._mixed = scratch.product("mixed", self._context, weights["value"])
        self._mixed += self._tokens
        self._hidden = scratch.product("hidden", self._mixed, weights["expand"])
        self._hidden.clip(0, np.inf, out=self._hidden)
        self._final = scratch.product("final", self._hidden, weights["contract"])
        self._final += self._mixed
        self._odds = _odds(
            scratch.product("odds", self._final, weights["output"]), scratch
        )
        self._totals = _row_sums(self._odds)
        self._hits = (
            np.arange(0, self._odds.size, self._odds.shape[1]) + windows.targets.ravel()
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each target's probability, or 0 for padding."""
        log_probs = np.log(self._odds.take(self._hits) / self._totals)
        return log_probs.reshape(-1, STRIDE) * self._windows.real

    def add_gradients(self, gradients: Weights) -> None:
        """Accumulate the gradients of the total negative log-likelihood into ``gradients``.

        The pass cannot be reused afterwards, as backpropagation overwrites activations that it no
        longer needs.
        """
        d_embeddings = self._through_attention(
            gradients, self._through_output(gradients)
        )
        _scatter_add_rows(
            gradients["embedding"], self._windows.inputs.ravel(), d_embeddings
        )

    def _through_output(self, gradients: Weights) -> np.ndarray:
        weights, d_logits = self._weights, self._odds
        d_logits.ravel()[self._hits] -= self._totals
        # d_logits omits this factor, which is cheaper to apply to the narrower matrices.
        factor = (math.log(2) * self._windows.real.ravel() / self._totals)[:, None]
        d_final = self._scratch.product("spare", d_logits, weights["output"].T)
        d_final *= factor
        self._final *= factor
        gradients["output"] += (d_logits.T @ self._final).T
        gradients["contract"] += self._hidden.T @ d_final
        relu_mask = self._hidden > 0
        d_hidden = np.matmul(d_final, weights["contract"].T, out=self._hidden)
        d_hidden *= relu_mask
        gradients["expand"] += (d_hidden.T @ self._mixed).T
        d_final += np.matmul(d_hidden, weights["expand"].T, out=self._mixed)
        return d_final

    def _through_attention(self, gradients: Weights, d_mixed: np.ndarray) -> np.ndarray:
        weights, scratch = self._weights, self._scratch
        gradients["value"] += self._context.T @ d_mixed
        d_context = np.matmul(d_mixed, weights["value"].T, out=self._mixed)
        d_context *= self._scale
        self._context *= d_context
        # d_scores omits the factor ln 2, which is likewise applied to the narrower matrices.
        d_scores = scratch.product(
            "hidden", _reshape_to_chunks(d_context), self._seen.mT
        )
        d_scores -= _row_sums(self._context).reshape(-1, STRIDE, 1)
        d_scores *= self._affinity
        d_position_bias = _row_sums(d_scores.reshape(len(d_scores), -1).T)
        np.add.at(
            gradients["distance"],
            _RELATIVE_POSITIONS.ravel(),
            math.log(2) * d_position_bias,
        )
        d_queries = scratch.product("final", d_scores, self._seen).reshape(
            self._tokens.shape
        )
        gradients["match"] += math.log(2) * (self._tokens.T @ d_queries)
        d_mixed += np.matmul(
            d_queries, math.log(2) * weights["match"].T, out=self._context
        )

        self._queries *= math.log(2)
        d_windows = scratch.product(
            "odds", self._affinity.mT, _reshape_to_chunks(d_context)
        )
        d_windows += scratch.product("affinity", d_scores.mT, self._queries)
        d_embeddings = scratch.array(
            "context", len(d_windows) + 1, STRIDE, d_windows.shape[2]
        )
        d_embeddings[0] = 0
        np.add(_reshape_to_chunks(d_mixed), d_windows[:, STRIDE:], out=d_embeddings[1:])
        d_embeddings[:-1] += d_windows[:, :STRIDE]
        return d_embeddings.reshape(-1, d_windows.shape[2])
