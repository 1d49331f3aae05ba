"""Brute-force, in-memory reference implementations for computing expected results."""

import hashlib
import hmac
import json
import math
from collections.abc import Sequence

import numpy as np

from riskloom.plans.catalog import load_reference_sql
from tests.comparing import run_sql
from tests.rows import read_table_rows


def compute_token(customer_id: str, secret: str) -> str:
    return (
        "psn_" + hmac.digest(secret.encode(), customer_id.encode(), "sha256").hex()[:24]
    )


def parse_strict_json_object(text: str) -> dict | None:
    """Parse a JSON object, or return None. ``parse_constant=int`` rejects NaN and Infinity."""
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def pairwise_auc(scores: Sequence, labels: Sequence[int]) -> float:
    """Compute ROC AUC by comparing every positive (fraud) example with every negative one."""
    positives = [score for score, label in zip(scores, labels, strict=True) if label]
    negatives = [
        score for score, label in zip(scores, labels, strict=True) if not label
    ]
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return sum(concordance) / len(concordance) if concordance else 0.5


def psi(reference: np.ndarray, current: np.ndarray, edges: Sequence[float]) -> float:
    inner_edges = sorted(set(edges))[1:-1]
    total = 0.0
    for low, high in zip(
        [-math.inf, *inner_edges], [*inner_edges, math.inf], strict=True
    ):
        p, q = (
            max(np.mean((low <= sample.round(9)) & (sample.round(9) < high)), 1e-6)
            for sample in (reference, current)
        )
        total += (q - p) * math.log(q / p)
    return total


def is_near_quantile(estimate: float, values: Sequence[float], q: float) -> bool:
    """Return whether ``estimate`` matches quantile ``q`` within a relative rank error of 0.001."""
    sorted_values = np.sort(values).round(9)
    n = len(values)
    min_rank = max(math.floor((q - 0.001) * n), 1)
    max_rank = min(math.ceil((q + 0.001) * n) + 1, n)
    return (
        sorted_values[min_rank - 1]
        <= np.round(estimate, 9)
        <= sorted_values[max_rank - 1]
    )


class ReferenceFeatureStore:
    """Reference features for the events in a data directory, computed with DuckDB."""

    def __init__(self, data_dir: str) -> None:
        table = run_sql(data_dir, load_reference_sql()["feature_matrix"]).sort_by(
            "transaction_id"
        )
        self.ids = np.array(table["transaction_id"].to_pylist())
        self.x = np.column_stack([column.to_numpy() for column in table.columns[1:-1]])
        self.labels = table["label"].to_numpy()
        events = read_table_rows(data_dir, "transaction_events")
        times_by_id = {event["transaction_id"]: event["event_time"] for event in events}
        self.times = np.array([times_by_id[key] for key in self.ids])
        digests = (hashlib.md5(f"42{key}".encode()).hexdigest() for key in self.ids)
        is_holdout = np.array(
            [int(digest[:8], 16) % 10_000 >= 8_000 for digest in digests]
        )
        self.train = ~np.isnan(self.labels) & ~is_holdout
        self.test = ~np.isnan(self.labels) & is_holdout

    def standardised(self, mask: np.ndarray) -> np.ndarray:
        """Standardise all rows using the mean and standard deviation of the rows in ``mask``."""
        std = self.x[mask].std(axis=0)
        return (self.x - self.x[mask].mean(axis=0)) / (std + (std < 1e-8))


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def predict_risk(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return logistic regression probabilities. The last coefficient is the intercept."""
    return (1 + np.tanh((add_intercept(x) @ coefficients).clip(-30, 30) / 2)) / 2


def fit_newton(
    x: np.ndarray, labels: np.ndarray, l2: float, row_weights=1.0
) -> np.ndarray:
    """Minimize mean weighted log loss plus ``l2 / 2 * ||weights||^2`` with Newton's method."""
    design = add_intercept(x)
    penalty = np.diag([l2] * x.shape[1] + [0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = predict_risk(x, coefficients)
        gradient = (
            design.T @ (row_weights * (p - labels)) / len(x) + penalty @ coefficients
        )
        hessian = (design.T * row_weights * p * (1 - p)) @ design / len(x) + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
