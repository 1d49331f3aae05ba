"""Risk scores and threshold-based decisions."""

from collections.abc import Iterable

from riskloom.functions.sql import double
from riskloom.functions.times import utc_hour

LOGIT_LIMIT = 30.0
SCORE_DECIMALS = 6

# Intercept and per-signal coefficients of the rule-based baseline.
RULE_INTERCEPT = -4.2
RULE_COEFFICIENTS = {
    "log1p(double(amount))": 0.45,
    "1 - device_trust_score": 1.8,
    "is_new_device": 0.9,
    "velocity_1h": 0.22,
    "distance_km": 0.006,
    "chargeback_history": 0.75,
    "merchant_category IN ('gaming', 'electronics')": 0.55,
    f"{utc_hour('event_time')} < 5": 0.7,
    "account_age_days < 30": 0.5,
}


def logistic(bias: str, terms: Iterable[str]) -> str:
    """Compute the sigmoid of ``bias`` plus ``terms``, clipping the sum (NaN to the upper bound)."""
    logit = " + ".join([bias, *terms])
    clipped = f"greatest(least({logit}, {double(LOGIT_LIMIT)}), {double(-LOGIT_LIMIT)})"
    return f"1D / (1D + exp(-{clipped}))"


def rule_score() -> str:
    """Compute the rule-based baseline score, which needs no training."""
    terms = (
        f"{double(weight)} * double({signal})"
        for signal, weight in RULE_COEFFICIENTS.items()
    )
    return logistic(double(RULE_INTERCEPT), terms)


def decision(score: str, threshold: str) -> str:
    """Return 'review' at or above the threshold, 'approve' below it, or null for a null score."""
    return f"CASE {score} >= {threshold} WHEN true THEN 'review' WHEN false THEN 'approve' END"
