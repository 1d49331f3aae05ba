"""Definitions of the 26 versioned features shared by training, scoring and monitoring."""

import math
from collections.abc import Callable

from riskloom.functions.sql import array, double, quoted, string_array
from riskloom.functions.times import utc_hour
from riskloom.schema import COUNTRIES, CURRENCIES, MERCHANT_CATEGORIES

FEATURE_SCHEMA_VERSION = "transaction-risk-v1"


def _cyclical_hour_encoding(trig_fn: Callable[[float], float]) -> str:
    """Build a lookup by UTC hour, rounded to 12 decimals so symmetric hours compare equal."""
    hourly_values = (
        double(round(trig_fn(math.tau * hour / 24), 12) + 0.0) for hour in range(24)
    )
    return f"get({array(hourly_values)}, {utc_hour('event_time')})"


def _one_hot(prefix: str, column: str, categories: tuple[str, ...]) -> dict[str, str]:
    return {
        f"{prefix}_{value}": f"IF({column} = {quoted(value)}, 1D, 0D)"
        for value in categories
    }


# SQL expression for each feature over a stored event or valid record, in the published order.
FEATURES = {
    "log_amount": "log1p(double(amount))",
    "device_trust_score": "device_trust_score",
    "account_age_years": "least(account_age_days / 365D, 20D)",
    "hour_sin": _cyclical_hour_encoding(math.sin),
    "hour_cos": _cyclical_hour_encoding(math.cos),
    "velocity_1h": "least(velocity_1h / 20D, 10D)",
    "distance_100km": "least(distance_km / 100D, 100D)",
    "chargeback_history": "least(double(chargeback_history), 20D)",
    "is_new_device": "IF(is_new_device, 1D, 0D)",
    **_one_hot("merchant", "merchant_category", MERCHANT_CATEGORIES),
    **_one_hot("country", "country", COUNTRIES),
    **_one_hot("currency", "currency", CURRENCIES),
}
FEATURE_NAMES = tuple(FEATURES)

# Indices of the numeric features and of the binary features derived from CATEGORICAL_FIELDS.
NUMERIC_FEATURE_INDICES = range(FEATURE_NAMES.index("is_new_device"))
BINARY_FEATURE_INDICES = range(NUMERIC_FEATURE_INDICES.stop, len(FEATURES))
CATEGORICAL_FIELDS = ("merchant_category", "country", "currency", "is_new_device")


def feature_name(feature_index: str) -> str:
    """Look up a feature name by its zero-based index."""
    return f"get({string_array(FEATURE_NAMES)}, {feature_index})"
