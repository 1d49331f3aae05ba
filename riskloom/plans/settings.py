"""Configuration for the named queries, other than the data directory."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from riskloom.functions.times import timestamp_literal
from riskloom.operators.features import DEFAULT_SEED, DEFAULT_TEST_RATIO
from riskloom.policy import DEFAULT_POLICY, Policy
from riskloom.schema import DEFAULT_MODEL_NAME


@dataclass(frozen=True)
class Settings:
    """Query settings: the current time, drift comparison periods, model and policy."""

    now: datetime
    reference_end: datetime
    current_start: datetime
    topic_retention: timedelta = timedelta(days=7)
    retention_days: int = 90
    model_name: str = DEFAULT_MODEL_NAME
    seed: int = DEFAULT_SEED
    test_ratio: float = DEFAULT_TEST_RATIO
    policy: Policy = DEFAULT_POLICY

    def in_reference(self, time_col: str) -> str:
        """Return a SQL predicate matching ``time_col`` values in the reference period."""
        return f"{time_col} < {timestamp_literal(self.reference_end)}"

    def since_reference(self, time_col: str) -> str:
        """Return a SQL predicate matching ``time_col`` values after the reference period."""
        return f"{time_col} >= {timestamp_literal(self.reference_end)}"


# The sample service ran from January to April 2026.
SAMPLE = Settings(
    now=datetime(2026, 5, 1, tzinfo=UTC),
    reference_end=datetime(2026, 3, 1, tzinfo=UTC),
    current_start=datetime(2026, 4, 1, tzinfo=UTC),
)
