"""The production risk model: a logistic regression on standardised features."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskloom.functions.features import FEATURES
from riskloom.functions.scores import logistic
from riskloom.functions.sql import double

ALGORITHM = "logistic-regression"
ARTIFACT_SCHEMA = (
    "weights array<double>, bias double, mean array<double>, scale array<double>"
)


@dataclass(frozen=True)
class LogisticModel:
    """Model parameters: a bias, plus a weight, mean and scale per feature in ``FEATURES`` order."""

    weights: Sequence[float]
    bias: float
    mean: Sequence[float]
    scale: Sequence[float]

    @classmethod
    def from_artifact(cls, artifact: str) -> "LogisticModel":
        """Deserialise a model from a JSON artifact."""
        params = json.loads(artifact)
        return cls(params["weights"], params["bias"], params["mean"], params["scale"])

    def to_artifact(self) -> str:
        """Serialise the model to the JSON artifact that is registered and checksummed."""
        return json.dumps(asdict(self), allow_nan=False)

    def contributions(self) -> list[str]:
        """Return a SQL expression for each feature's contribution to the logit."""
        terms = zip(FEATURES.values(), self.weights, self.mean, self.scale, strict=True)
        return [
            f"({x} - {double(mean)}) * {double(w / scale)}"
            for x, w, mean, scale in terms
        ]

    def score(self, records: DataFrame) -> DataFrame:
        """Add the unrounded ``risk_score`` to a batch or streaming DataFrame, without a shuffle."""
        score = logistic(double(self.bias), self.contributions())
        return records.selectExpr("*", f"{score} AS risk_score")


@dataclass(frozen=True)
class Champion:
    """A verified model version and the decision threshold set at its promotion."""

    name: str
    version: str
    threshold: float
    model: LogisticModel
