"""Thresholds shared by quality gates, monitors and model promotion."""

from dataclasses import dataclass, fields
from pathlib import Path


@dataclass(frozen=True)
class Policy:
    """Thresholds for model quality, input quality and drift, validated on creation."""

    decision_threshold: float = 0.5
    minimum_roc_auc: float = 0.65
    minimum_recall: float = 0.25
    maximum_invalid_input_rate: float = 0.01
    maximum_auc_drop: float = 0.05
    maximum_recall_drop: float = 0.10
    psi_warning: float = 0.10
    psi_critical: float = 0.25

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not name.startswith("psi_") and not 0 <= value <= 1:
                raise ValueError(f"{name} is {value}, outside [0, 1]")
        if not 0 <= self.psi_warning < self.psi_critical:
            raise ValueError("drift limits need 0 <= psi_warning < psi_critical")

    @classmethod
    def from_file(cls, path: str) -> "Policy":
        """Load thresholds from a YAML or JSON file, at the top level or in sections of any name.

        Unknown keys inside a section raise ``ValueError``, so typos there are not silently ignored.
        """
        import yaml

        config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        if not isinstance(config, dict):
            raise ValueError(f"{path} does not hold a mapping of limits")
        known_keys = {field.name for field in fields(cls)}
        thresholds = {key: value for key, value in config.items() if key in known_keys}
        for section in config.values():
            if isinstance(section, dict):
                thresholds |= section
        if unknown_keys := sorted(thresholds.keys() - known_keys):
            raise ValueError(f"{path} names unknown limits: {', '.join(unknown_keys)}")
        return cls(**{key: float(value) for key, value in thresholds.items()})


DEFAULT_POLICY = Policy()
