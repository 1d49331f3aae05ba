"""SQL expressions that check quality and drift metrics against policy thresholds."""

from decimal import Decimal

from riskloom.functions.sql import (
    any_of,
    double,
    first_matching_label,
    matching_labels,
    string_array,
)
from riskloom.policy import Policy

STATUSES_BY_SEVERITY = ("stable", "warning", "critical")

# The exit code that tells a scheduler to stop: unhealthy input, a failed gate or critical drift.
EXIT_ABORTED = 2


def _gate_checks(roc_auc: str, recall: str, policy: Policy) -> dict[str, str]:
    return {
        "roc_auc": f"coalesce({roc_auc}, 0D) < {double(policy.minimum_roc_auc)}",
        "recall": f"coalesce({recall}, 0D) < {double(policy.minimum_recall)}",
    }


def gate_failures(roc_auc: str, recall: str, policy: Policy) -> str:
    """Return the names of metrics that fail the promotion gate, treating nulls as 0."""
    return matching_labels(_gate_checks(roc_auc, recall, policy))


def passes_gate(roc_auc: str, recall: str, policy: Policy) -> str:
    """Check whether both metrics meet the promotion thresholds."""
    return f"(NOT {any_of(_gate_checks(roc_auc, recall, policy).values())})"


def within_invalid_rate(invalid: str, total: str, policy: Policy) -> str:
    """Check the invalid row rate against its limit, using decimals so an exact match passes."""
    return f"{invalid} <= {Decimal(repr(policy.maximum_invalid_input_rate)):f}BD * ({total})"


def drift_status(psi: str, policy: Policy) -> str:
    """Map an unrounded population stability index (PSI) to a drift status."""
    thresholds = {"critical": policy.psi_critical, "warning": policy.psi_warning}
    return first_matching_label(
        {
            status: f"{psi} >= {double(threshold)}"
            for status, threshold in thresholds.items()
        },
        "stable",
    )


def performance_status(auc_drop: str, recall_drop: str, policy: Policy) -> str:
    """Map the drop in AUC and recall from training to production to a performance status."""
    return first_matching_label(
        {
            "critical": f"{auc_drop} >= {double(policy.maximum_auc_drop)}"
            f" OR {recall_drop} >= {double(policy.maximum_recall_drop)}",
            "warning": f"{auc_drop} > 0 OR {recall_drop} > 0",
        },
        "stable",
    )


def worst_status(status: str) -> str:
    """Aggregate to the most severe status in the group, or null if the group is empty."""
    severity_order = string_array(STATUSES_BY_SEVERITY)
    return f"get({severity_order}, int(max(array_position({severity_order}, {status}))) - 1)"
