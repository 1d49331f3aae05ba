"""Exceptions that callers or schedulers are expected to handle."""


class JobRefused(RuntimeError):
    """A job was aborted to avoid publishing incorrect results."""


class ConstraintViolationError(JobRefused):
    """Rows violate the target table's constraints or schema."""


class DeliveryError(JobRefused):
    """Messages were lost or added between a producer and a consumer."""


class IncompleteErasureError(JobRefused):
    """A cleaned table still contains rows for an erased customer."""


class RegistryError(JobRefused):
    """A model version is missing, modified or already registered."""


class InvalidTrainingDataError(JobRefused):
    """The training data is missing a class or contains labels other than 0 and 1."""
