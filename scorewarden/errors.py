"""Exceptions that callers or schedulers are expected to handle."""


class ScorewardenError(Exception):
    """Base class for this library's exceptions."""


class ContractError(ScorewardenError):
    """Data or stored evidence violates a contract that a downstream step depends on."""


class MissingModelError(ScorewardenError):
    """A model is not in the registry, or can't be reconstructed from the stored data."""


class DataValidationError(ContractError):
    """The input data is unusable: it failed validation, is empty, or is missing a class."""
