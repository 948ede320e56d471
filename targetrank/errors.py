"""Exceptions that jobs raise instead of returning unreliable results."""


class InvalidInput(ValueError):
    """The input cannot be used for the requested job."""


class NotConverged(RuntimeError):
    """An algorithm reached its iteration limit before meeting its convergence tolerance."""
