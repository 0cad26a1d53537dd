"""Exceptions that abort a job before it publishes any output."""


class InputError(ValueError):
    """An input is missing required columns or data."""


class ConstraintError(ValueError):
    """A load would violate a primary key, unique, not-null or foreign key constraint."""
