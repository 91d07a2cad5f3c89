"""Exceptions that abort a job."""


class RollbookError(Exception):
    """Base class for all errors explicitly raised by the library."""


class SchemaError(RollbookError):
    """An input is missing a declared column or has a column of the wrong type."""


class DataError(RollbookError):
    """The input is well formed, but its data prevents a correct result."""


class TableError(RollbookError):
    """A table cannot be read or published."""
