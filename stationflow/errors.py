"""Exceptions for job failures that users can act on."""


class StationflowError(Exception):
    """Base class for all errors that the library raises explicitly."""


class SetupError(StationflowError):
    """A job or its Spark session is missing required configuration."""


class MissingDataError(StationflowError):
    """An input directory or table is missing or has no data to process."""


class BadKeyError(StationflowError):
    """A table being loaded into the warehouse has null or duplicate keys."""


class WriteConflictError(StationflowError):
    """A write was rejected because it would have overwritten rows that the job had not read."""


class ConvergenceError(StationflowError):
    """An iterative fit stalled before converging. No result is returned."""
