"""Exceptions for errors that users can fix, as opposed to library bugs."""


class LarderError(Exception):
    """Base class for user-facing errors. The CLI reports them without a stack trace."""


class ConfigError(LarderError, ValueError):
    """The configuration is missing, malformed, or incompatible with the input."""


class ModelError(LarderError, ValueError):
    """A model cannot be fitted on the input data, or a saved model is unusable."""


class TooManyRowsError(LarderError, ValueError):
    """A table that must fit in memory, such as a model's centres, exceeds its size limit."""


class MissingDataError(LarderError, FileNotFoundError):
    """An input is missing, or the upstream job that writes it has not finished yet."""


class RejectedBatchError(LarderError, ValueError):
    """The batch is incompatible with the target table, which was left unchanged."""


class ConcurrentWriteError(LarderError, RuntimeError):
    """Another job committed first; this job's write was not applied and can be retried."""
