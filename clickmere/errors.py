"""User-correctable errors. The CLI reports them without a traceback."""


class ClickmereError(Exception):
    """Base class for all Clickmere errors."""


class MissingSettingError(ClickmereError, ValueError):
    """A setting required by a job is not configured."""


class TableNotFoundError(ClickmereError, FileNotFoundError):
    """A table, or the requested part of it, does not exist."""


class SchemaMismatchError(ClickmereError, ValueError):
    """The data being written does not match the table schema."""


class ConcurrentWriteError(ClickmereError):
    """A write was aborted because another writer modified the table concurrently."""


class UnknownModel(ClickmereError, LookupError):
    """The requested isolation forest is not in the model registry."""


class NoTrainingData(ClickmereError, ValueError):
    """No event has the features required to train the model."""
