"""Exceptions for invalid user input and warnings issued during model fitting."""


class InputError(ValueError):
    """Raised when the input cannot be processed. The message describes the problem."""


class MissingColumnsError(InputError):
    """Raised when a table is missing required columns."""


class MalformedRecordError(InputError):
    """Raised when a CSV record is malformed. The message includes the file and line."""


class NotEnoughDataError(InputError):
    """Raised when there are too few years or labelled rows to fit a model."""


class ConvergenceWarning(UserWarning):
    """Issued when fitting hits a limit before converging, so the result may be inaccurate."""
