"""Exceptions raised by celltide jobs."""


class CelltideError(Exception):
    """Base class for all celltide errors."""


class ConfigError(CelltideError):
    """A setting is missing or invalid."""


class NoInputError(CelltideError):
    """A job's required input was not found."""


class DataQualityError(CelltideError):
    """Data failed a quality check required before it is used or published."""


class UnknownModelError(CelltideError):
    """The model catalogue has no usable model of the requested version."""


class UnknownCellError(CelltideError):
    """No data exists for the requested cell."""


class ConflictError(CelltideError):
    """A concurrent run published one of the same tables first; retry to resolve the conflict."""
