"""Exceptions raised for expected job failures."""


class TrendstarError(Exception):
    """Base class for all input and configuration errors raised by this library."""


class MissingInputError(TrendstarError):
    """A required input directory, file or catalog table does not exist."""


class SchemaMismatchError(TrendstarError):
    """A table's columns or types do not match the declared schema."""


class ConstraintError(TrendstarError):
    """Rows to be loaded into the warehouse contain nulls or duplicate primary keys."""


class LoadError(TrendstarError):
    """A warehouse table could not be loaded with exactly the source rows."""


class SettingError(TrendstarError):
    """A setting is missing or invalid for the job."""
