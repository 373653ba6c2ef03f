"""The three error kinds raised by the library."""


class ConfigError(ValueError):
    """A job or operator was configured inconsistently (unknown column, bad spec, no start date)."""


class SchemaMismatchError(ValueError):
    """Data does not have the columns or types the target declares."""


class DataValidationError(ValueError):
    """Data broke a declared rule (NULL key, duplicate key, unparseable value)."""
