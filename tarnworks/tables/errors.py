"""Exceptions for rejected table operations. A rejected operation leaves the table unchanged."""


class TableError(Exception):
    """Base class for all table operation errors."""


class NoSuchVersion(TableError):
    """The table or the requested version does not exist."""


class MissingData(TableError):
    """Some of a version's data files are missing, most likely because they were cleaned up as unused."""


class SchemaMismatch(TableError):
    """The data does not match the table's columns, types or partitioning."""


class ConcurrentWrite(TableError):
    """Another writer committed first. Retry the operation against the new version."""


class NameTaken(TableError):
    """A table or view with this name already exists in the SQL catalog."""
