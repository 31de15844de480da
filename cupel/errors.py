"""Exceptions raised by cupel jobs."""


class CupelError(Exception):
    """Base class for all exceptions defined by this library."""


class SettingError(CupelError):
    """A setting is missing, out of range or conflicts with another setting."""


class SchemaError(CupelError):
    """An input is missing a column or has a column of an incompatible type."""


class SpecError(CupelError):
    """A cleansing spec is malformed or incompatible with its table."""


class MissingTableError(CupelError):
    """A table or model was read before any version of it was published."""


class TableBusyError(CupelError):
    """Another run is writing to the same target."""


class LoadCheckError(CupelError):
    """The size of a load does not match the expected size."""


class SourceChangedError(CupelError):
    """A database table kept changing during reads, so no consistent snapshot could be taken."""


class ConvergenceError(CupelError):
    """An iterative algorithm did not converge within the maximum number of iterations."""


class CommandError(CupelError):
    """A command run in a subprocess failed."""


class IncompleteErasureError(CupelError):
    """Erased rows were deleted from the tables but remain in the directories of older versions."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"the erasure is incomplete until these are deleted: {', '.join(folders)}"
        )
        self.folders = folders
