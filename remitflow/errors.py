"""Exceptions that abort a job."""


class RemitflowError(Exception):
    """Base class for all exceptions defined by this library."""


class SchemaMismatchError(RemitflowError):
    """A declared column is missing from an input table or has a type that cannot be cast safely."""


class DuplicateKeyError(RemitflowError):
    """A key that must be unique, such as a claim in a batch, is duplicated."""


class ControlMismatchError(RemitflowError):
    """A bank file does not match its own control records or the recorded payments."""


class EncryptionKeyError(RemitflowError, ValueError):
    """An encryption key is malformed, is missing, or does not match the store's key."""


class BatchHeldError(RemitflowError):
    """The bank's cutoff has passed, so a priced batch is held until the next business day."""
