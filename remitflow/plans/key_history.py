"""Track which key encrypts a store's member IDs. Only key fingerprints are persisted."""

from remitflow.errors import EncryptionKeyError
from remitflow.filesystem import Folder
from remitflow.operators.privacy import fingerprint

_FOLDER = "keys"


class KeyHistory:
    """A log of numbered marker files. The latest identifies the current key, or both keys during a rotation."""

    def __init__(self, store: Folder):
        self._store = store

    def is_at(self, *keys: bytes) -> bool:
        """Return whether the latest marker matches exactly these keys."""
        latest_marker = max(self._store.names(_FOLDER), default="")
        return latest_marker.split("-")[1:] == list(map(fingerprint, keys))

    def move_to(self, *keys: bytes) -> None:
        """Write a marker for these keys, unless the latest marker already matches them."""
        if not self.is_at(*keys):
            sequence_no = f"{len(self._store.names(_FOLDER)):06d}"
            self._store.touch(
                f"{_FOLDER}/" + "-".join([sequence_no, *map(fingerprint, keys)])
            )

    def require(self, key: bytes | None) -> None:
        """Raise `EncryptionKeyError` unless the store is encrypted with `key`, or is unencrypted if `key` is None.

        An empty store adopts the given key.
        """
        keys = [] if key is None else [key]
        if not self._store.names():
            self.move_to(*keys)
        if not self.is_at(*keys):
            raise EncryptionKeyError(
                f"{self._store.path} is not under the given key, or a rotation of its key is unfinished"
            )
