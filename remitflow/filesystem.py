"""Directory operations on the file system resolved from a path and the session's Hadoop configuration."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet. It does not read or write table rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._locate().getFileSystem(self._settings)

    def _locate(self, name: str = ""):
        return self._hadoop.Path(f"{self.path}/{name}" if name else self.path)

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._system.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._system.isFile(self._locate())

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(
            self._system.listStatus(self._locate(subfolder))
        )
        return sorted(path.getName() for path in paths)

    def touch(self, name: str) -> None:
        """Create an empty marker file and any missing parent folders."""
        self._system.createNewFile(self._locate(name))

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, creating any missing parent folders."""
        with closing(self._system.create(self._locate(name))) as stream:
            stream.write(content)

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._system.makeQualified(self._locate(name)).toUri().toString()

    def move_in(self, source: str, name: str) -> None:
        """Move the file `source` to `name` in this folder, overwriting any existing file."""
        target = self._locate(name)
        self._system.mkdirs(target.getParent())
        if not self.exists(name) and self._system.rename(
            self._hadoop.Path(source), target
        ):
            return
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(self._hadoop.Path(source), target, options)


class StagingFolder(Folder):
    """A new, uniquely named folder for staged output. This is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def publish(self, parent: Folder, name: str, part: str = "") -> None:
        """Move this folder, or its subfolder `part`, to a new subfolder `name` of an existing `parent` in one rename."""
        if parent.exists(name) or not self._system.rename(
            self._locate(part), parent._locate(name)
        ):
            raise FileExistsError(f"{parent.path}/{name}")

    def discard(self) -> None:
        """Delete the staging folder and its contents."""
        self._system.delete(self._locate(), True)
