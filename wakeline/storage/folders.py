"""Directory operations on any Hadoop-compatible file system, for metadata and small marker files only."""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

_MAX_INT32 = 2**31 - 1


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A Hadoop file system directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._entry().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the directory itself if `name` is omitted."""
        return self._fs.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry is a regular file."""
        return self._fs.isFile(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        dir_path = self._entry(subdir)
        if not self._fs.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(dir_path)
        )

    def usage(self, name: str) -> tuple[int, int]:
        """Return the entry's recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._entry(name))
        return summary.getFileCount(), summary.getLength()

    def modified_at(self, name: str) -> datetime:
        """Return the file's modification time as a naive UTC datetime."""
        mtime_ms = self._fs.getFileStatus(self._entry(name)).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, UTC).replace(tzinfo=None)

    def absolute_path(self, name: str = "") -> str:
        """Return the entry's fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._entry(name)).toString()

    def url(self, name: str = "") -> str:
        """Return the URL-encoded absolute path, in the format of Spark's `_metadata.file_path`."""
        return self._path_class(self.absolute_path(name)).toUri().toString()

    def create(self, subdir: str = "") -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._entry(subdir))

    def move(self, name: str, target_folder: "Folder", new_name: str) -> None:
        """Move an entry to `new_name` in `target_folder`, failing if the destination exists."""
        destination = target_folder._entry(new_name)
        if self._fs.exists(destination):
            raise FileExistsError(f"{target_folder.path}/{new_name}")
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._entry(name), destination):
            raise OSError(
                f"cannot move {self.path}/{name} to {target_folder.path}/{new_name}"
            )

    def remove_own_file(self, name: str) -> None:
        """Delete a single file that the caller wrote during this run."""
        self._fs.delete(self._entry(name), False)

    def read_start(self, name: str, max_bytes: int) -> bytes:
        """Read up to `max_bytes` bytes from the start of a file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_marker(self, name: str) -> str | None:
        """Return the contents of a small marker file, or None if it does not exist."""
        return self.read_start(name, _MAX_INT32).decode() if self.exists(name) else None

    def write_marker(self, name: str, text: str) -> None:
        """Atomically create a small marker file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def _entry(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")


class TempFolder(Folder):
    """A uniquely named temporary directory created by this run. No other directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self.create()

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._entry(), True)

    def discard_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._fs.deleteOnExit(self._entry())
