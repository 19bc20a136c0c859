"""Small-file I/O and directory listing for any file system that Spark supports."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._entry("")).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Check whether the entry exists, or the directory itself if no name is given."""
        return self._fs.exists(self._entry(name))

    def is_folder(self, name: str) -> bool:
        """Check whether the entry exists and is a directory."""
        return self._fs.isDirectory(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists(subfolder):
            return []
        statuses = self._fs.listStatus(self._entry(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def count(self, subfolder: str) -> int:
        """Count the entries in a subdirectory without transferring the listing to Python."""
        return (
            len(self._fs.listStatus(self._entry(subfolder)))
            if self.exists(subfolder)
            else 0
        )

    def walk(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and modification time (epoch ms)."""
        prefix = self.qualified_path() + "/"
        statuses = self._fs.listFiles(self._entry(""), True)
        while statuses.hasNext():
            status = statuses.next()
            relative_path = status.getPath().toString().removeprefix(prefix)
            yield relative_path, status.getLen(), status.getModificationTime()

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy a file to another directory, which may be on a different file system."""
        copy_file = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        source = self._fs, self._entry(name)
        copy_file(
            *source, target._fs, target._entry(new_name), False, self._fs.getConf()
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._fs.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a file, raising ``FileExistsError`` if it already exists.

        On object stores the existence check and the rename are separate operations, so a race
        between concurrent writers can go undetected.
        """
        temp_name = f".draft-{uuid.uuid4().hex}"
        target = self._entry(name)
        self.write_text(temp_name, text)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._entry(temp_name), target
        ):
            raise FileExistsError(
                f"Another writer has just created {self.child(name)}."
            )

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories created by the current run."""
        self._fs.delete(self._entry(""), True)

    def _entry(self, name: str):
        return self._path_class(self.child(name))
