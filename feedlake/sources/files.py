"""Lightweight metadata operations on any file system supported by Spark's Hadoop configuration."""

from urllib.parse import quote, urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Operations never overwrite existing files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def has(self, relative_path: str) -> bool:
        """Return whether `relative_path` exists under this directory."""
        return self._fs.exists(self._path.suffix(f"/{relative_path}"))

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on paths that the caller created."""
        self._fs.delete(self._path, True)

    def names(self, suffix: str = "") -> list[str]:
        """Return sorted entry names ending in `suffix`, or `[]` if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if name.endswith(suffix))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str, temp_suffix: str) -> None:
        """Atomically create a small file by renaming a temporary file in the same directory."""
        temp_path = self._path.suffix(temp_suffix)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())


def resolve_arrow_file_system(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for use in Python tasks."""
    scheme = urlsplit(qualified_path).scheme
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    uri = (
        qualified_path.replace(scheme, "s3", 1)
        if scheme in ("s3a", "s3n")
        else qualified_path
    )
    return arrow_fs.FileSystem.from_uri(quote(uri, safe=":/@"))
