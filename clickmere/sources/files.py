"""Read and write small metadata files on any file system that Spark supports."""

from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Map Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a percent-encoded URI to a PyArrow file system and path for use in a task."""
    scheme, host, path, _, _ = urlsplit(uri)
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}://{host}{quote(unquote(path))}")


class FileStore:
    """Lists, reads and writes text files under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        apache = spark._jvm.org.apache
        hadoop_fs = apache.hadoop.fs
        self._path = hadoop_fs.Path
        self._paths_of = hadoop_fs.FileUtil.stat2Paths
        self._print_array = apache.commons.lang3.ArrayUtils.toString
        self._root = self._path(root)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def root_uri(self) -> str:
        """Return the fully qualified root URI, as it appears in file paths reported by Spark."""
        return self._system.makeQualified(self._root).toString()

    def encoded_uri(self) -> str:
        """Return the root URI, percent-encoded for ``resolve_arrow_location``."""
        return quote(self.root_uri(), safe=":/@")

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._path(self._root, name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the root's direct children that match a glob pattern."""
        matches = self._system.globStatus(self._path(self._root, pattern))
        # Serialize as "{path,path}" to fetch all paths in one Py4J call, not several per path.
        serialized = self._print_array(self._paths_of(matches))
        return sorted(
            entry[:-1] for entry in serialized.split(f"{self.root_uri()}/")[1:]
        )

    def make_folder(self, name: str) -> None:
        """Create a subdirectory."""
        self._system.mkdirs(self._path(self._root, name))
        self._made.add(name)

    def remove_folder(self, name: str) -> None:
        """Recursively delete a subdirectory, which must have been created by ``make_folder``."""
        self._made.remove(name)
        self._system.delete(self._path(self._root, name), True)

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._path(self._root, f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._unchecked_system().open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Create or overwrite a file with ``text``. Not atomic: a crash may leave it truncated."""
        stream = self._unchecked_system().create(self._path(self._root, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _unchecked_system(self) -> object:
        """Return the file system, bypassing local checksum files that a crash could leave stale."""
        is_local = self._system.getUri().getScheme() == "file"
        return self._system.getRawFileSystem() if is_local else self._system
