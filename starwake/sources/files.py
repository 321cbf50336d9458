"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join the path segments ``parts`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def require_location(location: str | None, purpose: str) -> str:
    """Reject an unset location before it is mistaken for the root or the working directory."""
    if location is None or not str(location).strip():
        raise ValueError(
            f"No location was given for {purpose}; pass a folder path or URI."
        )
    return str(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Decode a percent-encoded URI and qualify it with ``qualify_path``."""
    return qualify_path(spark, unquote(uri))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be moved to {new_path}.")


def reserve_table_path(spark: SparkSession, path: str) -> str:
    """Reserve a path for a table that the library writes, and return it.

    Spark's writer overwrites any existing data, so a non-empty path is rejected unless it was reserved earlier.
    This prevents a mistyped location from destroying unrelated data.
    """
    parent, _, name = path.rpartition("/")
    claims_folder = join(parent, "_claims")
    if name not in list_names(spark, claims_folder):
        if list_names(spark, path):
            raise FileExistsError(
                f"{path} holds data that starwake didn't write; choose another location."
            )
        touch(spark, join(claims_folder, name))
    return path


class ManagedFolder:
    """A folder created by this process. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join(parent, f"{prefix}-{uuid4().hex}")
        self._file_system, self._target = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._target)

    def remove(self, name: str = "") -> None:
        """Remove the folder, or just the entry ``name`` inside it."""
        self._file_system.delete(self._target.suffix(f"/{name}"), True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._target)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
