"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI for PyArrow, which Python tasks use to access files."""
    return encode_as_uri(qualify_path(spark, path))


def encode_as_uri(qualified_path: str) -> str:
    """Percent-encode a qualified Hadoop path, which may contain any character, as a URI."""
    return quote(qualified_path, safe=":/@")


def is_arrow_accessible(spark: SparkSession, path: str) -> bool:
    """Return whether PyArrow can resolve a file system for the path."""
    try:
        pyarrow.fs.FileSystem.from_uri(to_arrow_uri(spark, path))
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a directory or a missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def total_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield directory entry names, skipping those Spark treats as hidden. A file yields its own name."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.exists(hadoop_path):
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        yield from (name for name in names if not name.startswith(("_", ".")))


def first_file(spark: SparkSession, path: str) -> str:
    """Return any non-hidden file under ``path``, or ``path`` itself for a file, glob or empty directory."""
    while file_size(spark, path) is None and (
        name := next(children(spark, path), None)
    ):
        path = f"{path}/{name}"
    return path


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class OwnedPath:
    """A file or directory created by this run. These are the only paths this module can delete."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def remove(self) -> None:
        """Delete the path recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def unused_path(spark: SparkSession, parent_dir: str, prefix: str) -> OwnedPath:
    """Return a unique path under ``parent_dir`` for the caller to write to."""
    return OwnedPath(spark, f"{parent_dir}/{prefix}-{uuid.uuid4().hex}")


def create_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> OwnedPath | None:
    """Call ``write_fn`` on a hidden staging path, then rename the result to ``path``.

    Readers never see partial output. If ``path`` already exists, nothing is written and None is
    returned, which makes retries idempotent.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return None
    staging_path = unused_path(spark, path.rpartition("/")[0], "_pending").path
    write_fn(staging_path)
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")
    return OwnedPath(spark, path)


def add_run(spark: SparkSession, output: str, write_fn: Callable[[str], None]) -> str:
    """Atomically write the next ``output/run=<number>`` with ``write_fn``, preserving earlier runs."""
    run_dir = f"{output}/run={_last_run_number(spark, output) + 1}"
    create_once(spark, run_dir, write_fn)
    return run_dir


def latest_run_folder(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest run committed by ``add_run``."""
    return f"{output}/run={_last_run_number(spark, output)}"


def _last_run_number(spark: SparkSession, output: str) -> int:
    return max(
        (int(name[4:]) for name in children(spark, output) if name.startswith("run=")),
        default=0,
    )
