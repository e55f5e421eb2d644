"""Helpers for small-file I/O and directory listings on any Hadoop-compatible file system."""

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI, as used in file metadata columns."""
    _, hadoop_path = _get_filesystem_and_path(spark, qualify_path(spark, path))
    return hadoop_path.toUri().toString()


def mounted_path(path: str) -> str | None:
    """Return the local path for a qualified ``file:`` path, or ``None`` for other schemes."""
    return path.removeprefix("file:") if path.startswith("file:") else None


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory. Fails if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or directory by path, modification time and size to detect changes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{modified_at}:{fs.getContentSummary(hadoop_path).getLength()}"


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of the file at a percent-encoded URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file. Fails if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
