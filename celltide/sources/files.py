"""File listing and small-file I/O on any file system available through the session's Hadoop configuration."""

import os
import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from celltide.functions.basics import ColumnOrName


class FileInfo(NamedTuple):
    """Metadata for a file or folder in a listing."""

    path: str
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def input_file_path() -> Column:
    """Return the path of each row's source file, URL-decoded to match the paths in file listings."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def to_arrow_uri(path: ColumnOrName) -> Column:
    """Convert a qualified path to a URI that `pyarrow.fs` can open, for tasks that process whole files."""
    uri = F.url_encode(F.regexp_replace(path, "^s3a:", "s3:"))
    for escaped, replacement in {
        "+": "%20",
        "%2F": "/",
        "%3A": ":",
        "%40": "@",
    }.items():
        uri = F.replace(uri, F.lit(escaped), F.lit(replacement))
    return uri


def list_matching(
    spark: SparkSession, pattern: str, files_only: bool = False
) -> list[FileInfo]:
    """List the entries that match a glob, sorted by path. Return an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in fs.globStatus(hadoop_path) or []
        if not files_only or status.isFile()
    ]


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file, or return False if it exists. Only one concurrent writer succeeds."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    write_bytes(spark, temp_path.toString(), text.encode())
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(target_path) and fs.rename(temp_path, target_path)
        # An HDFS rename fails if the target exists, but a POSIX rename overwrites it. A hard link fails instead.
        os.link(
            *(
                fs.makeQualified(hadoop_path).toUri().getPath()
                for hadoop_path in (temp_path, target_path)
            )
        )
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(temp_path, False)


class ManagedFolder:
    """A folder with a unique random name. These are the only folders that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def discard(self) -> None:
        """Delete the folder and its contents."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
