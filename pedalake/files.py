"""Access to shared storage for the few things that DataFrame readers and writers can't do.

Job code goes through the session's Hadoop file systems. Tasks have no JVM handle and use Arrow's.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow.fs
from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on any file system that the Spark session can access."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def child_names(self) -> list[str]:
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def date_children_by_name(self) -> None:
        """Set the modification times of this folder's files so that file streams process them in name order."""
        for index, name in enumerate(sorted(self.child_names()), start=1):
            child = self._path.suffix(f"/{name}")
            mtime_ms = 1000 * index
            self._fs.setTimes(child, mtime_ms, -1)
            if self._fs.getFileStatus(child).getModificationTime() != mtime_ms:
                raise OSError(
                    f"The file system of {self.qualified()} can't set modification times."
                )

    def make_folder_until_exit(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def row_group_sizes(self, max_files: int) -> list[int] | None:
        """Return a Parquet table's compressed row group sizes; None if it has subfolders or exceeds ``max_files``."""
        listing = self._fs.listStatus(self._path)
        if len(listing) > max_files or any(status.isDirectory() for status in listing):
            return None
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        data_files = [
            status
            for status in listing
            if not status.getPath().getName().startswith(("_", "."))
        ]
        footers = [
            reader.readFooter(self._fs.getConf(), status) for status in data_files
        ]
        return [
            group.getCompressedSize()
            for footer in footers
            for group in footer.getBlocks().toArray()
        ]

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield the path of a uniquely named temporary subfolder, and delete it when the context exits."""
        temp_path = self._path.suffix(f"/{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        try:
            yield self._fs.makeQualified(temp_path).toString()
        finally:
            self._fs.delete(temp_path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically; an existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())


def normalize_uri(uri: str) -> str:
    """Normalize a URI reported by Spark: decode percent-encoding and collapse ``scheme:///`` to ``scheme:/``."""
    return unquote(re.sub(r"^([\w+.-]+):///", r"\1:/", uri))


def literal_path(location: str) -> str:
    """Escape a location so that Spark's readers don't expand it as a glob."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


def task_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified location, for use in executor tasks."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", location, re.DOTALL
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def write_file_atomically(
    filesystem: pyarrow.fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and rename it, so that a failed or retried task never exposes partial output."""
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)
