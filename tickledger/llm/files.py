"""Files that tasks write and read themselves, in whatever storage the shared folder is in."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def full_url(spark: SparkSession, path: str) -> str:
    """``path`` with its storage named: as in Spark, one without a scheme lies in the cluster's default storage."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()


def _locate(url: str) -> tuple[fs.FileSystem, str]:
    # Hadoop's names for storage that Arrow knows by others.
    url = re.sub(r"^s3[an]:", "s3:", url)
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", url))


class NewFile:
    """A file being written, under a name of its own: a task that runs twice never writes to the same one."""

    def __init__(self, folder: str, stem: str):
        self.url = f"{folder}/{stem}-{uuid.uuid4().hex[:12]}"
        system, path = _locate(self.url)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = system.open_output_stream(path)
        self.size = 0

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.size += len(data)

    def close(self) -> None:
        self._out.close()


class StoredFile:
    """Random access to a file, read ahead in blocks."""

    def __init__(self, url: str, block: int = 4 << 20):
        system, path = _locate(url)
        self._file = system.open_input_file(path)
        self.size = self._file.size()
        self._block, self._at, self._held = block, 0, b""

    def read(self, at: int, n: int) -> bytes:
        """Up to ``n`` bytes from ``at``; fewer only at the end of the file."""
        if not (self._at <= at and at + n <= self._at + len(self._held)):
            self._at, self._held = at, self._file.read_at(max(0, min(max(n, self._block), self.size - at)), at)
        return self._held[at - self._at : at - self._at + n]

    def close(self) -> None:
        self._file.close()
