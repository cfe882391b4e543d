"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Random IDs make up most of every table. Snappy, Spark's default, has no entropy coding and can't compress them.
TABLE_COMPRESSION = "zstd"

# The default level, 3, searches for short matches. In random IDs these are coincidental and increase the output size.
TABLE_OPTIONS = {
    "compression": TABLE_COMPRESSION,
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class StoragePath:
    """A file or directory path in any form Spark accepts: ``/data/x``, ``hdfs://...``, ``s3a://...``."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path().getName()

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._file_system().makeQualified(self._path()).toString()

    def exists(self) -> bool:
        return self._file_system().exists(self._path())

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system().getContentSummary(self._path()).getLength()

    def child_names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system().listStatus(self._path())
        ]

    def first_line(self) -> bytes:
        """Return the bytes before the first LF, decompressing based on the file extension. Reads at most 1 MiB."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        path = self._path()
        conf = self.spark._jsc.hadoopConfiguration()
        codec = codec_factory(conf).getCodec(path)
        raw_stream = path.getFileSystem(conf).open(path)
        buffer = b""
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            while (
                b"\n" not in buffer
                and len(buffer) < 2**20
                and (chunk := stream.readNBytes(1024))
            ):
                buffer += chunk
        return buffer.partition(b"\n")[0]

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._file_system().createNewFile(self._path())

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._file_system().mkdirs(self._path())

    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    def _file_system(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class NewFolder:
    """A newly created, uniquely named directory. Only these directories can be deleted, and only by their creator."""

    def __init__(self, parent: StoragePath, prefix: str):
        directory = parent / f"{prefix}-{uuid.uuid4().hex}"
        if directory.exists():
            raise FileExistsError(directory.location)
        directory.make_folder()
        self.location = directory.location
        self._path = directory._path()
        self._file_system = directory._file_system()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)


def scanned_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of the DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))
