"""Small-file I/O and directory listings on the file system Spark is configured to use."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem operations that DataFrame readers and writers don't expose."""

    def __init__(self, spark: SparkSession):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._new_path(hadoop_path.getParent(), f".draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"another writer has published {path}")

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a randomly named directory under ``parent_dir`` and delete it when the context exits."""
        path, fs, hadoop_path = self._make_folder(parent_dir)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def folder_until_exit(self, parent_dir: str) -> str:
        """Create a randomly named directory under ``parent_dir`` that is deleted when the application exits."""
        path, fs, hadoop_path = self._make_folder(parent_dir)
        fs.deleteOnExit(hadoop_path)
        return path

    def _make_folder(self, parent_dir: str):
        path = f"{parent_dir}/run-{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        return path, fs, hadoop_path

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
