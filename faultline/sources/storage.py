"""Helpers for small metadata files on any file system that Spark can read."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop file system for ``location``, using the session's credentials. Methods take full paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(path))

    def count_matches(self, pattern: str) -> int:
        """Count the files and folders that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern))
        return 0 if matches is None else len(matches)

    def matching_names(self, pattern: str) -> Iterator[str]:
        """Return the base names of the paths that match a glob pattern, in path order."""
        return (
            match.getPath().getName()
            for match in self._fs.globStatus(self._path(pattern)) or ()
        )

    def check_replaceable(self, folder: str) -> None:
        """Raise if the target holds anything but part files from a previous write, as Spark would delete it."""
        unexpected_count = self.count_matches(f"{folder}/[^_.]*") - self.count_matches(
            f"{folder}/part-*"
        )
        if unexpected_count or self._fs.isFile(self._path(folder)):
            raise FileExistsError(
                f"{folder} is not an earlier output; choose a folder of its own"
            )

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_note(self, path: str, payload: dict) -> None:
        """Atomically create a small JSON file, so that a crash leaves it either complete or absent."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(payload).encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def read_note(self, path: str) -> dict | None:
        """Read a JSON file written by :meth:`write_note`, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging folder, which is deleted on success and left in place on error."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(folder)
        yield folder
        self._fs.delete(self._path(folder), True)
