"""File system utilities for any Hadoop-compatible path that Spark can access."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it is missing."""
        return sorted(self._visible_names(folder))

    def first_name(self, folder: str) -> str | None:
        """Return any one of :meth:`names` without fetching all; a month can have thousands."""
        return next(self._visible_names(folder), None)

    def count(self, folder: str) -> int:
        """Count the entries in a folder without fetching their names."""
        return (
            len(self._system.listStatus(self._path(folder)))
            if self.exists(folder)
            else 0
        )

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the number of files under a folder and their total size in bytes."""
        summary = self._system.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def claim(self, path: str) -> bool:
        """Create an empty file if it does not exist, and return whether this call created it."""
        return self._system.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        if not self.exists(path):
            raise FileNotFoundError(f"no such file: {path}")
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(
        self, path: str, text: str, source_paths: Iterable[str] = ()
    ) -> None:
        """Write ``text`` to a file, followed by the contents of each file in ``source_paths``."""
        io_utils = getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
        with closing(self._system.create(self._path(path), True)) as target:
            target.write(bytearray(text, "utf-8"))
            for source_path in source_paths:
                with closing(self._system.open(self._path(source_path))) as source:
                    io_utils.copyBytes(source, target, 1 << 16)

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder under ``parent`` and delete it if the block succeeds.

        The folder is kept on failure, since a later run may need its contents.
        """
        folder = self._new_folder(parent)
        yield folder
        self._system.delete(self._path(folder), True)

    def folder_until_exit(self, parent: str) -> str:
        """Create a temporary folder under ``parent`` that is deleted on application exit."""
        folder = self._new_folder(parent)
        self._system.deleteOnExit(self._path(folder))
        return folder

    def _visible_names(self, folder: str) -> Iterator[str]:
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith((".", "_")))

    def _new_folder(self, parent: str) -> str:
        folder = posixpath.join(parent, f"cabledger-{uuid.uuid4().hex}")
        self.make_folder(folder)
        return folder
