"""Path operations on the Hadoop file system that Spark is configured to use."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on shared storage. Handles only file names and small progress metadata, never row data."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def matches(self, pattern: str) -> list[str]:
        """Return glob matches relative to this path, fetching them from the JVM in a single call."""
        fs, path = (self / pattern)._resolve()
        if not (statuses := fs.globStatus(path)):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            "/".join(full_path.split("/")[-1 - pattern.count("/") :])
            for full_path in joined.split("\0")
        )

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of entries named `<prefix>N`."""
        return sorted(
            int(name.removeprefix(prefix)) for name in self.matches(f"{prefix}*")
        )

    def highest_number(self, prefix: str) -> int | None:
        return max(self.numbers(prefix), default=None)

    @contextmanager
    def drafting(self, name: str | Callable[[], str]) -> Iterator["SharedPath"]:
        """Yield a hidden staging path, then atomically rename it to `self / name`, or delete it on failure.

        If `name` is callable, it is evaluated only after staging completes.
        """
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
            staging_path._rename(self / (name() if callable(name) else name))
        except BaseException:
            staging_path.discard()
            raise

    def discard(self) -> None:
        """Recursively delete this path. Use only on a uniquely named staging or scratch path the caller created."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def save_note(self, name: str, content: Any) -> None:
        """Atomically write a small JSON value to a new file."""
        with self.drafting(name) as staging_path:
            fs, path = staging_path._resolve()
            with closing(fs.create(path)) as stream:
                stream.write(json.dumps(content).encode())

    def read_note(self, name: str) -> Any:
        fs, path = (self / name)._resolve()
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def _rename(self, target: "SharedPath") -> None:
        fs, source = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination):
            raise FileExistsError(f"{target} exists already")
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self} to {target}")
        # If a concurrent writer creates the target folder first, rename moves the source into it instead of failing.
        if (target / source.getName()).exists():
            raise FileExistsError(f"{target} exists already")

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
