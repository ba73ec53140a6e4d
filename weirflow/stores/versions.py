"""Versioned directories with atomic commits, so a failed write never corrupts existing data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from weirflow.storage import HadoopFileSystem, ManagedFolder

_COMMIT_MARKER = "_COMPLETE"

# Retain a superseded version for this many further writes, so that in-flight reads can finish.
GRACE_WRITES = 100


@dataclass(frozen=True)
class Version:
    """A committed directory that covers the writes numbered ``first`` through ``last``."""

    first: int
    last: int
    path: str


class VersionStore:
    """Manages the versions under a path. Supports concurrent readers, but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = HadoopFileSystem(spark)
        self._path = path
        self._written: dict[str, ManagedFolder] = {}
        self._replaced: list[tuple[int, ManagedFolder]] = []

    def current(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        current: list[Version] = []
        for version in sorted(self._complete(), key=lambda version: -version.last):
            if not current or version.last < current[0].first:
                current.insert(0, version)
        return current

    def replaced(self) -> list[str]:
        """Return superseded version paths. A writer cleans up its own; those from earlier runs need manual cleanup."""
        committed = self._complete()
        current = self.current()
        return [version.path for version in committed if version not in current]

    @contextmanager
    def write(self, replacing_from: int | None = None) -> Iterator[str]:
        """Yield a new version directory, and commit it if the block succeeds.

        It supersedes the versions numbered ``replacing_from`` and above. If ``replacing_from`` is ``None``, it is
        appended to the current versions, or discarded if empty.
        """
        current = self.current()
        write_id = current[-1].last + 1 if current else 0
        first_write_id = write_id if replacing_from is None else replacing_from
        version_dir = self._files.new_folder(
            self._path, f"v-{first_write_id:010d}-{write_id:010d}"
        )
        try:
            yield version_dir.path
        except BaseException:
            version_dir.remove()
            raise
        if replacing_from is None and not self._files.glob(
            f"{version_dir.path}/[^_.]*"
        ):
            version_dir.remove()
            return
        self._files.write_text(f"{version_dir.path}/{_COMMIT_MARKER}", "")
        self._written[version_dir.path] = version_dir
        self._retire(
            [version for version in current if version.last >= first_write_id], write_id
        )

    def _complete(self) -> list[Version]:
        paths = [
            marker.removesuffix(f"/{_COMMIT_MARKER}")
            for marker in self._files.glob(f"{self._path}/v-*/{_COMMIT_MARKER}")
        ]
        return [Version(*map(int, path.rsplit("-", 3)[1:3]), path) for path in paths]

    def _retire(self, versions: list[Version], write_id: int) -> None:
        self._replaced += [
            (write_id, self._written.pop(v.path))
            for v in versions
            if v.path in self._written
        ]
        while self._replaced and self._replaced[0][0] + GRACE_WRITES <= write_id:
            self._replaced.pop(0)[1].remove()
