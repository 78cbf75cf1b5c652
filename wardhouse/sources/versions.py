"""Versioned storage that replaces data without overwriting it in place.

Spark's overwrite mode deletes before it writes, so a job that fails midway loses the table, and a
job cannot overwrite its own input. Here every write goes to a new folder, and a small numbered
manifest then records which folders are current:

    <root>/data/<label>-<random>/    written once by Spark
    <root>/versions/<number>.json    the highest number is the current version
"""

import json
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from wardhouse.errors import ConcurrentWriteError
from wardhouse.sources import files


@dataclass(frozen=True)
class Version:
    """A snapshot of a stored object. Version 0 is the state before the first commit."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    """The folder of each part, relative to the root."""
    notes: dict[str, Any] = field(default_factory=dict)
    """Small metadata values that must be committed atomically with the data."""


class Versions:
    """Manages the versions under one root folder. Intended for one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root.rstrip("/")
        self._own_folders: list[str] = []

    def current(self) -> Version:
        # Versions are contiguous, so binary search finds the latest without listing a long history.
        low, high = 0, 1
        while files.exists(self._spark, self._record(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self._spark, self._record(mid)):
                low = mid
            else:
                high = mid
        return self.get(low) if low else Version()

    def get(self, number: int) -> Version:
        return Version(**json.loads(files.read_text(self._spark, self._record(number))))

    def commit(
        self, previous: Version, folders: dict[str, str], **notes: Any
    ) -> Version:
        """Commit `folders` as the next version. Previous notes carry over unless overridden."""
        version = Version(previous.number + 1, folders, previous.notes | notes)
        manifest = json.dumps(asdict(version), indent=2)
        if not files.create_text_atomically(
            self._spark, self._record(version.number), manifest
        ):
            raise ConcurrentWriteError(f"{self.root} was changed by another job")
        return version

    def new_folder(self, label: str) -> str:
        """Create an empty folder for Spark to append to. Readers ignore it until committed."""
        folder = f"data/{label}-{uuid4().hex}"
        file_system, path = files.resolve(self._spark, self.path(folder))
        file_system.mkdirs(path)
        self._own_folders.append(folder)
        return folder

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def unused_folders(
        self, keep: int = 2, older_than: timedelta = timedelta(days=1)
    ) -> list[str]:
        """List the data folders not referenced by the last `keep` versions, for a retention job.

        Folders newer than `older_than` are excluded, as a running job may be about to commit them.
        """
        referenced = self._used(keep)
        cutoff = time.time() - older_than.total_seconds()
        folders = (
            f"data/{name}" for name in files.list_names(self._spark, self.path("data"))
        )
        paths = (self.path(folder) for folder in folders if folder not in referenced)
        return [
            path
            for path in paths
            if files.get_modification_time(self._spark, path) <= cutoff
        ]

    def discard_own_unused(self) -> None:
        """Delete folders created by this instance that the current version does not reference."""
        self.discard_own(set(self._own_folders) - self._used(keep=1))

    def discard_own(self, folders: Iterable[str] | None = None) -> None:
        """Delete folders created by this instance, optionally restricted to `folders`."""
        owned = set(self._own_folders)
        for folder in owned if folders is None else owned.intersection(folders):
            file_system, path = files.resolve(self._spark, self.path(folder))
            file_system.delete(path, True)
            self._own_folders.remove(folder)

    def _used(self, keep: int) -> set[str]:
        """Return the data folders that the last `keep` versions reference, fully or in part."""
        latest = self.current().number
        retained = (
            self.get(number) for number in range(max(latest - keep, 0) + 1, latest + 1)
        )
        paths = (folder for version in retained for folder in version.folders.values())
        return {"/".join(path.split("/")[:2]) for path in paths}

    def _record(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"
