"""Atomic commits for a directory of plain files.

Overwriting a Parquet directory in place leaves it empty or partially written if the job fails.
Instead, a job writes data to a new directory under `parts/`, then commits by creating the next
numbered manifest under `_versions/`, which lists the active parts. Readers use the latest
manifest, so they see a consistent snapshot, and files needed by a running reader are never deleted.
"""

import bisect
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from larder.errors import ConcurrentWriteError, MissingDataError
from larder.sources.files import HadoopPath

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A committed snapshot: its parts, oldest first, and its commit metadata (`notes`).

    Version 0 represents a directory with no commits.
    """

    number: int = 0
    parts: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """Base class for all stored tables and outputs. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _versions(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_versions")

    def current(self) -> Version:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._load(number) if number else Version()

    def notes(self) -> CommitMetadata:
        return self.current().notes

    def has_notes(self, expected_metadata: CommitMetadata) -> bool:
        stored_metadata = self.notes()
        return all(
            stored_metadata.get(key) == value
            for key, value in expected_metadata.items()
        )

    def locate(self, part: str) -> str:
        """Return the full path of a part. Adopted parts are external and already fully qualified."""
        return f"{self.path}/{part}" if part.startswith("parts/") else part

    def unused_parts(self) -> list[str]:
        """List part paths not referenced by the current version, for a retention job to delete."""
        referenced = {
            part.split("/")[1]
            for part in self.current().parts
            if part.startswith("parts/")
        }
        part_names = HadoopPath(self.spark, f"{self.path}/parts").names()
        return [
            self.locate(f"parts/{name}")
            for name in part_names
            if name not in referenced
        ]

    def _new_part(self) -> str:
        self._versions.make_folder()
        return f"parts/{uuid.uuid4().hex}"

    def _commit(
        self, base_version: Version, parts: Sequence[str], metadata: CommitMetadata
    ) -> Version:
        version = Version(base_version.number + 1, list(parts), dict(metadata))
        manifest = json.dumps(
            {"parts": version.parts, "notes": version.notes}, indent=2
        )
        try:
            self._version_file(version.number).create_text(manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed during this write"
            ) from error
        return version

    def _load(self, number: int) -> Version:
        return Version(number, **json.loads(self._version_file(number).read_text()))

    def _version_file(self, number: int) -> HadoopPath:
        return self._versions / f"{number:010d}.json"


class VersionedDocument(VersionedFolder):
    """A small streaming state document stored directly in the version manifest.

    Each commit atomically creates a single file, so the state is safe to read at any time.
    """

    def replace(self, document: CommitMetadata) -> None:
        self._commit(self.current(), [], document)

    def read(self) -> CommitMetadata:
        if not (version := self.current()).number:
            raise MissingDataError(f"no stream has written to {self.path} yet")
        return version.notes
