"""Atomic commits for a folder of plain data files, using versioned manifests.

A writer stages its files in a new folder that is invisible to readers, then publishes a small
JSON manifest listing the folders in the new version. Readers use the latest manifest, so they
never see partial changes or the output of a failed writer.
Files are never overwritten or deleted; dropping a folder only omits it from the new manifest.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import SparkSession

from tramlake.sources.files import Folder

DATA_FOLDER = "data"
VERSIONS_FOLDER = "_versions"
_MAX_PUBLISH_ATTEMPTS = 20


class ConflictError(RuntimeError):
    """A concurrent writer committed a conflicting change. Rerun the job to resolve it."""


class Batch(NamedTuple):
    """An idempotency key used to detect replayed writes.

    A one-off load needs only a unique name. A stream reuses its name and increments the number.
    """

    name: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A manifest of data folders, their maximum keys, and each writer's last committed batch."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    highest: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.name, -1) >= batch.number


def _version_file(number: int) -> str:
    return f"{VERSIONS_FOLDER}/{number:012d}.json"


def current_version(root: Folder) -> Version:
    """Return the latest published version, or an empty version if none exists.

    A stream adds a version every minute, so this uses binary search instead of listing them all.
    """

    def is_missing(number: int) -> bool:
        return not root.exists(_version_file(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    if upper_bound == 1:
        return Version()
    latest = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    return Version(**json.loads(root.first_line(_version_file(latest))))


def publish(
    root: Folder,
    add: Collection[str] = (),
    drop: Collection[str] = (),
    batch: Batch | None = None,
    highest: Mapping[str, int] | None = None,
) -> bool:
    """Atomically add and drop folders. Return ``False`` if ``batch`` was already published.

    Concurrent appends are preserved, so ingestion can run alongside maintenance.
    """
    for _ in range(_MAX_PUBLISH_ATTEMPTS):
        base = current_version(root)
        if base.includes(batch):
            return False
        if not set(drop) <= set(base.folders):
            raise ConflictError(f"{root.path} was rewritten by another job")
        folders = sorted(set(base.folders).difference(drop).union(add))
        max_keys = {**base.highest, **(highest or {})}
        version = Version(
            number=base.number + 1,
            folders=folders,
            batches=base.batches | ({batch.name: batch.number} if batch else {}),
            highest={
                folder: max_keys[folder] for folder in folders if folder in max_keys
            },
        )
        temp_path = f"{VERSIONS_FOLDER}/_draft-{uuid.uuid4().hex}"
        root.create(temp_path, json.dumps(vars(version)))
        if root.rename(temp_path, _version_file(version.number)):
            return True
    raise ConflictError(f"could not publish a new version of {root.path}")


def find_unreferenced_paths(spark: SparkSession, path: str) -> list[str]:
    """Return data folders not in the current version: dropped, abandoned or still being written.

    They are safe to clean up once they are older than the longest-running job.
    """
    root = Folder(spark, path)
    version = current_version(root)
    referenced = set(version.folders)
    ancestors = {
        str(parent) for folder in referenced for parent in PurePosixPath(folder).parents
    }

    def walk_unreferenced(parent: str) -> Iterator[str]:
        for folder in (f"{parent}/{name}" for name in root.children(parent)):
            if folder in ancestors:
                yield from walk_unreferenced(folder)
            elif folder not in referenced:
                yield root.path_of(folder)

    return list(walk_unreferenced(DATA_FOLDER)) if version.number else []
