"""Plain files in the session's shared storage, opened from inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


def attempt_name(suffix: str) -> str:
    """A file name that no other task, and no other attempt of this one, uses."""
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
