"""Segment layout and commit protocol for versioned tables.

Nothing is overwritten in place. Each write creates a *segment*: a new folder under
``<table>/data`` whose name encodes the version range it covers. A segment is committed once its
marker file exists. A job that fails mid-write therefore leaves the previous version intact, and
a job can write back to the table it is reading.

    data/0-3-...    version 3 replaced everything before it
    data/4-8-...    versions 4 to 8, merged
    data/9-9-...    rows added by version 9
"""

from __future__ import annotations

import json
import re
import time
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from voltreel.storage.folders import Folder

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_table.json"
_SEGMENT_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-(\w*)-[0-9a-f]+")

# Segments committed by this application, keyed by path. Only these are eligible for deletion.
_WRITTEN: dict[str, Folder] = {}
# When each of those segments, or one of its subfolders, was first found to be unused.
_UNUSED_SINCE: dict[str, float] = {}


class Segment(NamedTuple):
    """Versions ``first`` to ``last``, stored in folder ``name``. ``batch`` wrote the last one."""

    first: int
    last: int
    batch: str
    name: str


class Segments:
    """Manages the segments in a table's data folder."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next(
            (segment.last for segment in self._all() if self._is_complete(segment)), 0
        )

    def has_batch(self, batch: str) -> bool:
        """Return whether a committed segment exists for the given batch name."""
        return any(
            segment.batch == batch and self._is_complete(segment)
            for segment in self._all()
        )

    def live(self, version: int | None = None) -> list[Segment]:
        """Return the fewest committed segments for ``version`` (default: latest), newest first."""
        live_segments: list[Segment] = []
        target_version = version
        for segment in self._all():
            if target_version in (None, segment.last) and self._is_complete(segment):
                live_segments.append(segment)
                target_version = segment.first - 1
        if target_version is not None and target_version > 0:
            raise FileNotFoundError(
                f"{self.folder.path} does not hold version {target_version}"
            )
        return live_segments

    def superseded(self, live_segments: Sequence[Segment]) -> list[Segment]:
        """Return non-live segments, committed or not, whose versions one live segment covers.

        A compaction started after this snapshot spans several live segments, so it is excluded.
        """
        ascending = live_segments[::-1]
        last_versions = [segment.last for segment in ascending]

        def is_covered(segment: Segment) -> bool:
            i = bisect_left(last_versions, segment.last)
            return (
                i < len(ascending)
                and ascending[i].first <= segment.first
                and ascending[i] != segment
            )

        return list(filter(is_covered, self._all()))

    def path(self, name: str) -> str:
        """Return the path of the named segment."""
        return f"{self.folder.path}/{name}"

    def description(self, segment: Segment) -> dict:
        """Read the segment metadata written by ``commit``."""
        return json.loads(self.folder.read_text(f"{segment.name}/{_METADATA_FILE}"))

    def begin(self, first_version: int, last_version: int, batch: str) -> Folder:
        """Return a new folder to write a segment into."""
        name = f"{first_version}-{last_version}-{batch}-{uuid.uuid4().hex[:16]}"
        if not _SEGMENT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a batch name has only letters, digits and underscores: {batch!r}"
            )
        return self.folder.new_child(name)

    def commit(self, segment_folder: Folder, metadata: dict) -> None:
        """Write the segment's metadata and commit marker, making it visible to readers."""
        segment_folder.write_text(_METADATA_FILE, json.dumps(metadata))
        segment_folder.mark(_COMMIT_MARKER)
        _WRITTEN[segment_folder.path] = segment_folder

    def remove_own(self, unused_paths: Iterable[str], retention: float) -> None:
        """Delete folders written by this application once unused for ``retention`` seconds."""
        now = time.monotonic()
        for relative_path in unused_paths:
            segment_name, _, subfolder = relative_path.partition("/")
            path = self.path(segment_name)
            if (
                path in _WRITTEN
                and _UNUSED_SINCE.setdefault(relative_path, now) + retention <= now
            ):
                (
                    _WRITTEN[path] / subfolder if subfolder else _WRITTEN.pop(path)
                ).remove()
                del _UNUSED_SINCE[relative_path]

    def _is_complete(self, segment: Segment) -> bool:
        return self.folder.holds(f"{segment.name}/{_COMMIT_MARKER}")

    def _all(self) -> list[Segment]:
        """List all segments, committed or not: newest first, then widest version range first."""
        matches = filter(
            None, map(_SEGMENT_NAME_PATTERN.fullmatch, self.folder.names())
        )
        segments = [
            Segment(int(match[1]), int(match[2]), match[3], match[0])
            for match in matches
        ]
        return sorted(
            segments, key=lambda segment: (-segment.last, segment.first, segment.name)
        )


def get_current_version(live_segments: Sequence[Segment]) -> int:
    """Return the table version the live segments represent, or 0 if there are none."""
    return live_segments[0].last if live_segments else 0
