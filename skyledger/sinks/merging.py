"""Compact a running stream's small batches to limit the number of output folders.

A compacted folder is labelled ``<first>..<last>`` and covers every batch of that stream in the
inclusive range. Committing it atomically supersedes those batches, so a crash at any point causes
no data loss or duplicates, and redelivered batches are still detected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger import filesystem
from skyledger.operators.skew import BATCHES_PER_MERGE, get_int_setting
from skyledger.sinks.folders import BatchFolder

# Captures the stream id, the batch number and, for batches committed in time ranges, the range's start minute.
_STREAM_LABEL_PATTERN = re.compile(r"(.+?-)(\d{10})(?:\.(-?\d+))?")
_RANGE_SEPARATOR = ".."
_TARGET_FILE_BYTES = 128 * 2**20


class _StreamPosition(NamedTuple):
    stream: str
    batch: int = 0
    minute: int = 0


class _FolderStats(NamedTuple):
    label: str
    folder: filesystem.OwnedDirectory
    size: int


@dataclass(frozen=True)
class CompactingBatchFolder(BatchFolder):
    """A ``BatchFolder`` that compacts a stream's batches when enabled by the ``BATCHES_PER_MERGE`` session setting.

    Compaction runs when the folder count reaches that setting or their total size reaches ``full_bytes``.
    In the latter case the result is never compacted again, which bounds the data rewritten regardless of
    dataset size. Only folders written by this instance are compacted and deleted. ``on_merge`` is called
    with the compacted label and the source labels after the commit and before the sources are deleted.
    """

    full_bytes: int = 4 * _TARGET_FILE_BYTES
    on_merge: Callable[[str, Sequence[str]], None] = (
        lambda compacted_label, source_labels: None
    )
    _recent: list[_FolderStats] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def batches(self) -> dict[str, str]:
        folders = super().batches()
        return {
            label: folders[label] for label in _group_by_covering_label(list(folders))
        }

    def interrupted_merges(self) -> dict[str, list[str]]:
        """Return the labels of source folders left by interrupted compactions, keyed by compacted label."""
        return {
            label: sources
            for label, sources in _group_by_covering_label(
                list(super().batches())
            ).items()
            if sources
        }

    def is_merged(self, label: str) -> bool:
        """Return whether a compacted folder covers this batch. Skip file listing for a running stream's latest batch."""
        if self._continues(label):
            return False
        position, _ = _parse_label_range(label)
        compacted_folders = filesystem.glob(
            self.spark, f"{self.folder(position.stream)}*{_RANGE_SEPARATOR}*"
        )
        ranges = {
            name: _parse_label_range(name)
            for name in (folder.rpartition("=")[2] for folder in compacted_folders)
        }
        return any(
            first <= position <= last and BatchFolder.has(self, name)
            for name, (first, last) in ranges.items()
        )

    def has(self, label: str) -> bool:
        return super().has(label) or self.is_merged(label)

    def append(self, df: DataFrame, label: str) -> None:
        if _RANGE_SEPARATOR in label:
            raise ValueError(
                f"only the label of a merged folder may hold {_RANGE_SEPARATOR!r}: {label!r}"
            )
        if self.has(label):
            return
        batches_per_merge = get_int_setting(self.spark, BATCHES_PER_MERGE)
        # This instance cannot delete a folder left by a failed write, as it does not own it, so no compaction may span it.
        if not batches_per_merge or filesystem.glob(self.spark, self.folder(label)):
            self._recent.clear()
            super().append(df, label)
            return
        if self._continues(label):
            self._merge_if_due(batches_per_merge)
        else:
            self._recent.clear()
        folder = filesystem.OwnedDirectory(self.spark, self.folder(label))
        super().append(df, label)
        self._recent.append(
            _FolderStats(label, folder, filesystem.size(self.spark, folder.path))
        )

    def _continues(self, label: str) -> bool:
        if not self._recent:
            return False
        (_, latest_position), (position, _) = _parse_label_range(
            self._recent[-1].label
        ), _parse_label_range(label)
        return position.stream == latest_position.stream and position >= latest_position

    def _merge_if_due(self, batches_per_merge: int) -> None:
        sources = list(self._recent)
        total_bytes = sum(source.size for source in self._recent)
        if len(sources) < batches_per_merge and total_bytes < self.full_bytes:
            return
        self._recent.clear()
        compacted = (
            self._merge(sources, files=total_bytes // _TARGET_FILE_BYTES + 1)
            if len(sources) > 1
            else sources[0]
        )
        if total_bytes < self.full_bytes:
            self._recent.append(compacted)

    def _merge(self, sources: Sequence[_FolderStats], files: int) -> _FolderStats:
        labels = [source.label for source in sources]
        label = (
            labels[0].partition(_RANGE_SEPARATOR)[0]
            + _RANGE_SEPARATOR
            + labels[-1].rpartition(_RANGE_SEPARATOR)[2]
        )
        folder = filesystem.OwnedDirectory(self.spark, self.folder(label))
        df = self.file_format.read(
            self.spark, self.schema, [source.folder.path for source in sources]
        )
        self.file_format.replace(df.coalesce(files), folder.path)
        self.on_merge(label, labels)
        for source in sources:
            source.folder.remove()
        return _FolderStats(label, folder, filesystem.size(self.spark, folder.path))


def _parse_position(label: str) -> _StreamPosition:
    """Parse a label into a stream position, treating a non-streaming label as its own stream."""
    match = _STREAM_LABEL_PATTERN.fullmatch(label)
    return (
        _StreamPosition(match[1], int(match[2]), int(match[3] or 0))
        if match
        else _StreamPosition(label)
    )


def _parse_label_range(label: str) -> tuple[_StreamPosition, _StreamPosition]:
    first, _, last = label.partition(_RANGE_SEPARATOR)
    return _parse_position(first), _parse_position(last or first)


def _group_by_covering_label(labels: Sequence[str]) -> dict[str, list[str]]:
    """Map each outermost label to the other labels that its range covers."""
    labels_by_end_desc = sorted(
        labels, key=lambda label: _parse_label_range(label)[1], reverse=True
    )
    groups: dict[str, list[str]] = {}
    covering_label = None
    for label in sorted(
        labels_by_end_desc, key=lambda label: _parse_label_range(label)[0]
    ):
        if (
            covering_label
            and _parse_label_range(label)[1] <= _parse_label_range(covering_label)[1]
        ):
            groups[covering_label].append(label)
        else:
            covering_label, groups[label] = label, []
    return groups
