"""The versioned manifest that lists the Parquet folders of each warehouse table.

Spark's writers overwrite one folder at a time, non-atomically, but loads and refreshes must update several tables
atomically. So data is always written to a new folder and then published by committing a new manifest version.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from portledger.files import Folder

_MANIFEST_FILE = "manifest.json"


class ConflictingChange(Exception):
    """A concurrent job committed to the same table first. Nothing was committed, so the transaction can be retried."""


@dataclass(frozen=True)
class Layout:
    """The physical file layout of a table.

    Either partitioned by the integer column `partition`, computed by the SQL expression `partition_value`, and sorted
    by `order` within each file; or hashed on `bucket_key` into `buckets`, so that joins on that key avoid a shuffle.
    """

    partition: str | None = None
    partition_value: str | None = None
    order: list[str] = field(default_factory=list)
    bucket_key: str | None = None
    buckets: int = 0


@dataclass
class StoredTable:
    """A table's manifest entry, listing its folders in append order.

    `position` increases with every change, so jobs can use it as an offset for incremental reads. `last_key` is the
    surrogate key high-water mark as of position `last_key_at`.
    """

    schema: str
    paths: list[str]
    layout: Layout
    rewritten_at: int = 0
    last_key: int = 0
    last_key_at: int = 0

    @property
    def position(self) -> int:
        return self.rewritten_at + len(self.paths)

    def paths_since(self, position: int | None) -> list[str] | None:
        """Return the paths appended after `position`, or None if it is None or the table was rewritten since."""
        return (
            None
            if position is None or position < self.rewritten_at
            else self.paths[position - self.rewritten_at :]
        )

    def rewrite(self, paths: Sequence[str]) -> None:
        self.rewritten_at, self.paths = self.position + 1, list(paths)


@dataclass
class Manifest:
    """A version of the table metadata, plus `marks`: the job offsets committed atomically with each job's output."""

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


def get_latest_manifest(folder: Folder, cached: Manifest) -> Manifest:
    """Return the latest manifest. Versions are consecutive, so an exponential search from `cached` avoids a listing."""
    version, step = cached.version, 1
    while step:
        if folder.has(_folder_name(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    if version == cached.version:
        return cached
    payload = json.loads(folder.read_text(f"{_folder_name(version)}/{_MANIFEST_FILE}"))
    tables = {
        name: StoredTable(**entry | {"layout": Layout(**entry["layout"])})
        for name, entry in payload["tables"].items()
    }
    return Manifest(version, tables, payload["marks"])


def commit(folder: Folder, base: Manifest, draft: Manifest) -> Manifest:
    """Commit the changes from `base` to `draft` on top of any concurrent commits, using optimistic concurrency."""
    while True:
        latest = get_latest_manifest(folder, base)
        tables = _three_way_merge(base.tables, draft.tables, latest.tables)
        merged = Manifest(
            latest.version + 1,
            tables,
            _three_way_merge(base.marks, draft.marks, latest.marks),
        )
        if folder.claim(
            _folder_name(merged.version),
            _MANIFEST_FILE,
            json.dumps(asdict(merged), indent=1),
        ):
            return merged


def _three_way_merge(base: dict, ours: dict, theirs: dict) -> dict:
    changed = {name: entry for name, entry in ours.items() if entry != base.get(name)}
    if conflicts := [name for name in changed if theirs.get(name) != base.get(name)]:
        raise ConflictingChange(
            f"another job changed {', '.join(conflicts)} in the meantime"
        )
    return theirs | changed


def _folder_name(version: int) -> str:
    return f"manifests/{version:010d}"
