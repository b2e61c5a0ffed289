"""Write-ahead staging for crash-safe overwrites of a table's chunks.

Spark overwrites partitions one at a time, deleting each before moving the new files in, so a crash
in between would lose rows. The new rows are therefore first written in full to a staging directory
and marked as pending. Until the overwrite is marked as applied, readers use the staged copy and the
next writer retries the overwrite. If the rows are unchanged, hard links can replace the copy.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from wattline.sources.filesystem import Folder

STAGING_FOLDER = "_staged"


@dataclass(frozen=True)
class StagedChange:
    """A staged overwrite of `chunks`. `emptied` is the subset that is left with no rows."""

    folder: Folder
    chunks: list[int]
    emptied: list[int]
    batch_id: int | None

    @classmethod
    def pending_in(cls, table_folder: Folder) -> list[Self]:
        """Return the table's staged changes that are pending and not yet marked as applied."""
        names = table_folder.names_in(STAGING_FOLDER)
        folders = [table_folder.subfolder(f"{STAGING_FOLDER}/{name}") for name in names]
        return [
            cls(folder, **json.loads(manifest_json))
            for folder in folders
            if (manifest_json := folder.read_text("pending"))
        ]

    @property
    def rows_path(self) -> str:
        """The path of the staged rows."""
        return self.folder.child("rows")

    def try_link_rows(self, chunk_paths: Sequence[str]) -> bool:
        """Stage the chunks' current files as hard links, and return whether linking succeeded."""
        return self.folder.try_link("rows", chunk_paths)

    def announce(self) -> None:
        """Atomically mark the change as pending. Its rows must already be fully written."""
        manifest = {
            "chunks": self.chunks,
            "emptied": self.emptied,
            "batch_id": self.batch_id,
        }
        self.folder.write_text("draft", json.dumps(manifest))
        self.folder.rename("draft", "pending")

    def mark_applied(self) -> None:
        """Record that the change has been applied to the table's chunks."""
        self.folder.rename("pending", "applied")
