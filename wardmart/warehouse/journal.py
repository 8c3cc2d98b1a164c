"""Durable commit log of a warehouse's batches and the folders that store its tables."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote

from wardmart.sources.files import Folder
from wardmart.warehouse.contents import TableManifest

STARTED, COMPLETED = "started", "completed"


class ConcurrentLoadError(RuntimeError):
    """Another process wrote to the warehouse while this batch was running."""


@dataclass(frozen=True)
class JournalEntry:
    """The state of a batch after it starts, finishes a step, or completes.

    ``epoch`` is the number of the entry at which the warehouse was last reset, and
    ``namespace`` is the catalog namespace where its tables are published, if any.
    """

    number: int = 0
    epoch: int = 0
    batch_id: int = 0
    label: str = ""
    clock: str = ""
    status: str = COMPLETED
    steps: tuple[str, ...] = ()
    namespace: str = ""
    tables: dict[str, TableManifest] = field(default_factory=dict)


class Journal:
    """An append-only log of numbered JSON files. Supports only one writer at a time."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self, status: str = "*") -> JournalEntry:
        """Return the latest entry, optionally filtered by ``status``, or an empty entry if there is none."""
        filename = self._folder.last_name(f"*.{status}.json")
        return self._load(filename) if filename else JournalEntry()

    def entries(self) -> list[JournalEntry]:
        return [self._load(filename) for filename in self._folder.names("*.json")]

    def has_completed(self, label: str, epoch: int) -> bool:
        """Return whether a batch with ``label`` has completed since the warehouse was last reset."""
        filenames = self._folder.names(
            f"{'?' * 10}.{_encode_label(label)}.{COMPLETED}.json"
        )
        return any(int(filename.partition(".")[0]) > epoch for filename in filenames)

    def add(self, entry: JournalEntry) -> JournalEntry:
        """Append ``entry`` under the next sequence number. ``entry.number`` must be that of the preceding entry."""
        entry = replace(entry, number=entry.number + 1)
        if self._folder.names(f"{entry.number:010d}.*"):
            raise ConcurrentLoadError(
                f"another load has written to {self._folder.path}"
            )
        filename = (
            f"{entry.number:010d}.{_encode_label(entry.label)}.{entry.status}.json"
        )
        self._folder.create_text(filename, json.dumps(asdict(entry), indent=1))
        return entry

    def _load(self, filename: str) -> JournalEntry:
        payload = json.loads(self._folder.read_text(filename))
        tables = {
            table: TableManifest(
                **{key: _lists_to_tuples(value) for key, value in manifest.items()}
            )
            for table, manifest in payload["tables"].items()
        }
        return JournalEntry(
            **{**payload, "steps": tuple(payload["steps"]), "tables": tables}
        )


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _encode_label(label: str) -> str:
    return quote(label, safe="").replace("%", "+")
