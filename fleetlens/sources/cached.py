"""Small tables that a long session or a running stream keeps in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.sources.snapshots import SnapshotStore


class CachedTable:
    """A published table, read again only after it was published anew.

    Each call of ``rows`` compares the store's current snapshot with the one in
    memory, so a stream that calls it for every micro-batch sees new rows from
    the next batch on. An executor that is lost takes its part of the copy
    along; Spark then reads that part again.
    """

    def __init__(self, store: SnapshotStore, table: str):
        self.store = store
        self.table = table
        self._folders: list[str] | None = None
        self._rows: DataFrame | None = None

    def rows(self) -> DataFrame:
        folders = self.store.current().get(self.table)
        if self._rows is None or folders != self._folders:
            renewed = self.store.read(self.table).persist()
            self.release()
            self._rows, self._folders = renewed, folders
        return self._rows

    def release(self) -> None:
        """Give the memory back; the next call of ``rows`` reads the table."""
        if self._rows is not None:
            self._rows.unpersist()
        self._rows = None
