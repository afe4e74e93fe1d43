"""Replace or append a batch to a table kept in a snapshot store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from fleetlens.sources.snapshots import SnapshotStore

NO_DATA = "No data"


def write_table(store: SnapshotStore, table: str, batch: DataFrame, replace: bool, run_time: datetime) -> str:
    """Write ``batch`` to ``table`` by replacing it or appending to it.

    An empty batch leaves the table as it is and reports 'No data';
    otherwise the report is the number of rows written.  The batch always
    lands in a new folder, so a batch derived from the table itself never
    overwrites what it reads.
    """
    if batch.isEmpty():
        return NO_DATA
    store.publish({table: batch}, run_time, append=not replace)
    return str(store.read(table).count() if replace else batch.count())
