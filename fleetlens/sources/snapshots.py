"""Tables replaced or appended as a set, published by one pointer row.

Every write goes to a new folder.  A change of a set of tables writes all of
its folders first and only then appends one row to ``_published`` naming,
for every table, the folders that make it up.  Readers take the newest
published row, so they see either the old set or the new one, never a mix,
and a failed write leaves the published set alone.  Appending a batch adds
one folder to the table's list instead of rewriting the table.  Nothing that
is read is ever overwritten.

In a store with ``buckets``, changes of single rows rewrite only a part of a
large table: its folders hold one hash bucket each, and a change reads and
replaces those its keys fall into.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetlens.session import run_dir
from fleetlens.sources.tables import table_path


#: Folder prefix that lets Spark read the segments of a partitioned table together.
SEGMENT = "segment="
#: Column that numbers hash buckets in folder names.
BUCKET = "hash_bucket"


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class Part(NamedTuple):
    """The stored rows that a change can touch, and the folders they lie in."""

    rows: DataFrame
    paths: list[str]
    key: Column


class SnapshotStore:
    """A folder of table segments plus a log of published layouts.

    With ``buckets`` a table is split into so many parts when rows of it are
    first changed; a large table should have enough for one to fit in a few
    tasks. Without, a change rewrites the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    @property
    def published_path(self) -> str:
        return f"{self.root}/_published"

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        """Number and layout of the newest published snapshot; 0 and no tables before the first."""
        log = read_written(self.spark, self.published_path)
        row = log.agg(F.max(F.struct("snapshot_id", "layout"))).first()[0] if log else None
        return (row["snapshot_id"], json.loads(row["layout"])) if row else (0, {})

    def current(self) -> dict[str, list[str]]:
        """Layout of the newest published snapshot: table -> segment folders."""
        return self._newest()[1]

    def publish(
        self,
        tables: dict[str, DataFrame],
        run_time: datetime,
        append: bool | Collection[str] = False,
        partition_by: Mapping[str, str] | None = None,
        parts: Mapping[str, Part] | None = None,
    ) -> int:
        """Write ``tables`` as new segments and publish; returns the snapshot's number.

        With ``append`` each table, or each of those it names, keeps its
        published segments and gains the new one; otherwise the new segment
        replaces them.  Tables not named keep their published segments.
        Snapshots are numbered upwards from 1, one writer at a time.

        ``partition_by`` names a table's partition column.  A batch without
        rows adds no segment to such a table.

        ``parts`` names the tables of which only a ``part`` was changed: the
        new rows take its place, and all other folders stay as they are.
        """
        last, layout = self._newest()
        sid = last + 1
        added = tables if append is True else append or ()
        for name, df in tables.items():
            if self.buckets and name in (parts or {}):
                layout[name] = self._replaced(name, df, parts[name], layout[name], sid)
                continue
            column = (partition_by or {}).get(name)
            path = f"{self.root}/segments/{name}/{SEGMENT if column else ''}{sid:08d}-{uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").partitionBy(*[column] if column else []).parquet(path)
            kept = layout.get(name, []) if name in added else []
            layout[name] = kept if column and read_written(self.spark, path) is None else [*kept, path]
        self._point(sid, layout, run_time)
        return sid

    def part(self, table: str, key: Column | str, keys: DataFrame) -> Part:
        """The stored rows whose ``key`` can equal that of a row of ``keys``, which has the same columns.

        All parts of a table must be taken by the same key. Rows appended since
        the last change aren't in buckets yet and always belong to the part.
        """
        key = F.col(key) if isinstance(key, str) else key
        paths = self._paths(table)
        if not self.buckets:
            return Part(self.read(table), paths, key)
        touched = {row[0] for row in keys.select(self._bucket(key)).distinct().collect()}
        paths = [path for path in paths if self._bucket_of(path) in touched | {None}]
        return Part(self.spark.read.parquet(*paths) if paths else self.read(table).limit(0), paths, key)

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast("string")), F.lit(self.buckets)).cast("int")

    def _bucket_of(self, path: str) -> int | None:
        found = re.search(rf"/buckets-{self.buckets}/{BUCKET}=([0-9]+)\Z", path)
        return int(found[1]) if found else None

    def _replaced(self, table: str, rows: DataFrame, part: Part, layout: list[str], sid: int) -> list[str]:
        """Write ``rows`` by bucket; returns the table's folders with these in place of the part's."""
        folder = f"{self.root}/segments/{table}/{sid:08d}-{uuid.uuid4().hex[:12]}/buckets-{self.buckets}"
        placed = rows.withColumn(BUCKET, self._bucket(part.key)).hint("rebalance", BUCKET)
        placed.write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
        written = read_written(self.spark, folder)
        filled = [row[0] for row in written.select(BUCKET).distinct().collect()] if written else []
        paths = [path for path in layout if path not in part.paths] + [f"{folder}/{BUCKET}={n}" for n in sorted(filled)]
        if not paths:  # a table without rows still has its columns
            paths = [f"{folder}-empty"]
            rows.limit(0).write.mode("errorifexists").parquet(paths[0])
        return paths

    def prepare(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write tables without switching readers to them; ``adopt`` publishes the paths returned."""
        folder = f"{self.root}/prepared/{uuid.uuid4().hex}"
        paths = {name: f"{folder}/{name}" for name in tables}
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(paths[name])
        return paths

    def adopt(self, folders: dict[str, str], run_time: datetime) -> int:
        """Publish existing Parquet tables (name -> path) where they lie, without copying them."""
        last, layout = self._newest()
        self._point(last + 1, layout | {name: [path] for name, path in folders.items()}, run_time)
        return last + 1

    def _point(self, sid: int, layout: dict[str, list[str]], run_time: datetime) -> None:
        pointer = self.spark.createDataFrame(
            [(sid, run_time, json.dumps(layout, sort_keys=True))],
            "snapshot_id long, published_at timestamp_ntz, layout string",
        )
        pointer.coalesce(1).write.mode("append").parquet(self.published_path)

    def _paths(self, table: str) -> list[str]:
        paths = self.current().get(table)
        if not paths:
            raise FileNotFoundError(f"table {table} is not published under {self.root}")
        return paths

    def read(self, table: str) -> DataFrame:
        paths, base = self._paths(table), f"{self.root}/segments/{table}"
        if paths[0].startswith(f"{base}/{SEGMENT}"):
            return self.read_segments(table).drop(SEGMENT.rstrip("="))
        return self.spark.read.parquet(*paths)

    def read_segments(self, table: str) -> DataFrame:
        """A partitioned table with the name of each row's segment in ``segment``."""
        return self.spark.read.option("basePath", f"{self.root}/segments/{table}").parquet(*self._paths(table))

    def read_added(self, table: str) -> DataFrame:
        """The rows that the last publish of ``table`` wrote."""
        return self.spark.read.parquet(self._paths(table)[-1])


def open_store(spark: SparkSession, tables_dir: str, *tables: str) -> SnapshotStore:
    """A new store whose first snapshot is the named tables of a folder, read where they lie."""
    store = SnapshotStore(spark, run_dir(spark, "tables"))
    store.adopt({name: table_path(tables_dir, name) for name in tables}, datetime.now())
    return store
