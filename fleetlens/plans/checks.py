"""Check-history jobs: per-viewer reports and all-viewer histories."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import checks as ck
from fleetlens.operators import inventory as inv
from fleetlens.plans.inventory import staging
from fleetlens.sources.tables import read_table


@dataclass(frozen=True)
class Viewer:
    """Who asks: a member id and the address the request came from."""

    userid: str
    client_ip: str


@dataclass
class CheckTables:
    """The tables behind the history reports; the inventory is built when a report first needs it.

    Results come from the weekly log ``log_table`` if one is named, else from
    the folder's ``check_results``.
    """

    spark: SparkSession
    tables_dir: str
    log_table: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, log_table: str | None = None) -> "CheckTables":
        return cls(spark, tables_dir, log_table)

    @cached_property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "check_runs")

    @cached_property
    def log(self) -> DataFrame:
        if self.log_table:
            return self.spark.table(self.log_table)
        return read_table(self.spark, self.tables_dir, "check_results")

    @cached_property
    def members(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "members")

    @cached_property
    def _staged(self) -> DataFrame:
        return staging(self.spark, self.tables_dir)

    @cached_property
    def servers(self) -> DataFrame:
        return inv.derive_servers(self._staged)

    @cached_property
    def ports(self) -> DataFrame:
        return inv.derive_server_ports(self._staged)

    @cached_property
    def instances(self) -> DataFrame:
        return inv.derive_db_instances(self._staged, self.ports)


def visible_runs(t: CheckTables, v: Viewer) -> DataFrame:
    return ck.visible_runs(t.runs, t.members, v.userid, v.client_ip)


def telnet_history(t: CheckTables, v: Viewer, day: str) -> DataFrame:
    return ck.telnet_history(t.runs, t.log, t.members, t.ports, t.servers, v.userid, v.client_ip, day)


def db_check_history(t: CheckTables, v: Viewer, day: str) -> DataFrame:
    return ck.db_check_history(t.runs, t.log, t.members, t.instances, t.servers, v.userid, v.client_ip, day)


def run_times_by_day(t: CheckTables, v: Viewer, day: str) -> DataFrame:
    return ck.run_times_by_day(t.runs, t.members, v.userid, v.client_ip, day)


def check_dates(t: CheckTables, v: Viewer) -> DataFrame:
    return ck.check_dates(t.runs, t.log, t.members, v.userid, v.client_ip)


def check_times(t: CheckTables, v: Viewer, day: str) -> DataFrame:
    return ck.check_times(t.runs, t.log, t.members, v.userid, v.client_ip, day)


def telnet_history_report(t: CheckTables, v: Viewer, day: str) -> tuple[DataFrame, DataFrame]:
    """(summary row, detail rows in order) of the TELNET history answer."""
    rows = telnet_history(t, v, day)
    summary = ck.telnet_history_report(rows, run_times_by_day(t, v, day), v.client_ip, day)
    return summary, rows


def db_check_history_report(t: CheckTables, v: Viewer, day: str) -> tuple[DataFrame, DataFrame]:
    """(per-day summary rows, detail rows in order) of the DB_CONN history answer."""
    rows = db_check_history(t, v, day)
    summary = ck.db_check_history_report(rows, run_times_by_day(t, v, day), v.client_ip)
    return summary, rows


def telnet_history_all_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TELNET history of every member with a registered address, over every day."""
    t = CheckTables.load(spark, tables_dir)
    return ck.for_every_viewer(t.runs, t.members, lambda runs: ck.telnet_rows(runs, t.log, t.ports, t.servers))


def db_check_history_all_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DB_CONN history of every member with a registered address, over every day, distinct per member."""
    t = CheckTables.load(spark, tables_dir)
    return ck.db_rows_of_every_viewer(t.runs, t.log, t.members, t.instances, t.servers)
