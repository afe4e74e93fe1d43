"""Inventory jobs: sheet cleaning, staging, derived tables and listings."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import inventory as inv
from fleetlens.operators import members as mem
from fleetlens.operators import sheet
from fleetlens.operators.inventory_diff import snapshot_diff
from fleetlens.operators.inventory_merge import merge_table
from fleetlens.operators.quality import check_constraints, without_violations
from fleetlens.operators.server_groups import dependent_servers
from fleetlens.session import ensure_checkpoint_dir, run_dir
from fleetlens.sources.snapshots import SnapshotStore
from fleetlens.sources.tables import SHEET_CELLS, read_table

SHEET_KEY = ["source_file", "row_no"]
INVENTORY_TABLES = ("corp_proc_define", "servers", "servers_port", "database_instances")


def _sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inventory_sheet")


def normalized_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet line trimmed and case-folded."""
    return sheet.normalize_sheet(_sheet(spark, tables_dir)).select(*SHEET_KEY, *SHEET_CELLS)


def filled_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized lines with blank block cells filled from above."""
    return sheet.fill_down(sheet.normalize_sheet(_sheet(spark, tables_dir))).select(*SHEET_KEY, *SHEET_CELLS)


def split_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled lines split into one row per port / database-name position."""
    df = sheet.split_multiline_rows(sheet.fill_down(sheet.normalize_sheet(_sheet(spark, tables_dir))))
    return df.select(*SHEET_KEY, "piece", "split", *SHEET_CELLS)


def screened_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject reason of every cleaned sheet row (NULL when kept)."""
    return sheet.clean_sheet(_sheet(spark, tables_dir)).select(*SHEET_KEY, "piece", "reject_reason")


def staged_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of the whole sheet."""
    return sheet.stage_inventory(_sheet(spark, tables_dir)).select(*sheet.STAGE_COLUMNS)


def staging_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows breaking not-null, length or unique-key rules."""
    return check_constraints(sheet.stage_inventory(_sheet(spark, tables_dir)))


def staging(spark: SparkSession, tables_dir: str, table: str = "inventory_sheet") -> DataFrame:
    """Staging rows that break no constraint: the input of every derived table.

    The cleaned rows are checkpointed to the shared folder before they are
    checked, as the check reads them twice, and so is the result, which every
    derived table reads: the sheet is cleaned once, and a lost executor
    replays from there.
    """
    ensure_checkpoint_dir(spark)
    staged = sheet.stage_inventory(read_table(spark, tables_dir, table)).checkpoint()
    return without_violations(staged, check_constraints(staged)).checkpoint()


def process_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.process_rollup(staging(spark, tables_dir))


def server_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.derive_servers(staging(spark, tables_dir))


def server_port_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.derive_server_ports(staging(spark, tables_dir))


def app_database_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.app_databases(staging(spark, tables_dir))


def app_database_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.match_app_databases(staging(spark, tables_dir))


def db_instance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = staging(spark, tables_dir)
    return inv.derive_db_instances(st, inv.derive_server_ports(st))


def server_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = staging(spark, tables_dir)
    return inv.server_list(inv.derive_servers(st), inv.derive_server_ports(st))


def db_instance_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = staging(spark, tables_dir)
    ports = inv.derive_server_ports(st)
    return inv.db_instance_list(inv.derive_db_instances(st, ports), ports, inv.derive_servers(st))


def check_log_port_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory endpoint id of every endpoint in the check log."""
    ports = inv.derive_server_ports(staging(spark, tables_dir))
    return inv.resolve_port_ids(read_table(spark, tables_dir, "check_results"), ports)


def derived_tables(staging_rows: DataFrame, run_time: datetime) -> dict[str, DataFrame]:
    """The four derived inventory tables, stamped with the run time."""
    ports = inv.derive_server_ports(staging_rows)
    stamp = F.lit(run_time).cast("timestamp_ntz").alias("createdAt")
    return {
        "corp_proc_define": inv.process_rollup(staging_rows).select("*", stamp),
        "servers": inv.derive_servers(staging_rows).select("*", stamp),
        "servers_port": ports.select("*", stamp),
        "database_instances": inv.derive_db_instances(staging_rows, ports).select("*", stamp),
    }


def rebuild_inventory(staging_rows: DataFrame, store: SnapshotStore, run_time: datetime) -> DataFrame:
    """Replace the four derived tables as one snapshot; (table_name, row_count)."""
    store.publish(derived_tables(staging_rows, run_time), run_time)
    spark = staging_rows.sparkSession
    rows = [(name, store.read(name).count()) for name in INVENTORY_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def rebuild_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the derived inventory tables from the sheet into a new store."""
    store = SnapshotStore(spark, run_dir(spark, "inventory"))
    return rebuild_inventory(staging(spark, tables_dir), store, datetime.now())


def inventory_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next inventory sheet would change in the published tables, for review.

    The next tables are written but not published; readers keep the current ones.
    """
    store = SnapshotStore(spark, run_dir(spark, "inventory"))
    run_time = datetime.now()
    store.publish(derived_tables(staging(spark, tables_dir), run_time), run_time)
    prepared = store.prepare(derived_tables(staging(spark, tables_dir, "inventory_sheet_next"), run_time))
    return snapshot_diff(
        {name: store.read(name) for name in INVENTORY_TABLES},
        {name: spark.read.parquet(path) for name, path in prepared.items()},
    )


def maintenance_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servers that must be moved or stopped together."""
    return dependent_servers(staging(spark, tables_dir))


def merge_inventory(staging_rows: DataFrame, store: SnapshotStore, run_time: datetime) -> None:
    """Import staging rows into the published inventory, which keeps its ids; the first import creates it.

    Readers see the merged tables once all four are written.
    """
    spark = staging_rows.sparkSession
    published = store.current()
    stored = {name: store.read(name) for name in INVENTORY_TABLES if name in published}
    folder = f"{store.root}/merged/{uuid.uuid4().hex}"

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    ports = written("servers_port", merge_table("servers_port", stored.get("servers_port"), inv.derive_server_ports(staging_rows), run_time))
    others = {
        "corp_proc_define": inv.process_rollup(staging_rows),
        "servers": inv.derive_servers(staging_rows),
        "database_instances": inv.derive_db_instances(staging_rows, ports),
    }
    for name, rows in others.items():
        written(name, merge_table(name, stored.get(name), rows, run_time))
    store.adopt({name: f"{folder}/{name}" for name in INVENTORY_TABLES}, run_time)


def merged_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints after importing the first inventory sheet and, four weeks later, the next one."""
    store = SnapshotStore(spark, run_dir(spark, "inventory"))
    merge_inventory(staging(spark, tables_dir), store, datetime(2025, 1, 6))
    merge_inventory(staging(spark, tables_dir, "inventory_sheet_next"), store, datetime(2025, 2, 3))
    return store.read("servers_port").select(
        "server_port_id", "server_ip", "port", "proc_id", "proc_detail", "usage_type", "stat_cd", "createdAt", "closedAt"
    )


def upload_audit(inventory_sheet: DataFrame, member_sheet: DataFrame, members: DataFrame) -> DataFrame:
    """One audit row per uploaded file: uploader, address, kind and rows loaded.

    A servers file counts its staged rows and is omitted with none; a
    members file counts the members it inserts and always gets a row.
    """
    staged = sheet.stage_inventory(inventory_sheet)
    servers = staged.groupBy("source_file").agg(
        F.max("upload_userid").alias("userid"),
        F.max("upload_pc_ip").alias("user_pc_ip"),
        F.lit("servers").alias("upload_type"),
        F.count(F.lit(1)).cast("int").alias("upload_data_cnt"),
    )
    inserted = mem.import_members(member_sheet, members).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_n")
    )
    files = member_sheet.groupBy("source_file").agg(
        F.max("upload_userid").alias("userid"), F.max("upload_pc_ip").alias("user_pc_ip")
    )
    member_rows = files.join(inserted, "source_file", "left").select(
        "source_file",
        "userid",
        "user_pc_ip",
        F.lit("members").alias("upload_type"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("upload_data_cnt"),
    )
    return servers.unionByName(member_rows)


def upload_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of every sheet file, appended to the upload log."""
    audit = upload_audit(
        _sheet(spark, tables_dir),
        read_table(spark, tables_dir, "member_sheet"),
        read_table(spark, tables_dir, "members"),
    )
    store = SnapshotStore(spark, run_dir(spark, "upload_log"))
    run_time = datetime.now()
    store.publish({"csv_upload_his": audit.withColumn("createdAt", F.lit(run_time).cast("timestamp_ntz"))}, run_time, append=True)
    return store.read("csv_upload_his").drop("createdAt")


def inventory_import(sheet_rows: DataFrame, store: SnapshotStore, run_time: datetime) -> DataFrame:
    """Whole inventory load from raw sheet rows; per-file line counts.

    The cleaned sheet is written once to the store and every later step
    reads that table, so the plan is cut there and an executor loss
    replays only the step it hit.  The staged rows, the four derived tables
    and the upload log are published as one snapshot after all of them are
    written; an import that fails leaves the published tables as they were.
    """
    spark = sheet_rows.sparkSession
    work = f"{store.root}/work/{uuid.uuid4().hex}"
    screened_path = f"{work}/screened"
    sheet.clean_sheet(sheet_rows).write.mode("errorifexists").parquet(screened_path)
    screened = spark.read.parquet(screened_path)
    staged = sheet.stage_rows(screened)
    violations = check_constraints(staged)
    violations_path = f"{work}/violations"
    violations.write.mode("errorifexists").parquet(violations_path)
    violations = spark.read.parquet(violations_path)
    kept = without_violations(staged, violations).checkpoint()
    audit = staged.groupBy("source_file").agg(
        F.max("upload_userid").alias("userid"),
        F.max("upload_pc_ip").alias("user_pc_ip"),
        F.lit("servers").alias("upload_type"),
        F.count(F.lit(1)).cast("int").alias("upload_data_cnt"),
        F.lit(run_time).cast("timestamp_ntz").alias("createdAt"),
    )
    store.publish(
        {
            "servers_temp": kept,
            "rejected_lines": screened.filter(F.col("reject_reason").isNotNull()),
            "staging_violations": violations,
            **derived_tables(kept, run_time),
            "csv_upload_his": audit,
        },
        run_time,
        append={"csv_upload_his"},
    )

    lines = screened.groupBy("source_file").agg(
        F.count_distinct("row_no").alias("lines"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("staged"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected"),
    )
    bad = violations.select("source_file", "row_no", "piece").distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("violations")
    )
    return lines.join(bad, "source_file", "left").select(
        "source_file",
        F.col("lines").cast("long"),
        F.col("staged").cast("long"),
        F.col("rejected").cast("long"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


def inventory_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = SnapshotStore(spark, run_dir(spark, "inventory"))
    return inventory_import(_sheet(spark, tables_dir), store, datetime.now())


def endpoint_last_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest check time and result per inventory endpoint."""
    ports = inv.derive_server_ports(staging(spark, tables_dir))
    return inv.endpoint_last_checked(ports, read_table(spark, tables_dir, "check_results"))


def endpoint_last_checked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh lastCheckedAt of servers_port in a new snapshot and return the refreshed values."""
    ports = inv.derive_server_ports(staging(spark, tables_dir))
    last = inv.endpoint_last_checked(ports, read_table(spark, tables_dir, "check_results"))
    refreshed = ports.join(
        last.select("server_port_id", F.col("last_checked_at").alias("lastCheckedAt"), "last_result_code"), "server_port_id", "left"
    )
    store = SnapshotStore(spark, run_dir(spark, "inventory"))
    store.publish({"servers_port": refreshed}, datetime.now())
    return store.read("servers_port").select(
        "server_port_id", "server_ip", "port", F.col("lastCheckedAt").alias("last_checked_at"), "last_result_code"
    )
