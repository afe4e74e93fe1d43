"""Reports on endpoints and database accounts over the whole check log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import inventory as inv
from fleetlens.operators import log_analysis as la
from fleetlens.operators.retention import bucket_by_week
from fleetlens.plans.inventory import staging
from fleetlens.sources.tables import read_table


def check_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed checks and slowest check per endpoint and week."""
    return la.failure_rates(bucket_by_week(read_table(spark, tables_dir, "check_results")))


def failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly causes of failed checks, with those never seen before marked."""
    return la.failure_causes(read_table(spark, tables_dir, "check_results"))


def endpoint_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which an endpoint was down."""
    return la.endpoint_outages(read_table(spark, tables_dir, "check_results"))


def database_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which an application had no working server for one of its databases."""
    return la.database_outages(read_table(spark, tables_dir, "check_results"), staging(spark, tables_dir))


def db_permission_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which permissions each database account held, from when to when."""
    return la.permission_history(read_table(spark, tables_dir, "check_results"))


def availability_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly availability of the estate, of each company and of its environments."""
    log = read_table(spark, tables_dir, "check_results")
    staged = staging(spark, tables_dir)
    return la.availability(log, la.endpoint_outages(log), inv.derive_server_ports(staged), inv.derive_servers(staged))


def response_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly response times of the estate, of each company and of its environments."""
    staged = staging(spark, tables_dir)
    return la.response_times(read_table(spark, tables_dir, "check_results"), inv.derive_server_ports(staged), inv.derive_servers(staged))
