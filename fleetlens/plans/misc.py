"""Probe reports, checks between tables and verification codes over the domain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import code_outcomes as outcomes
from fleetlens.operators import inventory as inv
from fleetlens.operators import probes as pr
from fleetlens.operators import references
from fleetlens.plans.inventory import staging
from fleetlens.sources.tables import read_table


def reachability_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest recorded probe outcome of every inventory endpoint."""
    ports = inv.derive_server_ports(staging(spark, tables_dir))
    return pr.reachability_report(ports, read_table(spark, tables_dir, "probe_outcomes"))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that refer to a post, reply or check run that doesn't exist."""
    names = {name for table, _, target, _ in references.REFERENCES for name in (table, target)}
    return references.check_references({name: read_table(spark, tables_dir, name) for name in names})


def code_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every e-mailed verification code."""
    return outcomes.code_outcomes(read_table(spark, tables_dir, "code_events"))


# What check_references returns, stated in SQL.
CHECK_REFERENCES_SQL = """
SELECT 'board_files' AS table_name, 'board_id' AS column_name, board_id AS missing_key, count(*) AS row_count
FROM board_files WHERE board_id NOT IN (SELECT board_id FROM boards) GROUP BY board_id
UNION ALL
SELECT 'board_replies', 'board_id', board_id, count(*)
FROM board_replies WHERE board_id NOT IN (SELECT board_id FROM boards) GROUP BY board_id
UNION ALL
SELECT 'board_replies', 'parent_id', parent_id, count(*)
FROM board_replies WHERE parent_id NOT IN (SELECT reply_id FROM board_replies) GROUP BY parent_id
UNION ALL
SELECT 'check_results', 'check_unit_id', check_unit_id, count(*)
FROM check_results WHERE check_unit_id NOT IN (SELECT check_unit_id FROM check_runs) GROUP BY check_unit_id
"""

# What code_outcomes returns, stated in SQL.
CODE_OUTCOMES_SQL = """
WITH numbered AS (
  SELECT *, max(CASE WHEN action = 'issue' THEN seq END) OVER (PARTITION BY email ORDER BY seq) AS issue_seq FROM code_events
), codes AS (
  SELECT seq, email, code, ts AS issued_at, lead(ts) OVER (PARTITION BY email ORDER BY seq) AS next_at
  FROM code_events WHERE action = 'issue'
), tries AS (
  SELECT c.seq AS issue_seq, t.seq, t.code = c.code AND t.ts <= c.issued_at + INTERVAL 600 SECOND AS hit
  FROM numbered t JOIN codes c ON t.issue_seq = c.seq WHERE t.action = 'verify'
), used AS (
  SELECT issue_seq, min(seq) FILTER (hit) AS used_seq FROM tries GROUP BY issue_seq
)
SELECT c.seq, c.email, c.issued_at,
       CASE WHEN u.used_seq IS NOT NULL THEN 'used'
            WHEN c.next_at <= c.issued_at + INTERVAL 600 SECOND THEN 'replaced'
            WHEN (SELECT max(ts) FROM code_events) <= c.issued_at + INTERVAL 600 SECOND THEN 'open'
            ELSE 'expired' END AS outcome,
       u.used_seq,
       (SELECT count(*) FROM tries t WHERE t.issue_seq = c.seq AND (u.used_seq IS NULL OR t.seq < u.used_seq)) AS failed_tries
FROM codes c LEFT JOIN used u ON u.issue_seq = c.seq
"""
