"""Structured Streaming jobs: check results, run openings, code verification.

Every stream checkpoints its progress in the shared folder, and every
micro-batch writes its output into partitions named by its batch id with
dynamic partition overwrite, so a replayed batch rewrites exactly what it
wrote before: no loss and no duplicates across a stop and restart.
"""
