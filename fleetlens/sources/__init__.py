"""Readers and writers: domain tables, sheet CSV, host lists, attachments."""
