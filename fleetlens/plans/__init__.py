"""End-to-end jobs over a folder of domain tables.

Each job takes the Spark session and the folder holding ``<table>.parquet``
files, runs the operators, performs the writes the job owns (under the
session's shared checkpoint folder) and returns its result DataFrame.
"""
