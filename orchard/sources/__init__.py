"""Readers and writers: named Parquet tables, landed CSV lines, the feature log and run outputs."""
