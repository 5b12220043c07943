"""Readers and writers: declared-schema tables, metadata files, WFDB headers and
records, array shards, bucketed tables and JDBC."""
