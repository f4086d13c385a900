"""Readers and writers: Parquet tables, file trees, task logs, archives, JDBC and sinks."""
