"""Readers and writers: tables, stages partitioned by language, exports and JDBC."""
