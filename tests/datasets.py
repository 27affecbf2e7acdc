"""The dataset folders, and their tables in DuckDB."""

from __future__ import annotations

import os

import duckdb

TABLES = ("lex_entries", "dump_lines", "tag_categories", "tag_sets", "capture_rules", "taxonomy_files")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the dataset tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
