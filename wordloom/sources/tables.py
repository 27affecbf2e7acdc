"""Reading the input tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the dataset folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder.

    Column selection and filters applied later are pushed into the scan by
    Catalyst, so callers only pay for the columns they use.
    """
    return spark.read.parquet(table_path(root, name))


def read_entries(spark: SparkSession, root: str) -> DataFrame:
    """The stored dictionary entries (table ``lex_entries``)."""
    return read_table(spark, root, "lex_entries")


def read_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """The delivered lines of a newer JSON Lines dump (table ``dump_lines``)."""
    return read_table(spark, root, "dump_lines")


def read_tag_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category -> tags taxonomy (table ``tag_categories``)."""
    return read_table(spark, root, "tag_categories")


def read_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Which categories matter per language and part of speech (table ``tag_sets``)."""
    return read_table(spark, root, "tag_sets")


def read_capture_rules(spark: SparkSession, root: str) -> DataFrame:
    """User rules that pick forms by scope and required tags (table ``capture_rules``)."""
    return read_table(spark, root, "capture_rules")


def read_taxonomy_files(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomies that users keep as JSON, one row for each file (table ``taxonomy_files``)."""
    return read_table(spark, root, "taxonomy_files")
