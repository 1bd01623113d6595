"""Writing named tables: staged extracts and warehouse outputs.

A table is registered in the session catalog as ``<namespace>.<name>`` and points
at a Parquet folder ``<root>/<namespace>/<name>/<version>``. Each write creates a
new version folder and then re-points the table at it, so a rerun leaves the same
tables and rows, never duplicates; readers of the table never see a half-written
version, and nothing an earlier run wrote is deleted. ``root`` belongs in shared
storage (by default a folder under ``spark.checkpoint.dir``) so every executor
can write and read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entwine.operators.columns import with_snake_case_columns
from entwine.session import new_token, shared_dir
from entwine.sources.extracts import EXTRACT_DOMAIN, STAGED_NAME


def staged_name(system: str, table: str) -> str:
    """``<system>__<domain>__<name>``: the staged name of an extract."""
    return f"{system}__{EXTRACT_DOMAIN[table]}__{STAGED_NAME.get(table, table)}"


def default_root(spark: SparkSession, label: str) -> str:
    return f"{shared_dir(spark).rstrip('/')}/{label}"


def table_path(root: str, namespace: str, name: str) -> str:
    return f"{root.rstrip('/')}/{namespace}/{name}"


def create_namespace(spark: SparkSession, root: str, namespace: str) -> None:
    """Create ``namespace`` if missing; it lives beside its tables, not in the session's default warehouse folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{root.rstrip('/')}/{namespace}'")


def write_table(df: DataFrame, root: str, namespace: str, name: str) -> str:
    """Write ``df`` as a new version of ``namespace.name`` under ``root`` and point the table at it."""
    spark = df.sparkSession
    path = f"{table_path(root, namespace, name)}/{new_token()}"
    df.write.mode("errorifexists").parquet(path)
    create_namespace(spark, root, namespace)
    # Dropping an external table keeps its files; re-creating it picks up the new schema.
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}` USING parquet LOCATION '{path}'")
    return path


def read_written(spark: SparkSession, root: str, namespace: str, name: str) -> DataFrame:
    """The current version of a written table."""
    return spark.table(f"`{namespace}`.`{name}`")


def stage_tables(tables: dict[str, DataFrame], root: str, system: str, namespace: str = "staging") -> dict[str, str]:
    """Land extracts under ``<system>__<domain>__<name>`` with snake_case column names.

    Returns the staged name of each extract.
    """
    written = {}
    for table, df in tables.items():
        name = staged_name(system, table)
        write_table(with_snake_case_columns(df), root, namespace, name)
        written[table] = name
    return written
