"""Stored tables, views and the catalog.

Clean tables are written as Parquet folders and registered as named
tables over those folders, so registering never copies data.  Writes
replace earlier output; Spark's commit protocol publishes files only when
the job commits, so a rerun after a failure replaces a partial attempt
instead of adding to it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def create_namespace(spark: SparkSession, name: str, comment: str = "") -> None:
    """Create the catalog namespace if it is absent."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS `{name}`"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "''") + "'"
    spark.sql(sql)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> int:
    """Write df as Parquet replacing earlier output; return the rows written.

    The count is observed during the write, so the data is scanned once.
    With `dynamic`, only the partitions present in df are replaced.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    rows = int(obs.get.get("rows", 0))
    log.info("wrote %d rows to %s", rows, path)
    return rows


def external_table(spark: SparkSession, name: str, path: str) -> None:
    """Name a Parquet folder as a table without copying; replace an earlier definition."""
    drop_table(spark, name)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def store_table(spark: SparkSession, df: DataFrame, root: str, name: str, namespace: str | None = None) -> int:
    """Write df to `<root>/<name>` as Parquet and register it as a named table.

    Returns the number of rows written.
    """
    path = f"{root.rstrip('/')}/{name}"
    rows = write_parquet(df, path)
    qualified = f"{namespace}.{name}" if namespace else name
    if namespace:
        create_namespace(spark, namespace)
    external_table(spark, qualified, path)
    return rows


def replace_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace a catalog view from SQL text; other views may read it."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
