"""Whole-pipeline jobs: clean and store the four tables, register the
analytics views in the catalog, bulk-load Parquet folders, export the box
scores partitioned by season, and run everything end to end.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from statline.operators import union_labelled
from statline.plans import cleaning
from statline.plans.views import view_statements
from statline.session import small_reads, unsorted_partition_writes
from statline.sources import create_namespace, external_table, raw_table, replace_view, write_parquet

log = logging.getLogger(__name__)

CLEAN_TABLES = ("player_box_scores", "player_season_stats", "player_salaries", "team_payroll")


def clean_tables(spark: SparkSession, raw_root: str, paths: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """The four clean tables as lazy DataFrames, keyed by stored table name.

    Raw tables are found in `raw_root`, or at their own path in `paths`.
    """

    def raw(name: str) -> DataFrame:
        return raw_table(spark, raw_root, name, (paths or {}).get(name))

    return {
        "player_box_scores": cleaning.clean_box_scores(raw("box_scores")),
        "player_season_stats": cleaning.clean_season_stats(raw("season_stats")),
        "player_salaries": cleaning.clean_salaries(raw("salaries")),
        "team_payroll": cleaning.clean_payroll(raw("payroll")),
    }


def table_row_counts(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """(label, row_count) for every named table or view: {label: qualified name}."""
    parts = {label: spark.table(name).agg(F.count(F.lit(1)).alias("row_count")) for label, name in names.items()}
    return union_labelled(parts, "table_name")


def run_etl(
    spark: SparkSession, raw_root: str, out_root: str, namespace: str, paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Clean the four raw tables, store each as Parquet, register it by name and
    report row counts.

    Each table is written whole with overwrite, then its name is pointed at
    the folder, so a rerun (also after a stop) replaces instead of adding.
    """
    create_namespace(spark, namespace, "Basketball performance and pay analytics")
    for name, df in clean_tables(spark, raw_root, paths).items():
        path = f"{out_root.rstrip('/')}/{name}"
        with small_reads(spark):
            rows = write_parquet(df, path)
        external_table(spark, f"{namespace}.{name}", path)
        log.info("stored %s.%s: %d rows", namespace, name, rows)
    return table_row_counts(spark, {name: f"{namespace}.{name}" for name in CLEAN_TABLES})


def define_views(spark: SparkSession, namespace: str) -> DataFrame:
    """Create or replace the five views in the catalog and report their row counts.

    Views are stored definitions, not copies: they read the stored tables
    whenever queried, and the salary view reads the averages view.
    """
    statements = view_statements(namespace)
    for name, sql in statements.items():
        replace_view(spark, f"{namespace}.{name}", sql)
    counts = table_row_counts(spark, {name: f"{namespace}.{name}" for name in statements})
    return counts.withColumnRenamed("table_name", "view_name")


def bulk_load(spark: SparkSession, sources: Mapping[str, str], out_root: str, namespace: str) -> DataFrame:
    """Load Parquet folders into named tables with the files' own schemas, replacing
    earlier contents; report rows and columns of each: {table name: source path}."""
    create_namespace(spark, namespace)
    rows = []
    for name, src in sources.items():
        df = spark.read.parquet(src)
        path = f"{out_root.rstrip('/')}/{name}"
        write_parquet(df, path)
        external_table(spark, f"{namespace}.{name}", path)
        rows.append((name, len(df.columns)))
    shape = spark.createDataFrame(rows, "table_name string, column_count int")
    counts = table_row_counts(spark, {name: f"{namespace}.{name}" for name in sources})
    return counts.join(shape, "table_name").select("table_name", "row_count", "column_count")


def export_partitioned(df: DataFrame, path: str, column: str = "season") -> list[int]:
    """Write df as Parquet with one folder per `column` value, replacing only the
    values written, and return these (whole numbers from 1 to 32,768, such as years).

    Every task writes its own rows, so whole rows are neither shuffled nor
    sorted; a value has a file from each task that held some of it.  The
    values are observed during the write, as a bitmap, so df is computed once.
    """
    seen = Observation()
    observed = df.observe(seen, F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("values"))
    with unsorted_partition_writes(df.sparkSession):
        write_parquet(observed, path, partition_by=[column], dynamic=True)
    return [8 * at + bit + 1 for at, byte in enumerate(seen.get["values"]) for bit in range(8) if byte >> bit & 1]


def partition_row_counts(spark: SparkSession, path: str, column: str = "season") -> DataFrame:
    """Rows per partition value of a partitioned Parquet folder, as stored."""
    return spark.read.parquet(path).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
