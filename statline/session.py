"""Session helpers: where shared state lives, and a session for local runs."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Tells apart processes whose applications share an id, as local ones can.
_SESSION = uuid.uuid4().hex


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, stored tables and models.

    Read from `spark.checkpoint.dir` (session or context conf), else the
    context's checkpoint folder, else the catalog warehouse folder.  The
    warehouse may be a folder of one machine, so a session on a cluster has
    to name shared storage: without it a ValueError is raised.
    """
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return str(value).rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    on_one_machine = re.match(r"local(\[|$)", spark.sparkContext.master)
    if not on_one_machine and re.match(r"(file:)?/", warehouse):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return warehouse


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable; keep a folder the cluster already names."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/statline-checkpoints")
    return sc.getCheckpointDir()


def prefer_small_methods(spark: SparkSession) -> None:
    """Let Spark split generated code that the JVM would otherwise not compile; keep a limit the session already names.

    The JVM interprets methods of over 8,000 bytes, which makes wide projections several times slower.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


#: Files that a task may hold open at once while it writes a partitioned table.
OPEN_FILES = 100


@contextmanager
def unsorted_partition_writes(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks that write a partitioned table hold a file open for every partition value.

    Otherwise they sort their whole rows by partition first, which spills
    wide rows.  Rows of values beyond OPEN_FILES are still sorted.
    """
    with _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        yield


#: Size of the pieces in which raw files are read for cleaning.
READ_SIZE = "32m"


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks read files in pieces of READ_SIZE; keep a size the session already names.

    Statistics compress so well that Spark's usual 128 MB hold millions of
    lines, a minute's work to clean: the last few tasks then keep the other
    cores waiting, and each holds the keys of all its lines in memory.
    """
    name = "spark.sql.files.maxPartitionBytes"
    with _setting(spark, name, spark.conf.get(name, None) or READ_SIZE):
        yield


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job, deleted when the session ends."""
    root = f"{shared_dir(spark)}/statline/runs/{spark.sparkContext.applicationId}-{_SESSION}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return f"{root}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder once and read it back.

    Cuts the lineage like a checkpoint does, survives lost executors, and
    tells the planner the table's real size, so a join broadcasts it only
    if it is small.  The folder is new, and is deleted when the session ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_session(app: str = "statline", cores: int | None = None, shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests; a cluster session comes from spark-submit."""
    cores = cores or int(os.environ.get("STATLINE_CORES", "8"))
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
