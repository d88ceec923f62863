"""Raw input readers with declared column specs.

Raw tables are read by column name through a declared schema, so the scan
reads only the named columns and never depends on column order.  Parquet
exports carry snake_case names; the original CSV files carry headers such
as 'PLAYER_NAME' or 'FG%', which `csv_scan` maps onto the same names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.schemas import ORIGINAL_FILES, RAW_SPECS, Column, raw_schema


def read_raw(spark: SparkSession, path: str, spec: Sequence[Column]) -> DataFrame:
    """Read a raw Parquet export with the declared schema (columns by name)."""
    return spark.read.schema(raw_schema(list(spec))).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def raw_table(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read raw table `name` from `path`, or from folder `root`.

    In the folder, `<name>.parquet` (a file or folder of Parquet) is
    preferred to `<name>.csv`, and that to the original file's own name.
    CSV files keep their original headers and are read through `csv_scan`
    into the same columns.
    """
    if path is None:
        folder = root.rstrip("/")
        names = [f"{name}.parquet", f"{name}.csv"] + ([ORIGINAL_FILES[name]] if name in ORIGINAL_FILES else [])
        path = next((f"{folder}/{n}" for n in names if _exists(spark, f"{folder}/{n}")), f"{folder}/{names[0]}")
    read = csv_scan if path.lower().endswith(".csv") else read_raw
    return read(spark, path, RAW_SPECS[name])


#: Headers under which exports carry their row index: pandas' name, and Spark's for a blank header.
INDEX_HEADERS = ("Unnamed: 0", "_c0")


def csv_scan(spark: SparkSession, path: str, spec: Sequence[Column] | None = None, infer: bool = False) -> DataFrame:
    """Read a CSV file with a header.

    With a spec, every column is read as text, picked by its CSV header and
    cast leniently to the raw export's type under the raw export's name, so
    the result feeds the same cleaning as a Parquet export.  A file without
    one of the columns is refused, unless the spec calls it optional; the row
    index may stand under any of INDEX_HEADERS.  Without a spec the header
    names are kept and types are inferred when `infer` is true.  Quotes
    inside quoted texts are doubled, as is usual in CSV.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE").option("escape", '"')
    if spec is None:
        return reader.option("inferSchema", str(infer).lower()).csv(path)
    df = reader.option("inferSchema", "false").csv(path)
    present = set(df.columns)
    cols = []
    for c in spec:
        target = c.raw_dtype or c.dtype
        header = c.csv_header
        if header in INDEX_HEADERS and header not in present:
            header = next((h for h in INDEX_HEADERS if h in present), None)
            if header is None:
                raise ValueError(f"{path} has no row index under any of {INDEX_HEADERS}")
        if header in present:
            text = F.col(f"`{header}`")
            if target.typeName() in ("integer", "long"):
                value = text.try_cast("double").try_cast(target)
            else:
                value = text.try_cast(target)
            cols.append(value.alias(c.raw))
        elif c.optional:
            cols.append(F.lit(None).cast(target).alias(c.raw))
        else:
            raise ValueError(f"{path} has no column {header!r}")
    return df.select(*cols)
