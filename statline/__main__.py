"""Command line: run the pipeline or any single query on a folder of raw tables.

    python -m statline run   RAW_DIR             # clean, store, views, models, rankings
    python -m statline query NAME RAW_DIR [--show N] [--out PATH]
    python -m statline merge RAW_DIR DAY STORE_DIR   # daily run: lines landed on DAY (2024-01-31)
    python -m statline list

Submit the same module with spark-submit on a cluster; the session then
comes from the cluster and stored tables go to its shared checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from datetime import date

from pyspark.sql import SparkSession


def _queries() -> dict:
    from statline import jobs

    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="whole pipeline from raw tables to both salary rankings")
    run.add_argument("raw_dir")
    q = sub.add_parser("query", help="run one query")
    q.add_argument("name")
    q.add_argument("raw_dir")
    q.add_argument("--show", type=int, default=20, help="rows to print")
    q.add_argument("--out", help="write the result as Parquet here instead of printing")
    m = sub.add_parser("merge", help="merge one landing day's box scores into a table that persists, and show the log")
    m.add_argument("raw_dir")
    m.add_argument("day", type=date.fromisoformat)
    m.add_argument("store_dir")
    sub.add_parser("list", help="list query names")
    args = parser.parse_args(argv)

    queries = _queries()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return 0
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("statline").getOrCreate()
    if args.command == "merge":
        from statline.plans import incremental
        from statline.sources import raw_table

        lines = raw_table(spark, args.raw_dir, "box_scores")
        incremental.merge_logged_days(spark, lines, str(args.day), str(args.day), args.store_dir.rstrip("/"))
        incremental.load_log(spark, args.store_dir.rstrip("/")).orderBy("load_date", ascending=False).show(10)
        return 0
    name = "salary_value_full_run" if args.command == "run" else args.name
    if name not in queries:
        print(f"unknown query {name!r}; try: python -m statline list", file=sys.stderr)
        return 2
    df = queries[name](spark, args.raw_dir)
    if getattr(args, "out", None):
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(getattr(args, "show", 40), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
