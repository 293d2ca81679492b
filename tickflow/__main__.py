"""Run one tickflow job from the command line.

    python -m tickflow daily_stats /data/quotes --out /warehouse/daily_stats
    python -m tickflow latest_ticks_view /data/quotes --show 20

The job reads the input tables under INPUT_ROOT and either writes its result
as Parquet to ``--out`` (replacing it) or prints the first rows.  Spark
settings come from the environment (``spark-submit`` or ``SPARK_*``), so the
same command runs locally and on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickflow.plans import batch, forecasts, history, ingest, reports, streams

MODULES = [batch, history, ingest, reports, forecasts, streams]


def jobs() -> dict:
    """Every public job: functions whose first two parameters are ``spark`` and ``root``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m tickflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tickflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
