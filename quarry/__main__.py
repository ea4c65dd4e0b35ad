"""Run a job from the command line.

    python -m quarry list
    python -m quarry run JOB --data DIR --out DIR

``run`` reads the input tables from ``--data`` (``<name>.parquet`` files or folders; for
the ``..._from_file`` jobs, the path of the text file),
runs the job and writes its result as parquet to ``--out``, which must not exist yet.
Submit it with ``spark-submit -m quarry`` or run it where a Spark session can start;
``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import sys

from quarry.plans import clustering, files, flights, linkage, qa, streams, survey, text

_MODULES = (qa, clustering, survey, linkage, flights, text, streams, files)


def jobs() -> dict:
    """Every job in ``quarry.plans``: public functions taking ``(spark, data_dir)``,
    or ``(spark, path)`` if they start on text files."""
    out = {}
    for mod in _MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] in (("spark", "data_dir"), ("spark", "path")):
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables, or the text file")
    run.add_argument("--out", required=True, help="new folder for the result (parquet)")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    registry[args.job](spark, args.data).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
