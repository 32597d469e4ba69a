"""Command line: land deliveries, build or extend the warehouse, or run one job.

    python -m squall land --states S --name-lines N --storm-obs O --out FOLDER
    python -m squall warehouse --states S --name-lines N --storm-obs O --out ROOT [--format csv]
    python -m squall load --states S --name-lines N --storm-obs O --out ROOT
    python -m squall load --storm-obs O --out ROOT
    python -m squall audit --warehouse ROOT [--format csv]
    python -m squall best-track --text PATH --out PATH
    python -m squall run JOB --inputs FOLDER --out PATH [--store FOLDER]
    python -m squall list

Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the session defaults; jobs that pin intermediate results
need ``spark.checkpoint.dir`` to point at a folder every executor can use.
"""

from __future__ import annotations

import argparse
import sys
from inspect import signature

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="squall")
    sub = parser.add_subparsers(dest="command", required=True)
    wh = sub.add_parser("warehouse", help="build and write the eight warehouse tables")
    wh.add_argument("--states", required=True, help="state list: JSON array file or Parquet table")
    wh.add_argument("--name-lines", required=True, help="folder of .txt name files or a Parquet table")
    wh.add_argument("--storm-obs", required=True, help="storm CSV with a header or a Parquet table")
    wh.add_argument("--out", required=True, help="output root; each table is a folder under it")
    wh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    land = sub.add_parser("land", help="land delivered files as the tables that jobs read")
    for name in ("--states", "--name-lines", "--storm-obs", "--out"):
        land.add_argument(name, required=True)
    load = sub.add_parser("load", help="start a warehouse with lasting keys, or add observations to it")
    load.add_argument("--states", help="only for the first load")
    load.add_argument("--name-lines", help="only for the first load")
    load.add_argument("--storm-obs", required=True)
    load.add_argument("--out", required=True, help="root of the warehouse")
    audit = sub.add_parser("audit", help="check a written warehouse for repeated keys and broken references")
    audit.add_argument("--warehouse", required=True, help="root of the warehouse")
    audit.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    track = sub.add_parser("best-track", help="read best-track text into flat observations")
    track.add_argument("--text", required=True)
    track.add_argument("--out", required=True)
    run = sub.add_parser("run", help="run one job over landed inputs and write its result")
    run.add_argument("job")
    run.add_argument("--inputs", required=True, help="folder of landed Parquet inputs")
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument(
        "--store",
        help="lasting folder of a job that keeps tables or stream progress; a later run goes on from it",
    )
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    from squall.jobs import JOBS

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"squall-{args.command}").getOrCreate()
    if args.command == "warehouse":
        from squall.plans.build import build_warehouse

        report = build_warehouse(spark, args.states, args.name_lines, args.storm_obs, args.out, fmt=args.format)
        report.show(truncate=False)
        return 0
    if args.command == "land":
        from squall.plans.landing import land_deliveries

        land_deliveries(spark, args.states, args.name_lines, args.storm_obs, args.out).show(50, truncate=False)
        return 0
    if args.command == "load":
        from squall.plans.refresh import add_observations, start_warehouse
        from squall.sources import read_name_lines, read_states, read_storm_obs

        obs = read_storm_obs(spark, args.storm_obs)
        if args.states and args.name_lines:
            start_warehouse(spark, args.out, read_states(spark, args.states), read_name_lines(spark, args.name_lines), obs)
        else:
            add_observations(spark, args.out, obs)
        return 0
    if args.command == "audit":
        from squall.plans.audit import audit_warehouse

        audit_warehouse(spark, args.warehouse, fmt=args.format).show(50, truncate=False)
        return 0
    if args.command == "best-track":
        from squall.plans.best_track import load_best_track

        load_best_track(spark, args.text, args.out)
        return 0
    from squall.sources import write_table

    if args.job not in JOBS:
        parser.error(f"unknown job {args.job}; see 'list'")
    job = JOBS[args.job]
    if args.store and "store" not in signature(job).parameters:
        parser.error(f"{args.job} keeps nothing between runs; leave out --store")
    result = job(spark, args.inputs, args.store) if args.store else job(spark, args.inputs)
    write_table(result, args.out, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
