r"""Command line: ``spark-submit -m starmart ...`` or ``python -m starmart ...``.

    python -m starmart load --sources /data/flights --out /warehouse/star [--mode refresh]
    python -m starmart load --flights /in/flights.csv --airlines /in/airlines.csv \
        --airports /in/airports.csv --out /warehouse/star
    python -m starmart run route_delays --sources /data/flights --out /reports/route_delays
    python -m starmart list

``load`` runs the whole job (profile, build, check, store, report) over a folder of
Parquet tables or three CSV inputs, and prints the stored row counts.  ``run`` executes one named job from ``starmart.catalog``
and stores its result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart import catalog


CSV_INPUTS = ("flights", "airlines", "airports")


def job_names() -> list[str]:
    """Public functions of the catalog that take (spark, source_dir)."""
    return sorted(name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == catalog.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="run the whole star load")
    load.add_argument("--sources", help="folder with flights/airlines/airports.parquet")
    for table in CSV_INPUTS:
        load.add_argument(f"--{table}", help=f"{table} as headed CSV, instead of --sources")
    load.add_argument("--out", required=True, help="folder of the stored star")
    load.add_argument("--mode", default="refresh", choices=["refresh", "append", "add", "resume"])
    load.add_argument("--delivery", help="name of the delivery that --mode add adds; it counts once")
    run = sub.add_parser("run", help="run one named job and store its result")
    run.add_argument("name", choices=job_names())
    run.add_argument("--sources", required=True)
    run.add_argument("--out", required=True, help="Parquet folder for the result (replaced)")
    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)
    if args.command == "load":
        csv_paths = [getattr(args, table) for table in CSV_INPUTS]
        if bool(args.sources) == any(csv_paths) or not (args.sources or all(csv_paths)):
            load.error("give either --sources or all of --flights, --airlines and --airports")

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from starmart.session import build_session
    spark = build_session()
    if args.command == "load":
        from starmart.plans import job
        from starmart.sources.csv import read_csv_sources
        from starmart.sources.tables import read_sources
        sources = (read_sources(spark, args.sources) if args.sources
                   else read_csv_sources(spark, *csv_paths))
        result = job.run(spark, sources, args.out, args.mode, delivery=args.delivery)
        result.row_counts.show(truncate=False)
    else:
        getattr(catalog, args.name)(spark, args.sources).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
