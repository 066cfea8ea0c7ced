"""Run one published query from the command line.

    python -m pricewise QUERY DATA_DIR [--show N] [--out FOLDER] [--format parquet|csv]
    python -m pricewise --list

With ``--out`` the result is written to a new folder (it must not exist);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pricewise.jobs.registry import jobs
from pricewise.session import build_session
from pricewise.sources import csv_io


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricewise", description="Run a retail price query.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the input tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the launcher's")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not args.query or not args.data_dir or args.query not in registry:
        parser.error("give a query name from --list and a data folder")
    spark = build_session(master=args.master)
    result = registry[args.query](spark, args.data_dir)
    if args.out:
        if args.format == "csv":
            csv_io.write_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
