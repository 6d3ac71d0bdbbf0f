"""Run one named job: ``python -m marketlake JOB FOLDER [--out PATH] [--show N]``.

JOB is any job function in ``marketlake.plans`` (for example
``daily_symbol_summary`` or ``alert_consumer_lag``); FOLDER holds the input
tables.  The result is written as Parquet to ``--out`` or its first rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect

from marketlake.plans import feed, history, indicators, market, monitoring, quality, research, streams
from marketlake.session import build_session

MODULES = [market, feed, history, indicators, monitoring, quality, research, streams]


def jobs() -> dict[str, object]:
    """Every public job function ``(spark, folder, ...) -> DataFrame``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ \
                    and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m marketlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
