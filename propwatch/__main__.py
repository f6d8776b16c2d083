"""Run one job from the command line and write its result as Parquet.

    python -m propwatch daily_refresh --tables /data/tables --out /data/runs/2026-04-14 --run-date 2026-04-14
    python -m propwatch --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from propwatch.plans import analysis, details, discovery, landing, loading, market
from propwatch.session import build_session
from propwatch.streaming import jobs as streaming

MODULES = (discovery, details, loading, analysis, market, landing, streaming)


def jobs() -> dict:
    """Every public job: functions of (spark, tables, ...) in the job modules that need nothing else and return rows."""
    found = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            signature = inspect.signature(fn)
            params, more = list(signature.parameters), list(signature.parameters.values())[2:]
            if (fn.__module__ == m.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables"]
                    and signature.return_annotation == "DataFrame" and all(p.default is not p.empty for p in more)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    p = argparse.ArgumentParser(prog="propwatch", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    p.add_argument("job", nargs="?")
    p.add_argument("--tables", help="folder holding the crawl's Parquet tables")
    p.add_argument("--out", help="folder to write the result (and the job's own outputs) to")
    p.add_argument("--run-date", type=dt.date.fromisoformat)
    p.add_argument("--run-dates", type=lambda x: tuple(map(dt.date.fromisoformat, x.split(","))), help="several dates, separated by commas")
    p.add_argument("--store", help="stored property table to start from: a Parquet folder, or database.table")
    p.add_argument("--landing", help="folder of landed files, with html/ and out/ in it")
    p.add_argument("--master", default=None, help="Spark master; by default that of the launcher")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    table = jobs()
    if a.list or not a.job:
        print("\n".join(sorted(table)))
        return 0
    fn = table[a.job]
    spark = build_session(a.master)
    kwargs = {}
    params = inspect.signature(fn).parameters
    if a.run_date and "run_date" in params:
        kwargs["run_date"] = a.run_date
    if a.run_dates and "run_dates" in params:
        kwargs["run_dates"] = a.run_dates
    if a.store and "store" in params:
        kwargs["store"] = a.store
    if a.landing and "landing" in params:
        kwargs["landing"] = a.landing
    if a.out and "out" in params:
        kwargs["out"] = f"{a.out.rstrip('/')}/work"
    result = fn(spark, a.tables, **kwargs)
    if a.out:
        result.write.mode("errorifexists").parquet(f"{a.out.rstrip('/')}/result")
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
